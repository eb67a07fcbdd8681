"""Aircraft pairing reports against brute force on small random fleets."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from contrail.operators import aircraft

BASE = datetime(2024, 5, 1)


def _fleet(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        start = BASE + timedelta(minutes=rnd.randrange(0, 600, 5))
        span = timedelta(minutes=rnd.choice([0, 5, 30, 90, 240]))
        rows.append((rnd.choice(["a1", "a2", "a3"]), i, start, start + span,
                     rnd.choice(["AAA", "BBB", "CCC"]), rnd.choice(["AAA", "BBB", "CCC"])))
    return rows


SCHEMA = "icao24 string, id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz, " \
         "adep string, ades string"


def _brute_overlaps(rows):
    out = set()
    for a in rows:
        for b in rows:
            if a is b or a[0] != b[0]:
                continue
            if (a[2], a[3], a[1]) < (b[2], b[3], b[1]) and a[2] < b[3] and b[2] < a[3]:
                sec = int((min(a[3], b[3]) - b[2]).total_seconds())
                out.add((a[0], a[1], b[1], sec))
    return out


def test_overlaps_match_brute_force(spark):
    for seed in range(3):
        rows = _fleet(seed, 60)
        df = spark.createDataFrame(rows, SCHEMA)
        got = {(r["icao24"], r["first_id"], r["second_id"], r["overlap_seconds"])
               for r in aircraft.overlapping_aircraft_flights(df).collect()}
        assert got == _brute_overlaps(rows)


def test_one_long_flight_overlaps_many(spark):
    rows = [("a1", 0, BASE, BASE + timedelta(days=2), "AAA", "BBB")]
    rows += [("a1", i, BASE + timedelta(hours=i), BASE + timedelta(hours=i, minutes=30),
              "BBB", "AAA") for i in range(1, 40)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert aircraft.overlapping_aircraft_flights(df).count() == 39


def test_rotation_breaks_and_turnarounds(spark):
    t = BASE
    rows = [
        ("a1", 1, t, t + timedelta(hours=1), "AAA", "BBB"),
        ("a1", 2, t + timedelta(hours=2), t + timedelta(hours=3), "BBB", "CCC"),
        ("a1", 3, t + timedelta(hours=4), t + timedelta(hours=5), "AAA", "BBB"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    breaks = [(r["prev_id"], r["next_id"], r["gap_minutes"])
              for r in aircraft.aircraft_rotation_breaks(df).collect()]
    assert breaks == [(2, 3, 60)]
    turns = aircraft.turnaround_times(df).collect()
    assert [(r["airport_code"], r["turnarounds"], r["median_ground_minutes"]) for r in turns] == [
        ("BBB", 1, 60.0)]


def test_pairs_do_not_depend_on_time_zone_or_partitions(spark):
    rows = _fleet(11, 80)
    expected = _brute_overlaps(rows)
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone, parts in (("America/New_York", 1), ("Europe/Berlin", 5), ("UTC", 13)):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
            got = {(r["icao24"], r["first_id"], r["second_id"], r["overlap_seconds"])
                   for r in aircraft.overlapping_aircraft_flights(df).collect()}
            assert got == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
