"""Recovered airports, airborne peaks and expected durations against plain loops."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.operators import airborne, flight_times, recovery
from contrail.operators.airports import airports_nearby
from contrail.operators.cleaning import clean_strict
from tests.rows import flight, flights_df, ts


def random_flights(n: int, seed: int = 5) -> list[dict]:
    """Flights of a few aircraft, one of which has a third of them; airports are often missing."""
    pick = random.Random(seed)
    code = ["EDDF", "lfpg", "EGLL", None, None]
    rows = []
    for i in range(n):
        start = ts("2024-05-01 22:00:00") + timedelta(minutes=pick.randrange(3000))
        rows.append(flight(
            id=i % (n - 5), icao24=pick.choice(["a", "a", "b", "c", "d", "e"]), first_seen=start,
            last_seen=start + timedelta(minutes=pick.randrange(-10, 300)),
            **{c: pick.choice(code) for c in ("adep", "ades", "adep_p", "ades_p")}))
    return rows


def test_missing_airports_come_from_the_flights_beside(spark):
    rows = random_flights(150)
    got = {(r.id, r.first_seen, r.last_seen): r[3:] for r in recovery.recover_airports(
        flights_df(spark, rows + rows[:20]).repartition(7)).collect()}
    up = str.upper
    by_aircraft = defaultdict(list)
    for r in rows:
        by_aircraft[r["icao24"]].append(r | {
            c: r[c] and up(r[c]) for c in ("adep", "ades", "adep_p", "ades_p")})
    want = {}
    for icao24, own in by_aircraft.items():
        own.sort(key=lambda r: (r["first_seen"], r["last_seen"], r["id"]))
        for i, r in enumerate(own):
            before = own[i - 1] if i else {}
            after = own[i + 1] if i + 1 < len(own) else {}
            found = [icao24]
            for observed, other, beside in (("adep", "ades", before), ("ades", "adep", after)):
                options = [(r[observed], "observed"), (r[f"{observed}_p"], "probable"),
                           (beside.get(other) or beside.get(f"{other}_p"), "neighbour")]
                found += next((o for o in options if o[0]), (None, None))
            want[r["id"], r["first_seen"], r["last_seen"]] = tuple(found)
    assert got == want and "neighbour" in {v[2] for v in want.values()}


def test_airborne_peak_counts_every_minute(spark):
    rows = [r | {"adep": "EDDF", "ades": "LFPG"} for r in random_flights(120)]
    # Made up for the test: one flight over two midnights, while nothing else flies.
    rows.append(flight(id=999, first_seen=ts("2024-06-01 12:00:00"), last_seen=ts("2024-06-03 00:00:00")))
    got = {r.day: (r.peak_flights, r.peak_at) for r in airborne.daily_peak_airborne(
        clean_strict(flights_df(spark, rows))).collect()}
    flying = Counter()
    for r in rows:
        at = r["first_seen"]
        while at < r["last_seen"]:
            flying[at] += 1
            at += timedelta(minutes=1)
    want = {}
    for at, n in sorted(flying.items()):
        if n > want.get(at.date(), (0, None))[0]:
            want[at.date()] = (n, at)
    assert got == want
    assert got[datetime(2024, 6, 2).date()] == (1, ts("2024-06-02 00:00:00"))


def test_no_flights_have_no_peak(spark):
    assert airborne.daily_peak_airborne(clean_strict(flights_df(spark, []))).count() == 0


@pytest.fixture(scope="module")
def airports(spark):
    rows = [(i, f"A{i}", float(i), 2.0 * i) for i in range(1, 9)] + [(9, "LOST", None, None)]
    typed = spark.createDataFrame(rows, "id long, ident string, latitude_deg double, longitude_deg double")
    return typed.select(*[F.col(c) if c in typed.columns else F.lit("x").alias(c)
                          for c in S.AIRPORT_COLUMNS])


def test_expected_duration_follows_distance_and_type(spark, airports):
    pick = random.Random(1)
    rows = []
    for i in range(1200):
        a, b = pick.sample(range(1, 9), 2)
        start = ts("2024-10-20 00:00:00") + timedelta(minutes=20 * i)
        slow = pick.random() < 0.5
        minutes = 20 + 15 * abs(a - b) + 40 * slow + pick.randrange(-5, 6)
        rows.append(flight(id=i, adep=f"A{a}", ades=f"A{b}", typecode="C172" if slow else "A320",
                           first_seen=start, last_seen=start + timedelta(minutes=minutes)))
    # Airports, a type and an operator that no earlier flight has.
    odd = flight(id=5000, adep="NEW", ades="LOST", typecode=None, icao_operator=None,
                 first_seen=ts("2024-12-01 00:00:00"), last_seen=ts("2024-12-01 01:00:00"))
    found = flight_times.expected_durations(
        clean_strict(flights_df(spark, [*rows, odd])), airports, "2024-11-01")
    late = [r for r in found.collect() if r.id != 5000]
    assert len(late) == sum(r["first_seen"] >= ts("2024-11-01 00:00:00") for r in rows)
    error = sum((r.actual_minutes - r.expected_minutes) ** 2 for r in late) / len(late)
    assert error < 40
    assert all(r.excess_minutes == max(0, r.actual_minutes - r.expected_minutes) for r in late)
    assert 20 < found.where("id = 5000").first().expected_minutes < 170
    # What a flight itself took must not matter.
    longer = [r | {"last_seen": r["last_seen"] + timedelta(hours=9)}
              if r["first_seen"] >= ts("2024-11-01 00:00:00") else r for r in rows]
    again = flight_times.expected_durations(
        clean_strict(flights_df(spark, [*longer, odd])), airports, "2024-11-01")
    expected = {r.id: r.expected_minutes for r in found.collect()}
    assert {r.id: r.expected_minutes for r in again.collect()} == pytest.approx(expected)


def test_expected_duration_without_earlier_flights(spark, airports):
    found = flight_times.expected_durations(clean_strict(flights_df(spark, [flight()])), airports, "2024-01-01")
    assert [r.expected_minutes for r in found.collect()] == [0.0]


def test_nearby_airports_at_the_pole_and_the_meridian(spark):
    places = [("A", 0.0, 179.99), ("B", 0.0, -179.99), ("C", 89.99, 10.0), ("D", 89.99, -170.0),
              ("E", 50.0, 8.0), ("E", 50.0, 8.0), ("F", 50.01, 8.01), ("G", 50.1, 8.0), ("H", None, 8.0),
              ("I", 50.0, 188.0)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(places)],
                                 "id long, ident string, latitude_deg double, longitude_deg double")
    found = sorted((r.first_id, r.second_id) for r in airports_nearby(rows).collect())
    assert found == [(0, 1), (2, 3), (4, 6), (5, 6)]
