"""Row-level rules of light and strict cleaning."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators import cleaning
from tests.rows import flight, flights_df, ts


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_missing_first_seen_is_dropped_by_both(spark):
    df = flights_df(spark, [flight(id=1), flight(id=2, first_seen=None)])
    assert _ids(cleaning.clean_basic(df)) == [1]
    assert _ids(cleaning.clean_strict(df)) == [1]


def test_other_required_null_is_kept_by_basic_only(spark):
    df = flights_df(spark, [flight(id=1), flight(id=2, ades=None), flight(id=3, unix_time=None)])
    assert _ids(cleaning.clean_basic(df)) == [1, 2, 3]
    assert _ids(cleaning.clean_strict(df)) == [1]


def test_self_loop_after_upper_casing(spark):
    df = flights_df(spark, [flight(id=1, adep="eddf", ades="EDDF")])
    basic = cleaning.clean_basic(df).collect()
    assert [(r["adep"], r["ades"]) for r in basic] == [("EDDF", "EDDF")]
    assert cleaning.clean_strict(df).count() == 0


def test_newest_version_wins_and_other_keys_stay(spark):
    df = flights_df(spark, [
        flight(id=7, version="v1.2", flt_id="OLD"),
        flight(id=7, version="v1.3", flt_id="NEW"),
        flight(id=7, version="v1.2", last_seen=ts("2024-05-01 11:40:00")),
    ])
    assert cleaning.clean_basic(df).count() == 3
    rows = cleaning.clean_strict(df).orderBy("last_seen").collect()
    assert [(r["version"], r["flt_id"]) for r in rows] == [("v1.3", "NEW"), ("v1.2", "DLH123")]


def test_ties_break_on_remaining_columns_nulls_last(spark):
    df = flights_df(spark, [flight(flt_id=None), flight(flt_id="B"), flight(flt_id="A")])
    assert [r["flt_id"] for r in cleaning.clean_strict(df).collect()] == ["A"]


def test_exact_copies_collapse(spark):
    df = flights_df(spark, [flight()] * 5)
    assert cleaning.clean_strict(df).count() == 1


def test_durations_and_partition_across_leap_day(spark):
    df = flights_df(spark, [flight(first_seen=ts("2024-02-29 23:30:00"),
                                   last_seen=ts("2024-03-01 01:29:59"))])
    r = cleaning.clean_strict(df).first()
    assert (r["year"], r["month"], r["day"]) == (2024, 2, 29)
    assert (r["flight_duration_sec"], r["flight_duration_min"], r["flight_duration_hour"]) == (
        7199, 119, 1)


def test_negative_duration_truncates_toward_zero(spark):
    df = flights_df(spark, [flight(first_seen=ts("2024-05-01 10:00:00"),
                                   last_seen=ts("2024-05-01 09:58:30"))])
    r = cleaning.clean_strict(df).first()
    assert (r["flight_duration_sec"], r["flight_duration_min"], r["flight_duration_hour"]) == (
        -90, -1, 0)


def test_session_time_zone_does_not_move_times(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        df = flights_df(spark, [flight(first_seen=ts("2024-03-31 02:30:00"),
                                       last_seen=ts("2024-03-31 04:00:00"))])
        r = cleaning.clean_strict(df).first()
        assert r["first_seen"] == ts("2024-03-31 02:30:00")
        assert r["flight_duration_sec"] == 5400
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_null_policy_and_model_standard(spark):
    df = flights_df(spark, [flight(icao_operator=None, model=" jet  1 "),
                            flight(id=2, model="   ")])
    rows = {r["id"]: r for r in cleaning.clean_strict(df).collect()}
    assert rows[1]["icao_operator"] == "" and rows[1]["model"] == "JET 1"
    assert rows[2]["model"] is None


def test_text_bronze_with_unparseable_time(spark):
    typed = flights_df(spark, [flight(id=1), flight(id=2)])
    text = cleaning.to_raw_strings(typed).withColumn(
        "first_seen", F.when(F.col("id") == "2", F.lit("not-a-time")).otherwise(F.col("first_seen")))
    # Light cleaning parses only first_seen; other columns keep their text.
    assert _ids(cleaning.clean_basic(text)) == ["1"]
    strict = cleaning.clean_strict(text).first()
    assert strict["id"] == 1 and strict["first_seen"] == ts("2024-05-01 10:00:00")


def test_raw_strings_round_trip(spark):
    typed = flights_df(spark, [flight(id=-5, dof=None)])
    text = cleaning.to_raw_strings(typed).first()
    assert text["id"] == "-5" and text["dof"] is None
    assert text["first_seen"] == "2024-05-01 10:00:00"
    back = cleaning.type_flights(cleaning.to_raw_strings(typed)).first()
    assert back == typed.first()


def test_rejected_rows_reasons_and_duplicates(spark):
    df = flights_df(spark, [
        flight(id=1), flight(id=1), flight(id=1),
        flight(id=2, icao24=None, adep=None),
        flight(id=3, adep="lfpg"),
    ])
    reasons = sorted((r["id"], r["reject_reason"]) for r in cleaning.rejected_rows(df).collect())
    assert reasons == [(1, "duplicate"), (1, "duplicate"), (2, "missing_icao24"), (3, "self_loop")]


def test_funnel_counts(spark):
    df = flights_df(spark, [flight(id=1), flight(id=1), flight(id=2, first_seen=None),
                            flight(id=3, adep="LFPG")])
    rows = [(r["stage"], r["rows"]) for r in cleaning.cleaning_funnel(df).orderBy("stage_order")
            .collect()]
    assert rows == [("raw", 4), ("basic", 3), ("required", 3), ("no_self_loops", 2),
                    ("deduplicated", 1)]


def test_strict_silver_independent_of_partitions_and_zone(spark, data_root):
    from contrail.sources import tables
    flights = tables.flight_list(spark, f"{data_root}/odd")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone, parts in (("UTC", 1), ("Europe/Berlin", 7), ("Asia/Kolkata", 16)):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = cleaning.clean_strict(flights.repartition(parts)).collect()
            results.append(sorted((tuple(r) for r in rows), key=repr))
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
