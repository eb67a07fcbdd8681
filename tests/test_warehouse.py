"""Insert-only merge: what the first and second run insert."""

from __future__ import annotations

from datetime import datetime

from contrail.operators import merge
from contrail.operators.cleaning import add_date_parts
from contrail.plans import cleaning, warehouse
from contrail.sources import sinks
from tests.rows import flight, flights_df, ts

DAY = "2024-05-01"


def _run(spark, tmp_path, target_rows, staged_flights, ds=DAY):
    wh = warehouse.open_warehouse(spark, str(tmp_path / "wh"))
    if target_rows:
        sinks.insert_rows(spark.createDataFrame(
            target_rows, "first_seen timestamp_ntz, icao24 string, adep string, ades string, "
                         "year int, month int, day int"), wh.target)
    silver = str(tmp_path / "silver")
    cleaning.run_clean_basic(flights_df(spark, staged_flights), silver)
    first = warehouse.run_load(spark, silver, wh, ds).count()
    second = warehouse.run_load(spark, silver, wh, ds).count()
    return first, second, wh


def test_new_key_on_the_day(spark, tmp_path):
    assert _run(spark, tmp_path, [], [flight()])[:2] == (1, 0)


def test_existing_key_with_other_destination_is_left_alone(spark, tmp_path):
    existing = [(ts("2024-05-01 10:00:00"), "abc123", "EDDF", "EGLL", 2024, 5, 1)]
    first, second, wh = _run(spark, tmp_path, existing, [flight()])
    assert (first, second) == (0, 0)
    assert [r["ades"] for r in warehouse.target_rows(spark, wh).collect()] == ["EGLL"]


def test_new_key_on_another_day_is_not_a_candidate(spark, tmp_path):
    other = flight(first_seen=ts("2024-05-02 10:00:00"), last_seen=ts("2024-05-02 11:00:00"))
    assert _run(spark, tmp_path, [], [other])[:2] == (0, 0)


def test_two_rows_with_one_new_key_are_both_inserted(spark, tmp_path):
    assert _run(spark, tmp_path, [], [flight(id=1), flight(id=2)])[:2] == (2, 0)


def test_null_aircraft_is_inserted_every_run(spark, tmp_path):
    assert _run(spark, tmp_path, [], [flight(icao24=None)])[:2] == (1, 1)


def test_all_days_when_no_day_is_given(spark, tmp_path):
    other = flight(id=2, first_seen=ts("2024-05-02 10:00:00"), last_seen=ts("2024-05-02 11:00:00"))
    first, second, wh = _run(spark, tmp_path, [], [flight(), other], ds=None)
    assert (first, second) == (2, 0)
    days = sorted(r["day"] for r in warehouse.target_rows(spark, wh).collect())
    assert days == [1, 2]


def test_silver_without_data_files_fails(spark, tmp_path):
    empty = tmp_path / "silver"
    empty.mkdir()
    (empty / "_SUCCESS").write_text("")
    wh = warehouse.open_warehouse(spark, str(tmp_path / "wh"))
    try:
        warehouse.run_load(spark, str(empty), wh)
    except FileNotFoundError:
        return
    raise AssertionError("loading empty silver should fail")


def test_existing_rows_survive_reopening(spark, tmp_path):
    wh = warehouse.open_warehouse(spark, str(tmp_path / "wh"), "keep_rows_db")
    sinks.insert_rows(spark.createDataFrame(
        [(datetime(2024, 1, 1, 1), "x", "A", "B", 2024, 1, 1)],
        "first_seen timestamp_ntz, icao24 string, adep string, ades string, "
        "year int, month int, day int"), wh.target)
    again = warehouse.open_warehouse(spark, str(tmp_path / "wh"), "keep_rows_db")
    assert warehouse.target_rows(spark, again).count() == 1


def test_a_day_merge_reads_only_that_day_of_the_target(spark, tmp_path):
    wh = warehouse.open_warehouse(spark, str(tmp_path / "pruned"))
    staged = merge.stage_rows(add_date_parts(flights_df(spark, [flight()])))
    new = merge.new_rows(staged, spark.table(wh.target), "2024-05-01")
    plan = new._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert all(c in filters for c in ("year", "month", "day"))
