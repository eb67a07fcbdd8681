"""Plan shape: no Python in the data path, pushdown and no needless shuffles."""

from __future__ import annotations

from contrail.operators import cleaning, merge
from contrail.plans import gold_reports
from contrail.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_light_cleaning_has_no_shuffle(spark, data_root):
    df = cleaning.clean_basic(tables.flight_list(spark, f"{data_root}/sf0.001"))
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(first_seen)]" in plan


def test_reports_use_no_python(spark, data_root):
    df = gold_reports.busiest_airports(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    flights = tables.flight_list(spark, f"{data_root}/sf0.001")
    plan = _plan(flights.groupBy("source_file").count())
    assert "ReadSchema: struct<source_file:string>" in plan


def test_day_merge_pushes_time_range_into_target_scan(spark, data_root):
    target = tables.loaded_flights(spark, f"{data_root}/sf0.001")
    staged = merge.stage_rows(cleaning.clean_basic(tables.flight_list(spark, f"{data_root}/sf0.001")))
    plan = _plan(merge.new_rows(staged, target, "2024-07-15"))
    assert "GreaterThanOrEqual(first_seen,2024-07-15T00:00)" in plan
    assert "LessThan(first_seen,2024-07-16T00:00)" in plan


def test_day_filter_prunes_partitions(spark, tmp_path):
    from contrail.plans import cleaning as clean_jobs
    from tests.rows import flight, flights_df, ts
    silver = str(tmp_path / "silver")
    rows = [flight(id=i, first_seen=ts(f"2024-05-0{d} 10:00:00"),
                   last_seen=ts(f"2024-05-0{d} 11:00:00")) for i, d in enumerate((1, 2, 3))]
    clean_jobs.run_clean_basic(flights_df(spark, rows), silver)
    df = cleaning.filter_day(clean_jobs.read_silver(spark, silver), "2024-05-02")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "(day#" in plan
    assert [r["id"] for r in df.collect()] == [1]
