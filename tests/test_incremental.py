"""Incremental refresh of light silver from bronze."""

from __future__ import annotations

from pyspark.sql import functions as F

from contrail.operators import cleaning
from contrail.operators.cleaning import add_date_parts
from contrail.plans import cleaning as clean_jobs
from contrail.sources import sinks
from tests.rows import flight, flights_df, ts


def _rows(spark, source, day, ids):
    return flights_df(spark, [flight(id=i, source_file=source,
                                     first_seen=ts(f"2024-05-0{day} 10:00:00"),
                                     last_seen=ts(f"2024-05-0{day} 11:00:00")) for i in ids])


def _silver(spark, root):
    return sorted((r["id"], r["source_file"], r["day"]) for r in
                  clean_jobs.read_silver(spark, root).collect())


def test_refresh_touches_new_days_and_reruns_change_nothing(spark, tmp_path):
    bronze, silver, log = (str(tmp_path / p) for p in ("bronze", "silver", "log"))
    first = _rows(spark, "a", 1, [1, 2]).unionByName(_rows(spark, "a", 2, [3]))
    sinks.write_bronze(add_date_parts(first), bronze)
    assert clean_jobs.refresh_silver(spark, bronze, silver, log) == ["a"]
    assert clean_jobs.refresh_silver(spark, bronze, silver, log) == []

    # A later file adds rows to day 2 and a new day 3; day 1 is left alone.
    sinks.write_bronze(add_date_parts(_rows(spark, "b", 2, [4]).unionByName(
        _rows(spark, "b", 3, [5, 5]))), bronze)
    assert clean_jobs.refresh_silver(spark, bronze, silver, log) == ["b"]
    assert clean_jobs.refresh_silver(spark, bronze, silver, log) == []

    everything = first.unionByName(_rows(spark, "b", 2, [4])).unionByName(
        _rows(spark, "b", 3, [5, 5]))
    full = sorted((r["id"], r["source_file"], r["day"]) for r in
                  cleaning.clean_basic(everything).select("id", "source_file", "day").collect())
    assert _silver(spark, silver) == full
    assert clean_jobs.read_silver(spark, silver).where(F.col("day") == 3).count() == 2
