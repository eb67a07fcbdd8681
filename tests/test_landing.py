"""File gates and landing into bronze."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.plans import cleaning
from tests.rows import flight, flights_df, ts

FULL = S.FLIGHT_COLUMNS


def _manifest(spark, entries):
    """entries: (path, month, columns)."""
    return spark.createDataFrame(
        [(p, 2024, m, 100, ts("2024-12-01 00:00:00"), cols) for p, m, cols in entries],
        S.FILE_MANIFEST_SCHEMA)


def _rows_for(path, n, bad=0, day=1):
    out = []
    for i in range(n):
        start = ts(f"2024-05-{day:02d} 10:00:00") if i >= bad else None
        out.append(flight(id=i, source_file=path, first_seen=start))
    return out


def test_rerun_drops_days_removed_from_bronze(spark, tmp_path):
    silver = str(tmp_path / "silver")
    two_days = flights_df(spark, _rows_for("a", 2, day=1) + _rows_for("a", 2, day=2))
    cleaning.run_clean_basic(two_days, silver)
    one_day = two_days.where(F.dayofmonth("first_seen") == 1)
    report = cleaning.run_clean_basic(one_day, silver)
    assert (report.rows_in, report.rows_out) == (2, 2)
    days = {r["day"] for r in cleaning.read_silver(spark, silver).select("day").collect()}
    assert days == {1}
