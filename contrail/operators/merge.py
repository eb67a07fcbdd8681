"""The insert-only merge of cleaned flights into the warehouse flights table.

A staged row is new when no target row has the same ``icao24`` and
``first_seen`` under plain equality, so a NULL key never matches and is
inserted on every run, and two new staged rows with one key are both
inserted.  Existing rows are never updated or deleted.  The merge is a
left-anti join followed by an append: no row passes through the driver.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.operators.cleaning import align_by_name



def stage_rows(silver: DataFrame) -> DataFrame:
    """The seven warehouse columns of silver rows, bound by name."""
    return align_by_name(silver, S.WAREHOUSE_FLIGHT_SCHEMA)


def day_filter(ds: str):
    y, m, d = (int(p) for p in ds.split("-"))
    return (F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d)


def first_seen_in_day(ds: str):
    """``first_seen`` within the day: pushed into the Parquet scan as a range."""
    start = date.fromisoformat(ds)
    end = start + timedelta(days=1)
    return ((F.col("first_seen") >= F.lit(f"{start} 00:00:00").cast("timestamp_ntz"))
            & (F.col("first_seen") < F.lit(f"{end} 00:00:00").cast("timestamp_ntz")))


def new_rows(staged: DataFrame, target: DataFrame, ds: str | None = None) -> DataFrame:
    """Staged rows whose (icao24, first_seen) is not in the target.

    With ``ds``, only staged rows of that day are candidates and only that day's
    partition of the target is read: a match needs an equal ``first_seen``, so no
    other target row can match.
    """
    if ds is not None:
        staged = staged.where(day_filter(ds))
        target = target.where(day_filter(ds) & first_seen_in_day(ds))
    # Distinct keys: a key repeated many times in the target joins as one row.
    keys = target.select(*S.MERGE_KEY).where(
        F.col("icao24").isNotNull() & F.col("first_seen").isNotNull()).distinct()
    cond = (staged["icao24"] == keys["icao24"]) & (staged["first_seen"] == keys["first_seen"])
    return staged.join(keys, cond, "left_anti").select(*S.WAREHOUSE_FLIGHT_COLUMNS)


def merge_counts_by_day(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Per day: staged rows, rows the merge inserts and rows already loaded."""
    inserted = new_rows(staged, target).groupBy("year", "month", "day").agg(
        F.count("*").alias("inserted"))
    per = staged.groupBy("year", "month", "day").agg(F.count("*").alias("staged"))
    j = per.join(inserted, ["year", "month", "day"], "left")
    ins = F.coalesce(F.col("inserted"), F.lit(0))
    return j.select("year", "month", "day", F.col("staged").cast("bigint"),
                    ins.cast("bigint").alias("inserted"),
                    (F.col("staged") - ins).cast("bigint").alias("already_loaded"))


def stage_target_conflicts(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Staged rows already in the target whose airports differ there.

    One row per (staged row, target row) pair with equal keys, so repeated
    target rows give repeated pairs.
    """
    t = target.where(F.col("icao24").isNotNull() & F.col("first_seen").isNotNull()).select(
        "icao24", "first_seen", F.col("adep").alias("target_adep"),
        F.col("ades").alias("target_ades"))
    s = staged.select("icao24", "first_seen", F.col("adep").alias("staged_adep"),
                      F.col("ades").alias("staged_ades"))
    differs = (~F.col("staged_adep").eqNullSafe(F.col("target_adep"))
               | ~F.col("staged_ades").eqNullSafe(F.col("target_ades")))
    return s.join(t, ["icao24", "first_seen"]).where(differs).select(
        "icao24", "first_seen", "staged_adep", "staged_ades", "target_adep", "target_ades")


def target_duplicate_keys(target: DataFrame) -> DataFrame:
    return (target.where(F.col("icao24").isNotNull())
            .groupBy("icao24", "first_seen").agg(F.count("*").cast("bigint").alias("rows"))
            .where(F.col("rows") > 1))
