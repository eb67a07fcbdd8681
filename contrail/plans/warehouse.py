"""Warehouse load: stage silver flights and merge new ones into the flights
table with an insert-only merge; plus the reports around the merge."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import merge
from contrail.plans.cleaning import read_silver
from contrail.plans.inputs import Inputs
from contrail.plans.sql import over_strict
from contrail.session import ensure_checkpoint_dir
from contrail.sources import sinks, tables


@dataclass
class Warehouse:
    """Names of the target and staging tables of one warehouse."""

    database: str
    location: str
    target: str
    stage: str


def open_warehouse(spark: SparkSession, location: str, database: str | None = None) -> Warehouse:
    """Create the warehouse tables below ``location`` if absent, keeping rows."""
    database = database or f"warehouse_{uuid.uuid4().hex[:8]}"
    target, stage = sinks.ensure_tables(spark, database, location)
    return Warehouse(database, location, target, stage)


def stage_silver(spark: SparkSession, silver: DataFrame, wh: Warehouse) -> None:
    """Replace staging with the warehouse columns of every silver row."""
    sinks.insert_rows(merge.stage_rows(silver), wh.stage, overwrite=True)


def merge_insert_only(spark: SparkSession, wh: Warehouse, ds: str | None = None) -> DataFrame:
    """Append staged rows whose (icao24, first_seen) the target lacks.

    The new rows are checkpointed before the append, so the append never
    reads the table it writes and a retried task cannot see its own output.
    Returns the inserted rows.
    """
    ensure_checkpoint_dir(spark)
    new = merge.new_rows(spark.table(wh.stage), spark.table(wh.target), ds)
    frozen = new.checkpoint(eager=True)
    sinks.insert_rows(frozen, wh.target)
    return frozen


def run_load(spark: SparkSession, silver_root: str, wh: Warehouse,
             ds: str | None = None) -> DataFrame:
    """Stage all of silver, then merge one day (``ds``) or all days.

    Fails when silver holds no data files.  Returns the inserted rows.
    """
    silver = read_silver(spark, silver_root)
    stage_silver(spark, silver, wh)
    return merge_insert_only(spark, wh, ds)


def _staged_strict(inputs: Inputs) -> DataFrame:
    return merge.stage_rows(inputs.strict)


_STAGED_CTE = ", staged AS (SELECT first_seen, icao24, adep, ades, year, month, day FROM strict)"


def merge_counts_by_day(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return merge.merge_counts_by_day(_staged_strict(inputs), tables.loaded_flights(spark, root))


MERGE_COUNTS_BY_DAY_SQL = over_strict(_STAGED_CTE + """
, ins AS (
  SELECT * FROM staged s WHERE NOT EXISTS (
    SELECT 1 FROM loaded_flights t WHERE t.icao24 = s.icao24 AND t.first_seen = s.first_seen))
SELECT year, month, day, count(*)::BIGINT AS staged,
  (SELECT count(*) FROM ins i WHERE i.year = s.year AND i.month = s.month AND i.day = s.day)::BIGINT
    AS inserted,
  (count(*) - (SELECT count(*) FROM ins i WHERE i.year = s.year AND i.month = s.month
               AND i.day = s.day))::BIGINT AS already_loaded
FROM staged s GROUP BY year, month, day
""")


def stage_target_conflicts(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return merge.stage_target_conflicts(_staged_strict(inputs), tables.loaded_flights(spark, root))


STAGE_TARGET_CONFLICTS_SQL = over_strict(_STAGED_CTE + """
SELECT s.icao24, s.first_seen, s.adep AS staged_adep, s.ades AS staged_ades,
       t.adep AS target_adep, t.ades AS target_ades
FROM staged s JOIN loaded_flights t ON t.icao24 = s.icao24 AND t.first_seen = s.first_seen
WHERE s.adep IS DISTINCT FROM t.adep OR s.ades IS DISTINCT FROM t.ades
""")


def target_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return merge.target_duplicate_keys(tables.loaded_flights(spark, root))


TARGET_DUPLICATE_KEYS_SQL = """
SELECT icao24, first_seen, count(*)::BIGINT AS rows FROM loaded_flights
WHERE icao24 IS NOT NULL GROUP BY icao24, first_seen HAVING count(*) > 1
"""

def target_rows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.table(wh.target).select(
        "first_seen", "icao24", "adep", "ades", F.col("year").cast("int"),
        F.col("month").cast("int"), F.col("day").cast("int"))
