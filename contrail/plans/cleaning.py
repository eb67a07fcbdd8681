"""Cleaning jobs: bronze flights to silver, plus the reports around cleaning."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.operators import airports as airport_ops
from contrail.operators import cleaning, quality, traffic
from contrail.plans.inputs import Inputs
from contrail.plans.sql import CLEAN_AIRPORTS_CTE, STRICT_SILVER_CTE, over_strict, with_ctes
from contrail.session import fresh_dir
from contrail.sources import files as file_sources
from contrail.sources import sinks, tables



@dataclass
class CleanReport:
    rows_in: int
    rows_out: int


def run_clean_basic(bronze: DataFrame, silver_root: str) -> CleanReport:
    """Clean bronze the light way and replace silver; counts come from the
    write job itself (no second pass)."""
    seen, kept = Observation("bronze_rows"), Observation("silver_rows")
    rows = cleaning.clean_basic(bronze.observe(seen, F.count("*").alias("n")))
    rows = rows.observe(kept, F.count("*").alias("n"))
    sinks.write_silver(rows.select(*S.BASIC_SILVER_COLUMNS), silver_root)
    return CleanReport(seen.get["n"], kept.get["n"])


def run_clean_strict(bronze: DataFrame, silver_root: str) -> CleanReport:
    seen, kept = Observation("bronze_rows"), Observation("silver_rows")
    rows = cleaning.clean_strict(bronze.observe(seen, F.count("*").alias("n")))
    rows = rows.observe(kept, F.count("*").alias("n"))
    sinks.write_silver(rows, silver_root)
    return CleanReport(seen.get["n"], kept.get["n"])


def read_silver(spark: SparkSession, silver_root: str) -> DataFrame:
    """Silver as written, date-part columns recovered from the folders."""
    file_sources.list_data_files(spark, silver_root)
    return file_sources.scan_partitioned(spark, silver_root)


def clean_basic(spark: SparkSession, root: str) -> DataFrame:
    """Light cleaning of all flights into a fresh silver folder, read back."""
    silver = fresh_dir(spark, "silver-basic")
    run_clean_basic(tables.flight_list(spark, root), silver)
    return read_silver(spark, silver).select(*S.BASIC_SILVER_COLUMNS)


CLEAN_BASIC_SQL = """
SELECT id, icao24, flt_id, dof, upper(adep) AS adep, upper(ades) AS ades, adep_p, ades_p,
       registration, model, typecode, icao_aircraft_class, icao_operator, first_seen,
       last_seen, version, unix_time, source_file,
       CAST(year(first_seen) AS INTEGER) AS year, CAST(month(first_seen) AS INTEGER) AS month,
       CAST(day(first_seen) AS INTEGER) AS day
FROM flight_list WHERE first_seen IS NOT NULL
"""


def clean_strict(spark: SparkSession, root: str) -> DataFrame:
    """Strict cleaning of all flights into a fresh silver folder, read back."""
    silver = fresh_dir(spark, "silver-strict")
    run_clean_strict(tables.flight_list(spark, root), silver)
    return read_silver(spark, silver).select(*S.STRICT_SILVER_COLUMNS)


CLEAN_STRICT_SQL = over_strict("SELECT * FROM strict")


def deduplicate_flights(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.deduplicate_flights(tables.flight_list(spark, root))


DEDUPLICATE_FLIGHTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id, first_seen, last_seen
    ORDER BY version DESC NULLS LAST, icao24 NULLS LAST, flt_id NULLS LAST, dof NULLS LAST,
      adep NULLS LAST, ades NULLS LAST, adep_p NULLS LAST, ades_p NULLS LAST,
      registration NULLS LAST, model NULLS LAST, typecode NULLS LAST,
      icao_aircraft_class NULLS LAST, icao_operator NULLS LAST, unix_time NULLS LAST,
      source_file NULLS LAST) AS rn
  FROM flight_list) WHERE rn = 1
"""


def flight_durations(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.flight_durations(tables.flight_list(spark, root))


FLIGHT_DURATIONS_SQL = """
SELECT id, first_seen, last_seen,
  (epoch_us(last_seen) - epoch_us(first_seen)) // 1000000 AS flight_duration_sec,
  ((epoch_us(last_seen) - epoch_us(first_seen)) // 1000000) // 60 AS flight_duration_min,
  ((epoch_us(last_seen) - epoch_us(first_seen)) // 1000000) // 3600 AS flight_duration_hour
FROM flight_list WHERE first_seen IS NOT NULL AND last_seen IS NOT NULL
"""


def standardize_models(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.model_spellings(tables.flight_list(spark, root))


STANDARDIZE_MODELS_SQL = r"""
SELECT model AS raw_model,
       nullif(upper(trim(regexp_replace(model, '\s+', ' ', 'g'))), '') AS standard_model,
       count(*)::BIGINT AS rows
FROM flight_list WHERE model IS NOT NULL GROUP BY model
"""


def rejected_flights(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the rows strict cleaning removes, with the rule each breaks."""
    folder = fresh_dir(spark, "quarantine")
    rejected = cleaning.rejected_rows(tables.flight_list(spark, root))
    sinks.write_table(rejected, folder)
    return spark.read.parquet(folder)


REJECTED_FLIGHTS_SQL = """
WITH r AS (
  SELECT *, CASE
    WHEN id IS NULL THEN 'missing_id' WHEN icao24 IS NULL THEN 'missing_icao24'
    WHEN dof IS NULL THEN 'missing_dof' WHEN adep IS NULL THEN 'missing_adep'
    WHEN ades IS NULL THEN 'missing_ades' WHEN first_seen IS NULL THEN 'missing_first_seen'
    WHEN last_seen IS NULL THEN 'missing_last_seen' WHEN unix_time IS NULL THEN 'missing_unix_time'
    WHEN upper(adep) = upper(ades) THEN 'self_loop' END AS reject_reason
  FROM flight_list
),
d AS (
  SELECT * FROM r WHERE reject_reason IS NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY id, first_seen, last_seen
    ORDER BY version DESC NULLS LAST, icao24 NULLS LAST, flt_id NULLS LAST, dof NULLS LAST,
      upper(adep) NULLS LAST, upper(ades) NULLS LAST, adep_p NULLS LAST, ades_p NULLS LAST,
      registration NULLS LAST,
      nullif(upper(trim(regexp_replace(model, '\\s+', ' ', 'g'))), '') NULLS LAST,
      typecode NULLS LAST, icao_aircraft_class NULLS LAST,
      coalesce(icao_operator, '') NULLS LAST, unix_time NULLS LAST, source_file NULLS LAST,
      adep NULLS LAST, ades NULLS LAST, model NULLS LAST, icao_operator NULLS LAST) AS rn
  FROM d
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
UNION ALL
SELECT * EXCLUDE (rn, reject_reason), 'duplicate' AS reject_reason FROM ranked WHERE rn > 1
"""


def cleaning_funnel(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_funnel(tables.flight_list(spark, root))


CLEANING_FUNNEL_SQL = with_ctes(STRICT_SILVER_CTE, select="""
, req AS (SELECT * FROM flight_list WHERE id IS NOT NULL AND icao24 IS NOT NULL
          AND dof IS NOT NULL AND adep IS NOT NULL AND ades IS NOT NULL
          AND first_seen IS NOT NULL AND last_seen IS NOT NULL AND unix_time IS NOT NULL)
SELECT 1 AS stage_order, 'raw' AS stage, (SELECT count(*) FROM flight_list)::BIGINT AS rows
UNION ALL SELECT 2, 'basic', (SELECT count(*) FROM flight_list WHERE first_seen IS NOT NULL)
UNION ALL SELECT 3, 'required', (SELECT count(*) FROM req)
UNION ALL SELECT 4, 'no_self_loops', (SELECT count(*) FROM req WHERE upper(adep) <> upper(ades))
UNION ALL SELECT 5, 'deduplicated', (SELECT count(*) FROM strict)
""")


def clean_airports(spark: SparkSession, root: str) -> DataFrame:
    return airport_ops.clean_airports(tables.airport_list(spark, root))


CLEAN_AIRPORTS_SQL = with_ctes(CLEAN_AIRPORTS_CTE, select="SELECT * FROM clean_air")


def bronze_as_strings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.to_raw_strings(tables.flight_list(spark, root))


BRONZE_AS_STRINGS_SQL = """
SELECT CAST(id AS VARCHAR) AS id, icao24, flt_id, strftime(dof, '%Y-%m-%d %H:%M:%S') AS dof,
  adep, ades, adep_p, ades_p, registration, model, typecode, icao_aircraft_class,
  icao_operator, strftime(first_seen, '%Y-%m-%d %H:%M:%S') AS first_seen,
  strftime(last_seen, '%Y-%m-%d %H:%M:%S') AS last_seen, version,
  CAST(unix_time AS VARCHAR) AS unix_time, source_file
FROM flight_list
"""


def version_supersession(spark: SparkSession, root: str) -> DataFrame:
    return quality.version_supersession(tables.flight_list(spark, root))


VERSION_SUPERSESSION_SQL = """
SELECT id, first_seen, last_seen, list_sort(list(DISTINCT version) FILTER (WHERE version IS NOT NULL)) AS versions,
       max(version) AS kept_version, count(*)::BIGINT AS rows
FROM flight_list
WHERE id IS NOT NULL AND first_seen IS NOT NULL AND last_seen IS NOT NULL
GROUP BY id, first_seen, last_seen HAVING count(DISTINCT version) >= 2
"""


def repeated_flight_ids(spark: SparkSession, root: str) -> DataFrame:
    return traffic.repeated_flight_ids(Inputs(spark, root).strict)


REPEATED_FLIGHT_IDS_SQL = over_strict(
    "SELECT id, count(*)::BIGINT AS rows FROM strict GROUP BY id HAVING count(*) > 1")


def typecode_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.typecode_audit(tables.flight_list(spark, root))


TYPECODE_AUDIT_SQL = """
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE typecode IS NULL) AS missing,
    count(*) FILTER (WHERE regexp_full_match(typecode, '[A-Z][A-Z0-9]{1,3}')) AS valid,
    count(*) FILTER (WHERE typecode IS NOT NULL
                       AND NOT regexp_full_match(typecode, '[A-Z][A-Z0-9]{1,3}')) AS invalid
  FROM flight_list)
SELECT 'missing' AS category, missing::BIGINT AS rows, missing / n AS share FROM c
UNION ALL SELECT 'valid', valid::BIGINT, valid / n FROM c
UNION ALL SELECT 'invalid', invalid::BIGINT, invalid / n FROM c
"""


def unknown_airport_codes(spark: SparkSession, root: str) -> DataFrame:
    inputs = Inputs(spark, root)
    return traffic.unknown_airport_codes(inputs.strict, inputs.airports)


UNKNOWN_AIRPORT_CODES_SQL = with_ctes(STRICT_SILVER_CTE, CLEAN_AIRPORTS_CTE, select="""
SELECT role, code, count(*)::BIGINT AS flights FROM (
  SELECT 'departure' AS role, adep AS code FROM strict
  UNION ALL SELECT 'arrival', ades FROM strict)
WHERE code NOT IN (SELECT ident FROM clean_air)
GROUP BY role, code
""")


def _day_key():
    return F.col("year") * 10000 + F.col("month") * 100 + F.col("day")


def refresh_silver(spark: SparkSession, bronze_root: str, silver_root: str,
                   state_root: str) -> list[str]:
    """Bring light silver up to date with bronze, touching only changed days.

    The log at ``state_root`` records the data files that held each source file's
    rows of a day.  Where these differ now, the file is new or was landed again: its
    day is cleaned again from all bronze rows of that day and overwritten in silver,
    and then logged.  A rerun finds nothing new; a run stopped before logging redoes
    the same days, so silver always equals a full clean of bronze.  Returns the
    changed source files.
    """
    keys = ["source_file", *S.DATE_PARTS]
    parts = F.array_sort(F.collect_set(F.regexp_extract("path", "[^/]*$", 0)))
    landed = (file_sources.list_landed(spark, bronze_root).groupBy(*keys)
              .agg(F.md5(F.array_join(parts, ",")).alias("held")))
    try:
        log = spark.read.parquet(state_root)
        last = log.groupBy(*keys).agg(F.max_by("held", "run").alias("last"))
        run = (log.agg(F.max("run")).first()[0] or 0) + 1
        # A folder that is gone holds no files.
        held = F.coalesce("held", F.md5(F.lit("")))
        changed = (landed.join(last, keys, "full").where(~held.eqNullSafe(F.col("last")))
                   .select(*keys, held.alias("held")))
    except AnalysisException:
        # No log yet: every landed file is new.
        run, changed = 1, landed
    # One row per (file, day): bounded by files times calendar days.
    pending = changed.select("source_file", *S.DATE_PARTS, "held").collect()
    if not pending:
        return []
    days = sorted({(r["year"], r["month"], r["day"]) for r in pending})
    touched = file_sources.scan_landed(spark, bronze_root).where(
        _day_key().isin([y * 10000 + m * 100 + d for y, m, d in days]))
    sinks.overwrite_days(cleaning.clean_basic(touched.select(*S.RAW_FLIGHT_COLUMNS))
                         .select(*S.BASIC_SILVER_COLUMNS), silver_root)
    left = {tuple(r) for r in touched.select(*S.DATE_PARTS).distinct().collect()}
    sinks.clear_folders(spark, [f"{silver_root}/year={y}/month={m}/day={d}"
                                for y, m, d in days if (y, m, d) not in left])
    (spark.createDataFrame([(*r, run) for r in pending],
                           "source_file string, year int, month int, day int, held string, run int")
     .write.mode("append").parquet(state_root))
    return sorted({r["source_file"] for r in pending})
