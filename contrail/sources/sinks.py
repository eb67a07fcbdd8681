"""Writers of the lake layers, CSV exports and warehouse tables.

Writes go to folders the caller names.  Before writing, rows are rebalanced
on the partition columns so each partition folder gets a few well-sized files
instead of one small file per task.
"""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas as S
from contrail.operators.cleaning import align_by_name

BRONZE_PARTITIONS = ["year", "month", "day", "source_file"]


def _rebalanced(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.hint("rebalance", *columns)


def write_bronze(df: DataFrame, root: str) -> None:
    """Land rows split by day and source file.

    Dynamic partition overwrite replaces only the (day, file) folders present
    in ``df``: landing a file again replaces that file's rows on the days it
    covers and leaves other files' rows for those days alone.
    """
    (_rebalanced(df, BRONZE_PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*BRONZE_PARTITIONS).parquet(root))


def clear_folders(spark: SparkSession, folders: list[str]) -> None:
    """Overwrite partition folders with an empty file each, several at a time."""
    with ThreadPool(8) as writers:
        writers.map(lambda folder: spark.range(0).coalesce(1).write.mode("overwrite").parquet(folder),
                    folders, chunksize=1)


def write_silver(df: DataFrame, root: str) -> None:
    """Replace the whole silver dataset, partitioned by day.

    A day absent from ``df`` disappears from silver.
    """
    (_rebalanced(df, S.DATE_PARTS).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*S.DATE_PARTS).parquet(root))


def overwrite_days(df: DataFrame, root: str) -> None:
    """Replace only the day partitions present in ``df``."""
    (_rebalanced(df, S.DATE_PARTS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*S.DATE_PARTS).parquet(root))


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; fields with commas or quotes are quoted, inner
    quotes doubled, and surrounding spaces kept (the writer trims them by
    default)."""
    (df.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def warehouse_table(database: str, name: str) -> str:
    return f"`{database}`.`{name}`"


def ensure_tables(spark: SparkSession, database: str, location: str) -> tuple[str, str]:
    """Create the warehouse ``flights`` table and its ``flights_stage`` twin
    if absent; existing rows are kept.  Returns their qualified names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in S.WAREHOUSE_FLIGHT_SCHEMA)
    names = []
    for name in ("flights", "flights_stage"):
        table = warehouse_table(database, name)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
                  f"PARTITIONED BY (year, month, day) LOCATION '{location}/{name}'")
        names.append(table)
    return names[0], names[1]


def insert_rows(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """Insert by position after binding columns by name."""
    spark = df.sparkSession
    aligned = align_by_name(df, S.WAREHOUSE_FLIGHT_SCHEMA)
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        _rebalanced(aligned, S.DATE_PARTS).write.insertInto(table, overwrite=overwrite)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
