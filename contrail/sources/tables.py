"""Readers for the input tables of a data folder.

A data folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHTS = "flight_list"
AIRPORTS = "airport_list"
FILES = "flight_files"
LOADED = "loaded_flights"
EARLIER = "earlier_flight_list"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def flight_list(spark: SparkSession, root: str) -> DataFrame:
    """Raw flight rows as delivered, with the source file they came from."""
    return read_table(spark, root, FLIGHTS)


def airport_list(spark: SparkSession, root: str) -> DataFrame:
    """The airport list as read from its CSV export: every column is text."""
    return read_table(spark, root, AIRPORTS)


def flight_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of landed source files, one row per file."""
    return read_table(spark, root, FILES)


def loaded_flights(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse flights table as earlier loads left it."""
    return read_table(spark, root, LOADED)
