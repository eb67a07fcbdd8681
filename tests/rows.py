"""Small flight and airport rows built by the tests.

All values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas as S


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def flight(**overrides) -> dict:
    """A valid raw flight; keyword arguments replace single fields."""
    base = {
        "id": 1, "icao24": "abc123", "flt_id": "DLH123",
        "dof": ts("2024-05-01 00:00:00"), "adep": "EDDF", "ades": "LFPG",
        "adep_p": "EDDF", "ades_p": "LFPG", "registration": "D-ABCD", "model": "JET 1",
        "typecode": "A320", "icao_aircraft_class": "L2J", "icao_operator": "DLH",
        "first_seen": ts("2024-05-01 10:00:00"), "last_seen": ts("2024-05-01 11:30:00"),
        "version": "v1.2", "unix_time": 1714557600,
        "source_file": "landing/flight_list_202405.parquet",
    }
    base.update(overrides)
    return base


def flights_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in S.RAW_FLIGHT_COLUMNS) for r in rows],
                                 S.RAW_FLIGHT_SCHEMA)
