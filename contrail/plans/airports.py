"""The airport table, from the list as it is published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail import schemas as S
from contrail.operators.airports import clean_airports
from contrail.sources import files, sinks


def load_airports_csv(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Type and clean the airports of a CSV file with a header, and write them as Parquet.

    Columns are found by their names; one that the file lacks is null.  An empty field is
    null, quoted or not, and every other text stays as it is: 'NA' is a continent.
    """
    raw = files.scan_csv(spark, csv_path, infer=False)
    text = [(F.nullif(c, F.lit("")) if c in raw.columns else F.lit(None).cast("string")).alias(c)
            for c in S.AIRPORT_COLUMNS]
    sinks.write_table(clean_airports(raw.select(*text)), target)
    return spark.read.parquet(target)
