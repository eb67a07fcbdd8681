"""Continuous insert-only merge of cleaned flights into the warehouse table.

Each micro-batch keeps one staged row per new non-null (icao24, first_seen)
key, drops keys the target already holds and appends the rest.  Because the
check runs against the target itself, replaying a batch after a failure
inserts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from contrail import schemas as S
from contrail.operators import merge
from contrail.plans.warehouse import Warehouse
from contrail.session import ensure_checkpoint_dir
from contrail.sources import sinks


def one_row_per_key(staged: DataFrame) -> DataFrame:
    """One staged row per non-null key; partial aggregation keeps a key that
    repeats many times from landing in one task."""
    rest = [c for c in S.WAREHOUSE_FLIGHT_COLUMNS if c not in S.MERGE_KEY]
    picked = (staged.where(F.col("icao24").isNotNull() & F.col("first_seen").isNotNull())
              .groupBy(*S.MERGE_KEY).agg(F.min(F.struct(*rest)).alias("r")))
    return picked.select(*S.MERGE_KEY, *[F.col(f"r.{c}").alias(c) for c in rest]).select(
        *S.WAREHOUSE_FLIGHT_COLUMNS)


def merge_batch(batch: DataFrame, wh: Warehouse) -> None:
    spark = batch.sparkSession
    ensure_checkpoint_dir(spark)
    staged = one_row_per_key(merge.stage_rows(batch))
    new = merge.new_rows(staged, spark.table(wh.target)).checkpoint(eager=True)
    sinks.insert_rows(new, wh.target)


def start_merge(spark: SparkSession, silver_root: str, schema: StructType, wh: Warehouse,
                checkpoint: str, files_per_batch: int = 4,
                available_now: bool = True) -> StreamingQuery:
    """Start merging silver files as they arrive below ``silver_root``."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(silver_root))
    writer = (stream.writeStream.foreachBatch(lambda batch, _epoch: merge_batch(batch, wh))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
