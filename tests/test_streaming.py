"""Streaming landing and merge survive a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F
from contrail.plans import cleaning, warehouse
from contrail.streaming import merge as stream_merge
from tests.rows import flight, flights_df


def _land_file(spark, rows, folder):
    flights_df(spark, rows).coalesce(1).write.parquet(folder)


def test_merge_stream_adds_each_new_key_once(spark, tmp_path):
    silver = str(tmp_path / "silver")
    rows = [flight(id=1), flight(id=2), flight(id=3, icao24="zzz"), flight(id=4, icao24=None)]
    cleaning.run_clean_strict(flights_df(spark, rows), silver)
    wh = warehouse.open_warehouse(spark, str(tmp_path / "wh"))
    schema = cleaning.read_silver(spark, silver).schema
    ckpt = str(tmp_path / "ckpt")
    for _ in range(2):
        stream_merge.start_merge(spark, silver, schema, wh, ckpt).awaitTermination()
    # Replaying a batch by hand must not add rows either.
    stream_merge.merge_batch(cleaning.read_silver(spark, silver), wh)
    keys = sorted((r["icao24"], str(r["first_seen"])) for r in
                  warehouse.target_rows(spark, wh).where(F.col("icao24").isNotNull()).collect())
    assert keys == [("abc123", "2024-05-01 10:00:00"), ("zzz", "2024-05-01 10:00:00")]
    assert warehouse.target_rows(spark, wh).count() == 2
