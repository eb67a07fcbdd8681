"""Duplicate handling and distributed numbering."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from contrail.operators import dedup
from contrail.operators.numbering import number_rows
from tests.rows import flight, flights_df, ts


def test_hot_group_of_copies_collapses_to_one(spark):
    # A third of all rows are copies of one flight.
    rows = [flight()] * 300 + [flight(id=i) for i in range(2, 602)]
    df = flights_df(spark, rows).repartition(7)
    out = dedup.keep_preferred(df, ["id", "first_seen", "last_seen"], "version",
                               ["icao24", "flt_id"])
    assert out.count() == 601
    assert out.where(F.col("id") == 1).count() == 1


def test_mark_duplicates_exactly_one_first_per_key(spark):
    rows = ([flight(id=1)] * 3 + [flight(id=1, first_seen=ts("2024-05-01 09:00:00"))]
            + [flight(id=2)] + [flight(id=None)] * 2)
    df = flights_df(spark, rows).repartition(3)
    marked = dedup.mark_duplicates(df, ["id"], ["first_seen", "last_seen"])
    per = {(r["id"], r["is_duplicate"]): r["n"] for r in
           marked.groupBy("id", "is_duplicate").agg(F.count("*").alias("n")).collect()}
    assert per == {(1, False): 1, (1, True): 3, (2, False): 1, (None, False): 1, (None, True): 1}
    first = marked.where((F.col("id") == 1) & ~F.col("is_duplicate")).first()
    assert first["first_seen"] == ts("2024-05-01 09:00:00")


def test_duplicate_rows_null_keys_are_equal(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "ident string")
    out = sorted((r["ident"] or "") for r in dedup.duplicate_rows(df, ["ident"]).collect())
    assert out == ["", "", "a", "a"]


def test_numbering_follows_the_order(spark):
    values = random.Random(7).sample(range(100_000), 5000)
    df = spark.createDataFrame([(v,) for v in values], "v int").repartition(9)
    small = {r["v"]: r["n"] for r in number_rows(df, [F.col("v")], "n").collect()}
    expected = {v: i + 1 for i, v in enumerate(sorted(values))}
    assert small == expected


def test_numbering_independent_of_partition_count(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3001).alias("v"))
    for parts in (1, 4, 16):
        out = number_rows(df.repartition(parts), [F.col("v").desc()], "n", start=0)
        got = {r["v"]: r["n"] for r in out.collect()}
        assert got == {v: i for i, v in enumerate(sorted(got, reverse=True))}


def test_row_identity_is_the_same_however_the_scan_is_split(spark, tmp_path):
    path = str(tmp_path / "flights")
    flights_df(spark, [flight(id=i) for i in range(500)]).repartition(3).write.parquet(path)

    def identities(split_bytes: str) -> set:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        tagged = dedup.tag_rows(spark.read.parquet(path))
        return {(r["id"], *r[dedup.ROW_TAG]) for r in tagged.collect()}

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        assert identities("2k") == identities("128m")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_one_row_per_key_is_kept_before_the_shuffle(spark):
    df = flights_df(spark, [flight(id=1), flight(id=1)])
    kept = dedup.keep_preferred(df, ["id"], "version", ["icao24"])
    assert "WindowGroupLimit" in kept._jdf.queryExecution().toString()
