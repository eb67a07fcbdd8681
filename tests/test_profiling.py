"""Profiling statistics against pandas and exact counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from contrail.functions.columns import is_plain_decimal, typecode_is_valid
from contrail.operators import profiling


def test_describe_matches_pandas(spark):
    rnd = np.random.default_rng(3)
    pdf = pd.DataFrame({
        "x": rnd.integers(-1000, 1000, 501).astype("int64"),
        "s": rnd.choice(["b", "a", "c", None], 501),
    })
    pdf.loc[::17, "x"] = None
    df = spark.createDataFrame(pdf.astype({"x": "Int64"}).astype(object).where(pdf.notna(), None),
                               "x bigint, s string")
    got = {r["column_name"]: r for r in profiling.describe_all(df).collect()}
    want = pdf["x"].dropna().astype(float).describe()
    x = got["x"]
    assert x["count"] == want["count"]
    for ours, theirs in [("mean", "mean"), ("std", "std"), ("min", "min"), ("p25", "25%"),
                         ("p50", "50%"), ("p75", "75%"), ("max", "max")]:
        assert x[ours] == pytest.approx(want[theirs], rel=1e-9)
    counts = pdf["s"].value_counts()
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
    assert (got["s"]["unique"], got["s"]["top"], got["s"]["freq"]) == (len(counts), top[0], top[1])


def test_exact_quantiles_interpolate(spark):
    pairs = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4]]
                                  + [("b", 10.0)], "column_name string, x double")
    got = {r["column_name"]: (r["0"], r["1"]) for r in
           profiling.exact_quantiles(pairs, [0.5, 0.25]).collect()}
    assert got == {"a": (2.5, 1.75), "b": (10.0, 10.0)}


def test_approx_distinct_within_ten_percent(spark):
    df = spark.range(0, 20000).select(
        (F.col("id") % 9000).alias("a"), (F.col("id") % 7).cast("string").alias("b"),
        F.lit(None).cast("string").alias("c"))
    got = {r["column_name"]: r["approx_distinct"] for r in
           profiling.approx_distinct_counts(df).collect()}
    assert abs(got["a"] - 9000) <= 900 and abs(got["b"] - 7) <= 1 and got["c"] == 0


def test_null_fractions_and_schema(spark):
    df = spark.createDataFrame([(1, None), (None, "")], "a bigint, b string")
    nulls = {r["column_name"]: r["null_fraction"] for r in profiling.null_fractions(df).collect()}
    assert nulls == {"a": 0.5, "b": 0.5}
    schema = [tuple(r) for r in profiling.schema_report(df).collect()]
    assert schema == [(1, "a", "bigint", 1), (2, "b", "string", 1)]


def test_nan_counts_as_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (2.0,)], "x double")
    got = profiling.null_fractions(df).first()
    assert got["null_fraction"] == 0.5


def test_approximate_describe_close_to_exact(spark):
    df = spark.range(0, 10001).select(F.col("id").alias("x"))
    exact = profiling.describe_all(df).first()
    approx = profiling.describe_all(df, approximate=True).first()
    assert exact["p50"] == 5000.0
    assert abs(approx["p50"] - exact["p50"]) <= 10 and abs(approx["p75"] - exact["p75"]) <= 10


def test_patterns_match_the_whole_text(spark):
    df = spark.createDataFrame([("A320", "12.5"), ("A320\n", "12.5\n")], "t string, n string")
    got = df.select(typecode_is_valid("t"), is_plain_decimal("n")).collect()
    assert [tuple(r) for r in got] == [(True, True), (False, False)]
