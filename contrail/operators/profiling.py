"""Table profiling: shape, schema, statistics, distinct counts and null shares.

All statistics are computed with aggregations over the whole table (no
sampling).  Wide per-column statistics unpivot the table into
(column, value) pairs and aggregate those, which combines partial results
map-side and keeps the plan one job deep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import epoch_micros
from contrail.operators.numbering import place_rows



def table_shape(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").alias("row_count")).select(
        F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("column_count"))


def schema_report(df: DataFrame) -> DataFrame:
    fields = df.schema.fields
    counts = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").cast("bigint").alias("non_null"))
        for i, f in enumerate(fields)])))


def _missing(field: T.StructField) -> Column:
    """NULL, and for floating-point columns also NaN, counts as missing."""
    c = F.col(field.name)
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_fractions(df: DataFrame) -> DataFrame:
    agg = df.agg(F.count("*").alias("__n"),
                 *[F.count_if(_missing(f)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.try_divide(f"c{i}", "__n").cast("double").alias("null_fraction"))
        for i, c in enumerate(df.columns)])))


def _as_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of the non-null values, values as text."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, value string")
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("p")).select("p.*")
    return pairs.where(F.col("value").isNotNull())


def _all_columns(df: DataFrame, names: list[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column.

    Values are compared as text, which keeps every type's distinctness
    (timestamps and integers have one text form per value).
    """
    per_value = _as_text(df, df.columns).distinct()
    per_col = per_value.groupBy("column_name").agg(F.count("*").alias("distinct_count"))
    return (_all_columns(df, df.columns).join(per_col, "column_name", "left")
            .select("column_name", F.coalesce("distinct_count", F.lit(0)).cast("bigint")
                    .alias("distinct_count")))


def _sketch_input(c: str, dt: T.DataType) -> Column:
    # The HLL sketch takes integers, strings and binary; other types go in as text.
    if isinstance(dt, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return F.col(c)
    return F.col(c).cast("string")


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column.

    Each column gets a mergeable HyperLogLog sketch with 2^lg_k buckets
    (relative error about 1%), of a few kilobytes whatever the input size.
    """
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f.name, f.dataType), lg_k))
                   .alias(f"c{i}") for i, f in enumerate(df.schema.fields)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(df.columns)])))


def _is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def _numeric_value(c: str, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampNTZType):
        return (epoch_micros(c) / 1e6).cast("double")
    if isinstance(dt, T.TimestampType):
        return (F.unix_micros(F.col(c)) / 1e6).cast("double")
    if isinstance(dt, T.DateType):
        return (F.datediff(F.col(c), F.lit("1970-01-01").cast("date")) * 86400.0).cast("double")
    return F.col(c).cast("double")


def exact_quantiles(pairs: DataFrame, quantiles: list[float]) -> DataFrame:
    """Exact quantiles per ``column_name`` of ``x`` by linear interpolation.

    The value at quantile q sits at position q * (n - 1) of a column's sorted
    values.  Equal values are counted first, so that a frequent one is a single
    row; running counts over the sorted values then give the positions that each
    one fills.
    """
    spark = pairs.sparkSession
    counted = place_rows(pairs.groupBy("column_name", "x").agg(F.count("*").alias("n")),
                         [F.col("column_name").asc(), F.col("x").asc()], "n", "before")
    # One row per column: small enough to bring to the driver.
    sizes = sorted((r["column_name"], r["n"]) for r in
                   counted.groupBy("column_name").agg(F.sum("n").alias("n")).collect())
    wanted_rows, start = [], 0
    for name, n in sizes:
        for i, q in enumerate(quantiles):
            h = q * (n - 1)
            lo, hi = int(h // 1), int(-(-h // 1))
            wanted_rows += [(name, i, h - lo, start + lo, "lo"), (name, i, h - lo, start + hi, "hi")]
        start += n
    wanted = spark.createDataFrame(
        wanted_rows, "column_name string, qi int, frac double, g bigint, side string")
    hits = counted.join(F.broadcast(wanted), "column_name").where(
        (F.col("g") >= F.col("before")) & (F.col("g") < F.col("before") + F.col("n")))
    ends = hits.groupBy("column_name", "qi").agg(
        F.first("frac").alias("frac"),
        F.max(F.when(F.col("side") == "lo", F.col("x"))).alias("x_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("x"))).alias("x_hi"))
    value = F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))
    return ends.groupBy("column_name").pivot("qi", list(range(len(quantiles)))).agg(F.first(value))


def describe_all(df: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Summary statistics per column, as a data-frame describe over all columns.

    Text columns: count, unique, top (most frequent, ties to the smallest
    value) and freq.  Other columns, as doubles (timestamps as seconds since
    1970-01-01): count, mean, std (sample; none for timestamps), min,
    quartiles by linear interpolation, and max.  With ``approximate``, the
    quartiles come from ``percentile_approx`` (one mergeable summary per
    column, rank error about 1/accuracy) instead of one global sort.
    """
    text = [f.name for f in df.schema.fields if _is_text(f.dataType)]
    nums = [f for f in df.schema.fields if not _is_text(f.dataType)]
    spark = df.sparkSession
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    count_rows = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("bigint").alias("count"))
        for i, c in enumerate(df.columns)])))

    freq = _as_text(df, text).groupBy("column_name", "value").agg(F.count("*").alias("n"))
    top = freq.groupBy("column_name").agg(
        F.count("*").alias("unique"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("v"))).alias("t"))
    text_stats = top.select("column_name", F.col("unique").cast("bigint"),
                            F.col("t.v").alias("top"), (-F.col("t.neg")).cast("bigint").alias("freq"))

    stat_schema = ("column_name string, mean double, std double, min double, "
                   "p25 double, p50 double, p75 double, max double")
    if nums:
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     _numeric_value(f.name, f.dataType).alias("x"),
                     F.lit(isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType,
                                                   T.DateType))).alias("is_time"))
            for f in nums])).alias("p")).select("p.*").where(F.col("x").isNotNull())
        moments = pairs.groupBy("column_name").agg(
            F.avg("x").alias("mean"),
            F.when(~F.first("is_time"), F.stddev_samp("x")).alias("std"),
            F.min("x").alias("min"), F.max("x").alias("max"))
        if approximate:
            q = F.percentile_approx("x", [0.25, 0.5, 0.75], accuracy)
            qs = pairs.groupBy("column_name").agg(q.alias("q")).select(
                "column_name", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p75"))
        else:
            qs = exact_quantiles(pairs.select("column_name", "x"), [0.25, 0.5, 0.75])
            qs = qs.select("column_name", F.col("0").alias("p25"), F.col("1").alias("p50"),
                           F.col("2").alias("p75"))
        num_stats = moments.join(qs, "column_name", "left").select(
            "column_name", "mean", "std", "min", "p25", "p50", "p75", "max")
    else:
        num_stats = spark.createDataFrame([], stat_schema)

    order = spark.createDataFrame([(i, c) for i, c in enumerate(df.columns)],
                                  "__pos int, column_name string")
    out = (order.join(count_rows, "column_name")
           .join(text_stats, "column_name", "left")
           .join(num_stats, "column_name", "left"))
    return out.orderBy("__pos").select(
        "column_name", "count", "unique", "top", "freq", "mean", "std", "min",
        "p25", "p50", "p75", "max")


def preview(df: DataFrame, order_by: list[Column], n: int = 20) -> DataFrame:
    return df.orderBy(*order_by).limit(n)


def sample_null_rows(df: DataFrame, column: str, order_by: list[Column], n: int = 5) -> DataFrame:
    return df.where(F.col(column).isNull()).orderBy(*order_by).limit(n)


def fixed_order(df: DataFrame, leading: list[str]) -> list[Column]:
    """``leading`` columns, then the rest in table order, ascending, NULLs first."""
    rest = [c for c in df.columns if c not in leading]
    return [F.col(c).asc_nulls_first() for c in leading + rest]

