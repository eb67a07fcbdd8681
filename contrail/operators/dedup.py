"""Duplicate handling that stays correct and balanced under heavy key skew.

A group of exact copies, or one key, may hold a large share of all rows.
Window functions partitioned by the key would pull such a group into a single
task, so these operators use aggregations (combined map-side before the
shuffle) and equi-joins on keys with one row per key, which adaptive
execution can split when a key is hot.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

ROW_TAG = "_row_tag"


def tag_rows(df: DataFrame, name: str = ROW_TAG) -> DataFrame:
    """Give each row an identity that every evaluation of the plan agrees on.

    A row read from Parquet is known by its file and its place in the file.  Rows
    from elsewhere are numbered and written to the checkpoint folder first.
    """
    try:
        return df.withColumn(name, F.struct("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        ensure_checkpoint_dir(df.sparkSession)
        return df.withColumn(name, F.monotonically_increasing_id()).checkpoint()


def keep_preferred(df: DataFrame, keys: list[str], prefer_greatest: str,
                   order_by: list[str | Column]) -> DataFrame:
    """Keep one row per ``keys``.

    The kept row has the greatest ``prefer_greatest`` text; among those, the row
    smallest by ``order_by`` (ascending, NULLs last).  Keys compare NULL as equal
    to NULL.  Spark keeps one row per key in each task before the shuffle, so a
    hot key costs no more than a cold one.
    """
    rest = [F.col(c) if isinstance(c, str) else c for c in order_by]
    best = Window.partitionBy(*keys).orderBy(
        F.col(prefer_greatest).desc_nulls_last(), *(c.asc_nulls_last() for c in rest))
    return df.withColumn("_place", F.row_number().over(best)).where("_place = 1").drop("_place")


def first_in_order(df: DataFrame, keys: list[str], order_by: list[str | Column],
                   tag: str = ROW_TAG) -> DataFrame:
    """Per key, the tag of the first row in ``order_by`` (ascending, NULLs first).

    ``df`` must carry a unique ``tag`` column; it breaks ties between rows
    that are equal in every ordering column.
    """
    fields = [(F.col(c) if isinstance(c, str) else c).alias(f"o{i}")
              for i, c in enumerate(order_by)]
    return (df.groupBy(*keys)
            .agg(F.min(F.struct(*fields, F.col(tag).alias("t"))).alias("first"))
            .select(*keys, F.col("first.t").alias("_first_tag")))


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def mark_duplicates(df: DataFrame, keys: list[str], order_by: list[str | Column],
                    flag: str = "is_duplicate") -> DataFrame:
    """Flag every row of a key after the first in ``order_by``.

    Exactly one row per key (NULL equal to NULL) is not flagged; rows equal in
    all ordering columns are interchangeable.
    """
    tagged = tag_rows(df)
    firsts = first_in_order(tagged, keys, order_by)
    firsts = firsts.select(*[F.col(k).alias(f"_first_{k}") for k in keys], "_first_tag")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_first_{k}"))
        cond = c if cond is None else cond & c
    joined = tagged.join(firsts, cond, "left")
    return joined.select(*df.columns, (F.col(ROW_TAG) != F.col("_first_tag")).alias(flag))


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys (NULL equal to NULL) that occur in two or more rows, with counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """All rows whose key occurs more than once, every occurrence kept."""
    dups = repeated_keys(df, keys).select(*keys)
    return df.join(dups, null_safe_on(df, dups, keys), "left_semi")
