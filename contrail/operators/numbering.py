"""Dense numbering of rows in a global order without a single-partition window.

``row_number()`` over a window without ``partitionBy`` moves every row into one
task.  Here the rows are range-partitioned and sorted, tagged with
``monotonically_increasing_id`` (partition index in the upper bits, position in
the lower 33 bits) and checkpointed so that both uses below see the same rows.
A tiny per-partition table of row counts then gives each partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

_TAG = "__row_tag"
_PART = "__row_part"


def number_rows(df: DataFrame, order_by: list[Column], id_col: str,
                start: int = 1, id_type: str = "int") -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order_by``.

    ``order_by`` must be a total order over the rows for the numbering to be
    reproducible.  The numbered rows are written once, so later uses read them.
    """
    numbered = place_rows(df.withColumn("__weight", F.lit(1)), order_by, "__weight", "__before")
    return numbered.withColumn(id_col, (F.col("__before") + start).cast(id_type)).drop(
        "__weight", "__before")


def place_rows(df: DataFrame, order_by: list[Column], weight: str, into: str) -> DataFrame:
    """Add the sum of ``weight`` over all rows that come before in ``order_by``."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order_by).withColumn(_TAG, F.monotonically_increasing_id())
    frozen = ordered.checkpoint(eager=True)
    placed = frozen.withColumn(_PART, F.shiftright(F.col(_TAG), 33))
    sizes = placed.groupBy(_PART).agg(F.sum(weight).alias("__size"))
    # One row per partition, so this single-partition window is tiny.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__size").over(before), F.lit(0))
                           .alias("__offset"))
    inside = Window.partitionBy(_PART).orderBy(_TAG).rowsBetween(Window.unboundedPreceding, -1)
    return (placed.withColumn("__inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
            .join(F.broadcast(offsets), _PART)
            .withColumn(into, F.col("__offset") + F.col("__inside"))
            .drop(_TAG, _PART, "__offset", "__inside"))
