"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of a source, in shuffled order, form one run of words that is cut
into blocks of equal size.  The mix is a sequence of slots, one block each.  Slot
``i`` takes its source from a golden-ratio point, looked up in the sources'
cumulative shares, so that every stretch of the mix holds the sources in their
target proportions.  A source's slots take its blocks in turn.

Everything that needs an order within a source is done in two steps, within
pieces and over the pieces' sums.  The number of pieces is the square root of the
rows, so that a source with a third of all rows fills no single task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import document_key
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024

# Neighbouring Fibonacci numbers: their ratio is the golden one, and their
# product fits into 64 bits.
POINTS, STEP = 1134903170, 701408733
CELLS = 1024


def size_documents(documents: DataFrame) -> DataFrame:
    """``row, key, doc_id, source, size`` of every document, written to the checkpoint folder.

    ``size`` counts words (0 for a null text), ``row`` is unique, and ``key`` is
    the same for equal rows only.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (documents.select(document_key().alias("key"), "doc_id", "source", size.alias("size"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   most: int = MOST_REPEATS, block: int = BLOCK_WORDS) -> DataFrame:
    """One row per source with its size, its target and its share of the slots.

    Sources in the order of their names, a null one last, take the ``weights`` in
    turn.  They share out the size of all sources by weight, but none gets more
    than ``most`` times its own size; what is over goes to the others by weight.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    full = Window.orderBy(F.col("cap") / F.col("weight"), "nr")
    earlier = full.rowsBetween(Window.unboundedPreceding, -1)
    before = Window.orderBy("nr").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*map(F.lit, weights))

    def rest(column: str) -> Column:
        """The column's sum over this source and those that fill up after it."""
        return F.sum(column).over(everything) - F.coalesce(F.sum(column).over(earlier), F.lit(0))

    # With the sources that fill up first at their caps, the others share ``level``
    # for each unit of weight; the highest such level is the one that holds.
    left = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(earlier), F.lit(0))
    epochs, part = F.expr("quota div greatest(source_size, 1)"), F.expr(
        "quota % greatest(source_size, 1)")
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("nr", F.row_number().over(named))
            .withColumn("weight", turns[(F.col("nr") - 1) % len(weights)])
            .withColumn("cap", most * F.col("source_size"))
            .withColumn("level", left / rest("weight"))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.greatest(
                F.lit(0.0), F.max("level").over(everything))))
            .withColumn("quota", F.round("target").cast("long"))
            .withColumn("part", part)
            .withColumn("blocks", F.ceil(F.col("source_size") / block))
            .withColumn("slots", epochs * F.col("blocks") + F.ceil(F.col("part") / block))
            .withColumn("first_slot", F.coalesce(F.sum("slots").over(before), F.lit(0)))
            .select("nr", "source", "source_size", "target", "part", "blocks", "slots",
                    "first_slot").checkpoint())


def running_total(rows: DataFrame, group: str, piece: Column, order: list[Column],
                  amount: Column, into: str) -> DataFrame:
    """Add the sum of ``amount`` over the earlier rows of the same group.

    Rows are ordered by ``piece``, then by ``order``.
    """
    cut = rows.withColumn("piece", piece)
    sums = cut.groupBy(group, "piece").agg(F.sum(amount).alias("piece_sum"))
    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sums.select(group, "piece", F.coalesce(
        F.sum("piece_sum").over(earlier), F.lit(0)).alias("piece_start"))
    inside = Window.partitionBy(group, "piece").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, 0)
    return (cut.withColumn("inside", F.sum(amount).over(inside) - amount)
            .join(offsets, [group, "piece"])
            .withColumn(into, F.col("piece_start") + F.col("inside"))
            .drop("piece", "piece_start", "inside"))


def schedule(sized: DataFrame, sources: DataFrame, block: int = BLOCK_WORDS) -> DataFrame:
    """The mix: ``slot, row, start, words`` for each part of a document in a slot.

    ``start`` is the part's first word within its document.  Sorted by ``slot``
    and ``row``, the rows spell out the mix.  Each source's words add up to its
    target, rounded; slots that the points leave short follow at the end.
    """
    spark = sized.sparkSession
    total = sources.agg(F.sum("slots")).first()[0] or 0
    pieces = math.ceil(math.sqrt(sized.count())) or 1

    # Each document's place in its source's shuffled run of words.
    shuffled = running_total(
        sized.where("size > 0").join(sources.select("nr", "source"),
                                     sized["source"].eqNullSafe(sources["source"]))
        .select("row", "size", "nr", F.xxhash64(F.lit("mix"), "doc_id", "size").alias("dealt")),
        "nr", F.pmod("dealt", F.lit(pieces)), [F.col("dealt"), F.col("row")], F.col("size"), "at")
    parts = (shuffled
             .withColumn("block", F.explode(F.expr(
                 f"sequence(at div {block}, (at + size - 1) div {block})")))
             .withColumn("from", F.greatest("at", F.col("block") * block))
             .withColumn("to", F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block)))

    # Each slot's source, and its rank among that source's slots.
    share = sources.where("slots > 0").select(
        "nr", "slots", (F.col("first_slot") / total).alias("low"),
        ((F.col("first_slot") + F.col("slots")) / total).alias("high"))
    cells = share.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    point = (F.col("slot") % POINTS * STEP % POINTS) / POINTS
    drawn = (spark.range(total).withColumnRenamed("id", "slot").withColumn("point", point)
             .withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
             .where("point >= low AND point < high").select("slot", "nr", "slots"))
    length = math.ceil(math.sqrt(total)) or 1
    ranked = running_total(drawn, "nr", F.floor(F.col("slot") / length), [F.col("slot")],
                           F.lit(1), "rank")
    counts = drawn.groupBy("nr").agg(F.count("slot").alias("drawn"))
    short = (share.join(counts, "nr", "left").na.fill(0, ["drawn"]).where("drawn < slots")
             .select("nr", F.explode(F.expr("sequence(drawn, slots - 1)")).alias("rank"))
             .withColumn("slot", F.col("rank") + total))
    taken = (ranked.where("rank < slots").select("nr", "rank", "slot").unionByName(short)
             .join(sources.select("nr", "slots", "blocks", "part"), "nr")
             .withColumn("block", F.expr("rank % blocks"))
             .withColumn("stop", F.when(
                 (F.col("rank") == F.col("slots") - 1) & (F.col("part") > 0), F.col("part"))
                 .otherwise((F.col("block") + 1) * block)))
    return (taken.select("nr", "block", "slot", "stop").join(parts, ["nr", "block"])
            .select("slot", "row", (F.col("from") - F.col("at")).alias("start"),
                    (F.least("to", "stop") - F.col("from")).alias("words"))
            .where("words > 0"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """Each document with what the mix takes of it, by ``row``.

    Returns ``key, doc_id, size, source_size, target, taken``, one row per
    document.  Empty documents are never taken; without any words all is 0.
    """
    sized = size_documents(documents)
    sources = source_targets(sized)
    taken = schedule(sized, sources).groupBy("row").agg(F.sum("words").alias("taken"))
    return (sized.join(sources.select(F.col("source").alias("its_source"), "source_size",
                                      "target"),
                       F.col("source").eqNullSafe(F.col("its_source")))
            .join(taken, "row", "left")
            .select("key", "doc_id", "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_copies(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it.

    Where the mix takes part of a document, it counts to the nearest whole.  The
    columns are those of ``documents``.
    """
    copies = (mix_documents(documents).groupBy("key")
              .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("mix_copies"))
              .where("mix_copies > 0").withColumnRenamed("key", "mix_key"))
    return (documents.join(copies, document_key() == F.col("mix_key"))
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), "mix_copies")))
            .drop("mix_copy", "mix_copies", "mix_key"))


def mix_all_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_documents(read_table(spark, root, "documents")).drop("key")
