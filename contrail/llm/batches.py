"""What the operators that run Python over whole texts share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import fresh_dir

# One Arrow batch holds at most this many bytes, so that a run of very long
# texts doesn't fill a Python worker.
BATCH_BYTES = 16 * 1024 * 1024
BATCH_ROWS = 4000


def bound_batches(spark: SparkSession) -> None:
    """Bound the Arrow batches of this session where it sets no bound itself."""
    for key, value in (("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES),
                       ("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, str(value))


@contextmanager
def written(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """The rows, written to the shared folder and read again.

    The files go at the end of the block, so nothing that is still to be computed
    may need them then.
    """
    spark = rows.sparkSession
    path = fresh_dir(spark, label)
    try:
        rows.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def document_key() -> Column:
    """A hash of a document's id, source and text that tells nulls apart."""
    return F.xxhash64(*(x for c in ("doc_id", "source", "text")
                        for x in (F.col(c), F.col(c).isNull())))


def id_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``.

    Null for a null id, so that such a row is in no fold.
    """
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``rows`` (all, if fewer), chosen by a hash of ``key``.

    The same rows are chosen on every run.  Counting the rows is an action.
    """
    total = rows.count()
    if total <= max_rows:
        return rows
    below = max_rows * 2 ** 64 // total - 2 ** 63
    return rows.where(F.xxhash64(F.lit("sample"), F.col(key)) < below)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str,
                   max_rows: int) -> DataFrame:
    """``doc_id, text, label`` of a bounded sample of the labelled documents.

    Labels given more than once count once (the larger one); null labels, ids
    and texts are left out.  Only the sampled labels are broadcast: at most
    about ``max_rows`` pairs of numbers.
    """
    known = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max(label).cast("int").alias("label")))
    chosen = bounded_sample(known, "doc_id", max_rows)
    return (documents.select("doc_id", "text").where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id"))
