"""Quality rules: boosted trees over statistics of a document's words and lines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import boosting
from contrail.llm.batches import bound_batches, labelled_texts
from contrail.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct"]
COUNTS_TYPE = ", ".join(f"{c} long" for c in COUNTS)
VERDICT_TYPE = f"{COUNTS_TYPE}, base_failed boolean, quality double, kept boolean"

# Features of the trees, and how quality may move with each: more symbols,
# repeated lines and repeated words never make a document better.  Of features that
# tell the classes apart equally well, the trees take the first.
FEATURES = {"symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
            "words_per_line": 0, "distinct_words": 0, "word_length": 0, "words": 0}

# Labelled documents that the trees are trained on, at most.
TRAINING_ROWS = 20_000
# Documents less likely than this to be of good quality are rejected.
LEAST_QUALITY = 0.5


def count_text(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one whole text; all 0 for a null text.

    ``n_repeat_words`` counts the words that lie in a window of three words
    which the text holds at least twice; each word counts once.
    """
    words = WORD.findall(text or "")
    if not words:
        return (0,) * len(COUNTS)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:], strict=False))
    found = Counter(windows)
    repeated = 0
    if len(found) < len(windows):
        inside = bytearray(len(words))
        for i, window in enumerate(windows):
            if found[window] > 1:
                inside[i:i + 3] = b"\1\1\1"
        repeated = sum(inside)
    return (len(words), sum(map(len, words)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(set(words)))


def features(counts: np.ndarray) -> np.ndarray:
    """One row of FEATURES for each row of COUNTS."""
    words, chars, symbols, dup_lines, repeats, lines, distinct = counts.T.astype(float)
    some, rows = np.maximum(words, 1), np.maximum(lines, 1)
    return np.stack([symbols / some, dup_lines / rows, repeats / some, words / rows,
                     distinct / some, chars / some, words], axis=1)


def count_texts(texts: pd.Series) -> np.ndarray:
    return np.array([count_text(t) for t in texts], np.int64).reshape(-1, len(COUNTS))


def train_quality(documents: DataFrame, labels: DataFrame,
                  max_rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Train on at most about ``max_rows`` labelled documents (``labels.quality``).

    Only their counts come to the driver, a few numbers for each.
    """
    bound_batches(documents.sparkSession)

    @F.pandas_udf(COUNTS_TYPE)
    def counted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(count_texts(texts), columns=COUNTS)

    sample = (labelled_texts(documents, labels, "quality", max_rows)
              .select("doc_id", "label", counted("text").alias("c"))
              .select("doc_id", "label", "c.*").collect())
    rows = np.array(sorted(tuple(r) for r in sample), np.int64).reshape(-1, 2 + len(COUNTS))
    return boosting.train(features(rows[:, 2:]), rows[:, 1].astype(float),
                          list(FEATURES.values()))


def judge(documents: DataFrame, forest: boosting.Forest, into: str = "verdict",
          least_quality: float = LEAST_QUALITY) -> DataFrame:
    """Add a struct column ``into`` with the counts and the verdict of each text.

    ``base_failed`` is true for a text of under 50 words or with over half of
    its words in repeated windows; ``kept`` is false for those and for texts
    whose ``quality``, the trees' probability, is below ``least_quality``.  A
    null or empty text has no words and fails.  A column that is already named
    ``into`` is replaced; all other columns and all rows stay as they are.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(forest)

    @F.pandas_udf(VERDICT_TYPE)
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counts = count_texts(texts)
            out = pd.DataFrame(counts, columns=COUNTS)
            out["base_failed"] = (out.n_words < 50) | (100 * out.n_repeat_words
                                                       > 50 * out.n_words)
            out["quality"] = shared.value.probability(features(counts))
            out["kept"] = ~out.base_failed & (out.quality >= least_quality)
            yield out

    return documents.withColumn(into, judged("text"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every document, from trees trained on the labelled ones."""
    documents = read_table(spark, root, "documents")
    forest = train_quality(documents, read_table(spark, root, "labels"))
    return (judge(documents.select("doc_id", "text"), forest)
            .select("doc_id", *(f"verdict.{c}" for c in COUNTS[:5]), "verdict.base_failed",
                    "verdict.kept", "verdict.quality"))
