"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches, bounded_sample, id_fold
from contrail.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 15
TRAINING_ROWS = 20_000
# Characters that are hashed and scored at a time.
PIECE = 1 << 18


@dataclass
class LanguageModel:
    """Languages, their log shares, and a row of log-probabilities per bucket."""

    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of all 1-, 2- and 3-grams of the text, lower-cased.

    The text starts and ends with a space, so that word ends count too.
    """
    codes = np.frombuffer(f" {text} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes.astype(np.uint64)
    pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint64(0x85EBCA6B) + codes[2:]
    grams = np.concatenate([codes, pairs * np.uint64(3), triples * np.uint64(5)])
    return ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


def pieces(text: str) -> Iterator[str]:
    """The whole text in pieces of bounded length."""
    for i in range(0, len(text), PIECE):
        yield text[i:i + PIECE]


def train_language(documents: DataFrame, max_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of at most about ``max_rows`` documents.

    Rows without text or language are left out.  Each task adds up the buckets
    of its texts, so that one row per language and bucket reaches the driver.
    None without any usable row.
    """
    bound_batches(documents.sparkSession)
    known = documents.select("doc_id", "text", "lang").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = bounded_sample(known, "doc_id", max_rows).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.lang, batch.text, strict=True):
                total = sums.setdefault(lang, np.zeros(BUCKETS, np.int64))
                texts[lang] = texts.get(lang, 0) + 1
                for piece in pieces(text):
                    total += np.bincount(ngram_buckets(piece), minlength=BUCKETS)
        for lang, total in sums.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": np.append(used, -1),
                                "n": np.append(total[used], texts[lang])})

    found = (sample.mapInPandas(count, "lang string, bucket int, n long")
             .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).collect())
    if not found:
        return None
    languages = sorted({r.lang for r in found})
    counts = np.zeros((BUCKETS + 1, len(languages)))
    for r in found:
        counts[r.bucket, languages.index(r.lang)] = r.n
    texts, grams = counts[-1], counts[:-1] + 0.5
    return LanguageModel(languages, np.log(texts / texts.sum()),
                         np.log(grams / grams.sum(axis=0)))


def identify(documents: DataFrame, model: LanguageModel | None,
             into: str = "language") -> DataFrame:
    """Add a struct column ``into`` with the likeliest ``lang`` and its ``score``.

    The score is the language's posterior probability.  A text that is null or
    has no letter is ``und`` with score 0, and so is every text without a
    model.  A column already named ``into`` is replaced; all else stays.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(text: str | None) -> tuple[str, float]:
        m = shared.value
        if m is None or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        logs = m.prior.copy()
        for piece in pieces(text):
            found = np.bincount(ngram_buckets(piece), minlength=BUCKETS)
            used = np.flatnonzero(found)
            logs += found[used] @ m.weights[used]
        best = int(logs.argmax())
        return m.languages[best], float(1 / np.exp(logs - logs[best]).sum())

    @F.pandas_udf("lang string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in texts], columns=["lang", "score"])

    return documents.withColumn(into, identified("text"))


def identify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; one fold in four is held out of training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    fold = id_fold(F.col("doc_id"), 4)
    model = train_language(documents.where(fold != 2))
    return identify(documents.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), "language.score")
