"""Small documents that are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the river runs down past old mills and quiet farms before it meets sea wind".split(),
         "fr": "le chat noir dort près du feu pendant que les enfants jouent dehors sous pluie".split()}


def prose(seed: int, words: int = 80, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + str(pick.randrange(40)) * (pick.random() < 0.5)
                    for _ in range(words))


def documents(spark: SparkSession, texts: list, langs: list | None = None) -> DataFrame:
    """One document per text; ids count from 0 and sources take turns."""
    langs = langs or ["en"] * len(texts)
    return spark.createDataFrame(
        [(i, t, lang, f"s{i % 3}", len(t or "")) for i, (t, lang) in
         enumerate(zip(texts, langs, strict=True))], DOCUMENTS)


# Every column null, an empty and a blank text, repeated rows and a very long text.
ODD_ROWS = [(None, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t", None, None, 3),
            (3, prose(1), "en", "a", 9), (3, prose(1), "en", "a", 9), (4, prose(1), "fr", "b", 9),
            (None, prose(2), "en", "a", 9), (5, "word " * 60_000, "en", "b", 9),
            (6, "é漢🎉 <|endoftext|> ###", "fr", "", 9)]


def odd_documents(spark: SparkSession) -> DataFrame:
    """The odd rows, with extra columns named like the operators' own."""
    rows = [(*r, "extra", 1) for r in ODD_ROWS]
    return spark.createDataFrame(rows, DOCUMENTS + ", key string, size int")
