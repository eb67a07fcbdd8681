"""A training corpus from raw documents, in stages that each write a table.

Toxic documents go first, then those of poor quality; one document of each group
of near duplicates stays; the sources are mixed to their target weights; and what
the mix holds is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import mixing, quality, similar, tokens, toxicity
from contrail.session import fresh_dir
from contrail.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = toxicity.train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_toxicity(docs, model, "toxicity_verdict")
    return scored.where("toxicity_verdict.score < 0.5").select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    forest = quality.train_quality(docs, read_table(spark, sf_dir, "labels"))
    judged = quality.judge(docs, forest, "quality_verdict")
    return judged.where("quality_verdict.kept").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its shingles of five words."""
    return similar.keep_one(docs, similar.Likeness(5, 80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, each as often as it takes them."""
    return mixing.mixed_copies(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, tokens`` of every document of the mix."""
    encoded = tokens.encode(docs.select("doc_id", "source", "text"), tokens.read_vocabulary())
    return encoded.select("doc_id", "source", F.size("tokens").alias("n_tokens"), "tokens")


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near duplicates", drop_similar),
          ("mix", mix_sources), ("encode", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents, each written to the shared folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
