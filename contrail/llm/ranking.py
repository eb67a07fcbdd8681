"""Ranked lexical search: Block-Max MaxScore over an inverted index in shards.

A shard indexes some thousand documents.  Each of its lists holds the documents of one
term in blocks, with the greatest weight that a posting of the block can have.  A query
sorts its lists by their greatest score.  Those that together can't lift a document into
the best ones found so far are non-essential: only documents of the other lists are
scored, and the block maxima of the non-essential ones reject most of these before
their blocks are decoded.  The best documents of all shards are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches, written
from contrail.sources.tables import read_table

BLOCK = 128
# A shard is full with so many postings or documents; offsets fit into 16 bits.
SHARD_POSTINGS = 2_000_000
SHARD_DOCUMENTS = 1 << 16
# Queries that meet a shard at a time.
QUERY_BLOCK = 1000
# Documents that a query looks at before it has a first bound; later steps double.
FIRST_STEP = 1024

# Letters and digits of ASCII and all bytes of other characters make up terms.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
TERM_BYTES = _LETTERS.lower()
INDEX_TYPE = "shard long, term binary, df long, bounds binary, gaps binary, counts binary"
HIT_TYPE = "item_id long, doc_id long, score long"


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order; only A to Z are lower-cased."""
    return (text or b"").translate(TERM_BYTES).split()


def impact(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """What a term that occurs ``count`` times adds to a document, before its weight."""
    return 1_000_000_000 * count // (1000 * count + 12 * size)


@dataclass
class Corpus:
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int


def corpus_size(documents: DataFrame) -> Corpus:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(terms_of(t)) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"documents": [sum(n > 0 for n in sizes)], "terms": [sum(sizes)]})

    bound_batches(documents.sparkSession)
    found = (documents.where(F.col("doc_id").isNotNull()).select(F.col("text").cast("binary"))
             .mapInArrow(count, "documents long, terms long")
             .agg(F.sum("documents"), F.sum("terms")).first())
    return Corpus(found[0] or 0, found[1] or 0)


def slices(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values as binary strings that begin at ``starts``."""
    ends = np.append(starts, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


class Shard:
    """Documents that are collected until they are indexed together."""

    def __init__(self) -> None:
        self.ids: list[int] = []
        self.sizes: list[int] = []
        self.distinct: list[int] = []
        self.terms: list[bytes] = []
        self.counts: list[int] = []

    def add(self, doc_id: int, terms: list[bytes]) -> None:
        found = Counter(terms)
        self.ids.append(doc_id)
        self.sizes.append(len(terms))
        self.distinct.append(len(found))
        self.terms.extend(found.keys())
        self.counts.extend(found.values())

    def full(self) -> bool:
        return len(self.terms) >= SHARD_POSTINGS or len(self.ids) == SHARD_DOCUMENTS

    def rows(self, shard: int, corpus: Corpus) -> pa.RecordBatch:
        """One row per term, and one under the empty term with all ids and sizes.

        Documents are numbered by ascending id, so that ties go to the smaller one.
        """
        ids, n = np.array(self.ids, np.int64), np.array(self.sizes, np.int64)
        by_id = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[by_id] = np.arange(len(ids))
        sizes = 75 + 25 * n[by_id] * corpus.documents // corpus.terms
        coded = pa.array(self.terms, pa.binary()).dictionary_encode()
        term = coded.indices.to_numpy().astype(np.int64)
        doc = np.repeat(place, self.distinct)
        order = np.argsort(term * len(ids) + doc)
        term, doc, count = term[order], doc[order], np.array(self.counts, np.int64)[order]
        lists = np.flatnonzero(np.diff(term, prepend=-1))
        df = np.diff(np.append(lists, len(term)))
        blocks = np.flatnonzero((np.arange(len(term)) - np.repeat(lists, df)) % BLOCK == 0)
        gaps = np.diff(doc, prepend=0)
        gaps[blocks] = 0
        last = np.append(blocks[1:], len(term)) - 1
        bounds = np.stack([doc[blocks], doc[last], np.maximum.reduceat(
            impact(count, sizes[doc]), blocks)], axis=1).astype(np.int32)
        whole = pa.array([b""], pa.binary())
        columns = [
            (coded.dictionary, whole), (pa.array(df), pa.array([len(ids)])),
            (slices(bounds.ravel(), np.searchsorted(blocks, lists) * 3), whole),
            (slices(gaps.astype(np.uint16), lists), slices(ids[by_id], np.zeros(1, np.int64))),
            (slices(count.astype(np.min_scalar_type(count.max())), lists),
             slices(sizes, np.zeros(1, np.int64)))]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(lists) + 1, shard)), *map(pa.concat_arrays, columns)],
            ["shard", "term", "df", "bounds", "gaps", "counts"])


def index_documents(documents: DataFrame, corpus: Corpus) -> DataFrame:
    """The inverted index of the documents' whole texts, a row per shard and term.

    Documents without an id or without terms aren't in it.  Each task fills one shard
    after the other, so that its memory doesn't grow with the table.
    """
    bound_batches(documents.sparkSession)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard = TaskContext.get().partitionId() << 32, Shard()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                                    strict=True):
                terms = terms_of(text)
                if terms:
                    shard.add(doc_id, terms)
                if shard.full():
                    yield shard.rows(number, corpus)
                    number, shard = number + 1, Shard()
        if shard.ids:
            yield shard.rows(number, corpus)

    return (documents.where(F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(build, INDEX_TYPE))


class Postings:
    """One list of a shard; its blocks are decoded when they are asked for."""

    def __init__(self, df: int, bounds: bytes, gaps: bytes, counts: bytes) -> None:
        self.first, self.last, self.top = np.frombuffer(bounds, np.int32).reshape(-1, 3).T
        self.most = int(self.top.max())
        self.gaps, self.df = np.frombuffer(gaps, np.uint16), df
        self.counts = np.frombuffer(counts, f"u{len(counts) // df}")

    def decode(self, blocks: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks, ascending, and what the term adds to each."""
        if len(blocks) == len(self.first):
            at = np.arange(self.df)
        else:
            at = (blocks[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            at = at[:np.searchsorted(at, self.df)]
        run = np.cumsum(self.gaps[at], dtype=np.int64)
        starts = np.arange(0, len(at), BLOCK)
        docs = run + np.repeat(self.first[blocks] - run[starts], BLOCK)[:len(at)]
        return docs, impact(self.counts[at].astype(np.int64), sizes[docs])


def best_of_shard(lists: list[Postings], weights: list[int], sizes: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and scores of a shard's ``k`` best documents for one query."""
    tops = np.array([w * p.most for w, p in zip(weights, lists, strict=True)])
    order = np.argsort(tops, kind="stable")
    lists, weights = [lists[i] for i in order], [weights[i] for i in order]
    below = np.concatenate([[0], np.cumsum(tops[order])])
    docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, start, step = 1, 0, FIRST_STEP
    while start < len(sizes):
        end = min(start + step, len(sizes))
        cut = int(np.searchsorted(below, least)) - 1
        if cut == len(lists):
            break
        sums = np.zeros(end - start, np.int64)
        for w, p in zip(weights[cut:], lists[cut:], strict=True):
            a, b = np.searchsorted(p.last, start), np.searchsorted(p.first, end)
            if a < b:
                found, adds = p.decode(np.arange(a, b), sizes)
                i, j = np.searchsorted(found, (start, end))
                sums[found[i:j] - start] += w * adds[i:j]
        new = np.flatnonzero((sums > 0) & (sums + below[cut] >= least))
        new, own = score_rest(lists[:cut], weights[:cut], sizes, new + start, sums[new], least)
        docs, scores = np.append(docs, new), np.append(scores, own)
        if len(docs) >= k:
            keep = np.lexsort((docs, -scores))[:k]
            docs, scores = docs[keep], scores[keep]
            least = max(1, int(scores[-1]))
        start, step = end, step * 2
    fits = scores > 0
    return docs[fits], scores[fits]


def score_rest(lists: list[Postings], weights: list[int], sizes: np.ndarray, docs: np.ndarray,
               scores: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Add the non-essential lists; documents that can't reach ``least`` go on the way."""
    if not lists or not len(docs):
        return docs, scores
    blocks = np.stack([np.searchsorted(p.last, docs) for p in lists])
    spare = np.zeros(blocks.shape, np.int64)
    for i, (w, p) in enumerate(zip(weights, lists, strict=True)):
        inside = np.minimum(blocks[i], len(p.first) - 1)
        spare[i] = np.where((blocks[i] < len(p.first)) & (p.first[inside] <= docs),
                            w * p.top[inside].astype(np.int64), 0)
    open_sum = spare.sum(axis=0)
    for i in range(len(lists) - 1, -1, -1):
        keep = np.flatnonzero(scores + open_sum >= least)
        docs, scores, open_sum = docs[keep], scores[keep], open_sum[keep]
        blocks, spare = blocks[:, keep], spare[:, keep]
        held = np.flatnonzero(spare[i])
        if len(held):
            found, adds = lists[i].decode(np.unique(blocks[i, held]), sizes)
            at = np.minimum(np.searchsorted(found, docs[held]), len(found) - 1)
            scores[held] += np.where(found[at] == docs[held], weights[i] * adds[at], 0)
        open_sum = open_sum - spare[i]
    keep = scores >= least
    return docs[keep], scores[keep]


def query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, term, repeats`` of each query; of texts with one id the smallest counts."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, t, n) for i, text in zip(batch["item_id"].to_pylist(),
                                                 batch["text"].to_pylist(), strict=True)
                    for t, n in Counter(terms_of(text)).items()]
            ids, terms, repeats = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(repeats, pa.int64())], ["item_id", "term", "repeats"])

    once = queries.where("item_id IS NOT NULL").groupBy(F.col("item_id").cast("long")
                                                        .alias("item_id"))
    return (once.agg(F.min("text").cast("binary").alias("text"))
            .mapInArrow(split, "item_id long, term binary, repeats long"))


def search_index(index: DataFrame, corpus: Corpus, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of each query.

    ``index`` is a written table of ``index_documents``.  Equal scores go by ascending
    ``doc_id``; documents without a term of the query don't count.  Queries without terms
    find nothing.  They meet the shards in blocks of about ``QUERY_BLOCK``, as lists of
    the queries that use a term, joined to the term's postings.
    """
    with written(query_terms(queries), "query-terms") as terms:
        count = terms.select("item_id").distinct().count()
        block = F.pmod(F.xxhash64("item_id"), F.lit(max(1, math.ceil(count / QUERY_BLOCK))))
        terms = terms.withColumn("block", block)
        frequency = (index.select("term", "df").join(terms.select("term").distinct(), "term")
                     .groupBy("term").agg(F.sum("df").alias("total")))
        weight = F.floor(1000 * F.ln(F.lit(2.0 * corpus.documents + 2) / (2 * F.col("total") + 1)))
        uses = (terms.join(frequency, "term").groupBy("block", "term").agg(F.collect_list(
            F.struct("item_id", (weight * F.col("repeats")).alias("weight"))).alias("uses")))
        none = F.array().cast("array<struct<item_id:bigint,weight:bigint>>")
        sizes = terms.select("block", F.lit(b"").alias("term"), none.alias("uses")).distinct()
        with written(uses.unionByName(sizes), "query-weights") as wanted:

            def search(table: pa.Table) -> pa.Table:
                lists, wants, sizes, ids = [], {}, None, None
                for row in table.to_pylist():
                    if row["term"]:
                        for use in row["uses"]:
                            wants.setdefault(use["item_id"], []).append(
                                (len(lists), use["weight"]))
                        lists.append(Postings(row["df"], row["bounds"], row["gaps"],
                                              row["counts"]))
                    else:
                        ids = np.frombuffer(row["gaps"], np.int64)
                        sizes = np.frombuffer(row["counts"], np.int64)
                hits = [(item, *best_of_shard([lists[i] for i, _ in own], [w for _, w in own],
                                              sizes, k)) for item, own in wants.items()]
                if not hits:
                    return pa.table({c: pa.array([], pa.int64())
                                     for c in ("item_id", "doc_id", "score")})
                return pa.table({
                    "item_id": np.repeat([h[0] for h in hits], [len(h[1]) for h in hits]),
                    "doc_id": ids[np.concatenate([h[1] for h in hits])],
                    "score": np.concatenate([h[2] for h in hits])})

            found = (index.join(wanted, "term").groupBy("shard", "block")
                     .applyInArrow(search, HIT_TYPE))
            place = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
            ranked = found.withColumn("rank", F.row_number().over(place))
            return (ranked.where(F.col("rank") <= k)
                    .select("item_id", "rank", "doc_id", "score").checkpoint())


def rank_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that rank highest for each benchmark item."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    corpus = corpus_size(documents)
    with written(index_documents(documents, corpus), "inverted-index") as index:
        return search_index(index, corpus, read_table(spark, root, "benchmark"))
