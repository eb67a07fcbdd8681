"""Language-model scores by partial matching: how well bytes follow from those before them.

A text is read as its words with single spaces between them, and a line break at the end.
A byte's context is what stands before it, up to ``ORDER`` bytes, across words.  The trie of
contexts is a table: each entry holds the context backwards and the byte that follows, so
that a shorter context is a beginning of a longer one.  A byte that its context never met in
training escapes to the next shorter one, where the bytes of the longer one no longer count.

Texts are taken in groups of like size.  A group asks for each of its distinct entries and
words once, learns their probabilities from all groups' counts, and adds them up by text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches, id_fold, written
from contrail.sources.tables import read_table

ORDER = 5
END = b"\n"
LOWER = bytes(range(256)).lower()
# A group holds at most about so many bytes of text; a task weighs about so many entries.
GROUP_BYTES = 48 << 20
GROUP_ENTRIES = 1_000_000
# Texts are turned into entries in pieces of this size.
PIECE_BYTES = 1 << 20
# Counts of so many pieces are held before they are merged.
HELD_PIECES = 8
# Rows that a task hands on at a time, and answers that it packs at a time.
BATCH_ROWS = 100_000
PACKED_ANSWERS = 2_000_000


def line_of(text: bytes | None) -> bytes:
    """The words of a text in UTF-8, A to Z in lower case, then the end; spaces between them."""
    return b" ".join([*(text or b"").translate(LOWER).split(), END])


def pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()) // PIECE_BYTES
    starts = np.flatnonzero(np.diff(ends, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(batch)], strict=True):
        yield batch.slice(a, b - a)


def byte_entries(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """An entry for each byte of the lines, and the line's number.

    An entry is a number: the context backwards, then the byte.  Zeros stand before a line.
    """
    row = np.frombuffer(b"".join(bytes(ORDER) + t for t in lines), np.uint8)
    sizes = np.array([len(t) for t in lines])
    owner = np.repeat(np.arange(len(lines)), sizes)
    entries = np.zeros(len(row) - ORDER, np.int64)
    for back in range(1, ORDER + 1):
        entries = entries << 8 | row[ORDER - back:len(row) - back]
    return (entries << 8 | row[ORDER:])[np.arange(len(owner)) + owner * ORDER], owner


def split_words(lines: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """The words of the lines, ends included, and each line's number of them."""
    return (pa.array(b" ".join(lines).split(b" "), pa.binary()),
            np.array([t.count(b" ") + 1 for t in lines]))


def merge_entries(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    entries, at = np.unique(np.concatenate([e for e, _ in held]), return_inverse=True)
    return entries, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)


def merge_words(held: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(held).group_by("word").aggregate([("n", "sum")])
    return sums.rename_columns({"n_sum": "n"})


class Asks:
    """The distinct entries and words of a group of texts, with their counts in training."""

    def __init__(self) -> None:
        self.size = 0
        self.entries: list[tuple[np.ndarray, np.ndarray]] = []
        self.words: list[pa.Table] = []

    def add(self, lines: list[bytes], trained: np.ndarray) -> None:
        entries, owner = byte_entries(lines)
        words, counts = split_words(lines)
        self.size += len(entries)
        learnt = trained[owner] > 0
        held = np.unique(entries[~learnt])
        self.entries += [np.unique(entries[learnt], return_counts=True), (held, np.zeros(len(held)))]
        self.words.append(merge_words([pa.table({"word": words, "n": np.repeat(trained, counts)})]))
        if len(self.words) > HELD_PIECES:
            self.entries, self.words = [merge_entries(self.entries)], [merge_words(self.words)]

    def rows(self) -> Iterator[dict]:
        entries, n = merge_entries(self.entries)
        words = merge_words(self.words).combine_chunks()
        for a in range(0, len(entries), BATCH_ROWS):
            yield {"entry": pa.array(entries[a:a + BATCH_ROWS]), "n": pa.array(n[a:a + BATCH_ROWS])}
        for batch in words.to_batches(BATCH_ROWS):
            yield {"word": batch["word"], "n": batch["n"]}


def log_probabilities(entries: np.ndarray, n: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The logarithm (base 10) of each entry's probability, longest context first.

    ``pairs`` counts each byte after each single byte.  ``entries`` must be distinct and
    hold all those whose contexts end in the same two bytes.  Each different byte that a
    context has met gives half a count to the escape.
    """
    logs, still = np.zeros(len(entries)), np.ones(len(entries), bool)
    # The present order's entries: their numbers, counts, and place for each entry asked for.
    keys, counts, place = entries, n.astype(float), np.arange(len(entries))
    # What the order before had seen, by its contexts: none at first.
    hidden = gone = np.zeros(len(entries))
    for order in range(ORDER, -1, -1):
        contexts, own = np.unique(keys >> 8, return_inverse=True)
        total = np.bincount(own, counts, len(contexts))
        kinds = np.bincount(own, counts > 0, len(contexts))
        mine = own[place]
        left, new = total[mine] - hidden, kinds[mine] - gone
        hit, miss = still & (counts[place] > 0), still & (counts[place] == 0) & (new > 0)
        logs[hit] += np.log10((counts[place][hit] - 0.5) / left[hit])
        logs[miss] += np.log10(new[miss] / 2 / left[miss])
        still &= ~hit
        gone = kinds[mine]
        if order:
            shorter = keys >> 16 << 8 | keys & 255
            if order > 2:
                keys, at = np.unique(shorter, return_inverse=True)
                below = np.bincount(at, counts, len(keys))
            else:
                # Contexts of one byte and of none are shared by all tasks.
                at, below = shorter, (pairs if order == 2 else pairs.sum(axis=0)).ravel()
                keys = np.arange(len(below))
            hidden = np.bincount(own, np.where(counts > 0, below[at], 0), len(contexts))[mine]
            counts, place = below, at[place]
    unseen = 256 - (pairs.sum(axis=0) > 0).sum()
    logs[still] -= math.log10(max(unseen, 1))
    return logs


def weigh_entries(asked: DataFrame) -> DataFrame:
    """``entry, log``: the log-probability of each distinct entry.

    All entries whose contexts end in the same two bytes lie in one task; counts of the at
    most 65,536 pairs of bytes are what all tasks share.
    """
    entry = F.col("entry")
    pairs = np.zeros((256, 256))
    for pair, n in asked.groupBy(
            (F.shiftright(entry, 8 * ORDER) * 256 + entry % 256).alias("pair")).agg(
            F.sum("n")).collect():
        pairs[pair >> 8, pair & 255] = n
    shared = asked.sparkSession.sparkContext.broadcast(pairs)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            entries, n = (np.concatenate([b[c].to_numpy() for b in rows]) for c in ("entry", "n"))
            logs = log_probabilities(entries, n, shared.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(entries), pa.array(logs.astype(np.float32))], ["entry", "log"])

    kinds = asked.agg(F.approx_count_distinct("entry")).first()[0]
    return (asked.groupBy("entry").agg(F.sum("n").alias("n"))
            .repartition(1 + min(kinds // GROUP_ENTRIES, 1 << 16),
                         F.shiftright(entry, 8 * (ORDER - 1)))
            .mapInArrow(weigh, "entry long, log float"))


def ask(documents: DataFrame) -> DataFrame:
    """What groups of texts ask for, and the texts themselves.

    A row holds the group's number, ``block``, and either an ``entry`` or a ``word`` with its
    count ``n``, or a piece of the group's texts, compressed, with their ids.
    """
    doc_id = documents.schema["doc_id"].dataType
    schema = (f"block long, entry long, word binary, n long, ids array<{doc_id.simpleString()}>, "
              "trained array<boolean>, texts binary")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, asks, types = TaskContext.get().partitionId() << 32, Asks(), None

        def row(columns: dict) -> pa.RecordBatch:
            n = len(next(iter(columns.values())))
            columns = {"block": pa.array(np.full(n, block)), **columns}
            return pa.RecordBatch.from_arrays(
                [columns.get(f.name, pa.nulls(n, f.type)).cast(f.type) for f in types], schema=types)

        for batch in batches:
            types = types or pa.schema([
                ("block", pa.int64()), ("entry", pa.int64()), ("word", pa.binary()), ("n", pa.int64()),
                ("ids", pa.list_(batch["doc_id"].type)), ("trained", pa.list_(pa.bool_())),
                ("texts", pa.binary())])
            for piece in pieces(batch):
                lines = [line_of(t) for t in piece["text"].to_pylist()]
                asks.add(lines, piece["trained"].to_numpy(zero_copy_only=False).astype(np.int64))
                packed = zstandard.compress(b"".join(lines))
                yield row({"ids": pa.array([piece["doc_id"].to_pylist()], types.field("ids").type),
                           "trained": pa.array([piece["trained"].to_pylist()]),
                           "texts": pa.array([packed], pa.binary())})
                if asks.size >= GROUP_BYTES:
                    yield from map(row, asks.rows())
                    block, asks = block + 1, Asks()
        if asks.size:
            yield from map(row, asks.rows())

    return documents.mapInArrow(build, schema)


def squeeze(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all first bytes, all second ones, and so on."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unfold(packed: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    size = np.dtype(dtype).itemsize
    return [np.frombuffer(zstandard.decompress(p.as_py()), np.uint8).reshape(size, -1).T.copy()
            .view(dtype).ravel() for p in packed]


def pack_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A few rows for each group, instead of one for each of its entries."""
    def pack() -> pa.RecordBatch:
        block, entry, log = (np.concatenate([b[c].to_numpy() for b in held])
                             for c in ("block", "entry", "log"))
        order = np.lexsort((entry, block))
        block, entry, log = block[order], entry[order], log[order]
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(block)], strict=True)]
        return pa.RecordBatch.from_arrays(
            [pa.array(block[starts]),
             pa.array([squeeze(np.diff(entry[p], prepend=0)) for p in parts], pa.binary()),
             pa.array([squeeze(log[p]) for p in parts], pa.binary())], ["block", "entries", "logs"])

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= PACKED_ANSWERS:
            yield pack()
            held, size = [], 0
    if size:
        yield pack()


def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """The sums of each text of a group, from the answers to what the group asked.

    Words without an answer occur in no other group, so that the group's own counts hold.
    """
    packed, logs, known, totals = (answers[c].drop_null() for c in ("entries", "logs", "word", "n"))
    entries = np.concatenate([np.cumsum(e) for e in unfold(packed, np.int64)])
    order = np.argsort(entries)
    entries, logs = entries[order], np.concatenate(unfold(logs, np.float32))[order]
    scores, words, sizes = [], [], []
    for packed in texts["texts"]:
        lines = zstandard.decompress(packed.as_py()).splitlines(keepends=True)
        found, owner = byte_entries(lines)
        distinct, at = np.unique(found, return_inverse=True)
        scores.append(np.bincount(owner, logs[np.searchsorted(entries, distinct)][at]))
        own, n = split_words(lines)
        words.append(own)
        sizes.append(n)
    coded = pa.chunked_array(words).dictionary_encode().unify_dictionaries()
    words, spelt = [c.indices.to_numpy() for c in coded.chunks], coded.chunk(0).dictionary
    counts = np.zeros(len(spelt))
    for own, n, trained in zip(words, sizes, texts["trained"], strict=True):
        counts += np.bincount(own, np.repeat(trained.values.to_numpy(zero_copy_only=False), n),
                              len(spelt))
    at = pc.index_in(spelt, value_set=known.combine_chunks())
    given = pc.is_valid(at).to_numpy(zero_copy_only=False)
    counts[given] = totals.to_numpy()[at.drop_null().to_numpy()]
    logs = np.log10(counts + 1)

    def by_text(values: np.ndarray) -> np.ndarray:
        return np.concatenate([np.bincount(np.repeat(np.arange(len(n)), n), values[own])
                               for own, n in zip(words, sizes, strict=True)])

    return pa.table({
        "doc_id": pc.list_flatten(texts["ids"]), "n_tokens": np.concatenate(sizes),
        "n_known": by_text(counts > 0).astype(np.int64), "log_counts": by_text(logs),
        "score": np.concatenate(scores)})


def share_words(words: DataFrame) -> DataFrame:
    """``block, word, n, first``: how often all groups' training texts hold each word.

    One row per group and word; ``word`` is null if no other group has it, and ``first`` marks
    one row of each word.
    """
    same = Window.partitionBy("word")
    return words.select(
        "block", "word", F.sum("n").over(same).alias("n"), F.count("*").over(same).alias("groups"),
        (F.min("block").over(same) == F.col("block")).alias("first")).select(
        "block", F.when(F.col("groups") > 1, F.col("word")).alias("word"), "n", "first")


def score_texts(documents: DataFrame, trained: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    The model learns from all documents where ``trained`` holds (null: no) and scores each
    whole text, null or empty ones by their end alone.  ``score`` is the text's log-probability
    in base 10, ``n_known`` the tokens that occur in training, and ``base_score`` the
    log-probability if tokens were drawn singly with one added to every count.  Repeated
    rows each have their result.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"),
                            F.coalesce(trained, F.lit(False)).alias("trained"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    # Small partitions are taken together, so that groups have much in common.
    dealt = rows.coalesce(1 + 2 * size // GROUP_BYTES)
    with (written(ask(dealt), "language-asks") as asked,
          written(share_words(asked.where("word IS NOT NULL").select("block", "word", "n")),
                  "language-words") as words):
        tokens, kinds = words.where("first").agg(F.coalesce(F.sum("n"), F.lit(0)),
                                                 F.count_if(F.col("n") > 0)).first()
        entries = asked.where("entry IS NOT NULL").select("block", "entry", "n")
        answers = entries.join(weigh_entries(entries), "entry").select(
            "block", "entry", "log").mapInArrow(
            pack_answers, "block long, entries binary, logs binary").unionByName(
            words.where("word IS NOT NULL").select("block", "word", "n"), allowMissingColumns=True)
        texts = asked.where("texts IS NOT NULL").select(
            F.col("block").alias("own"), "ids", "trained", "texts")
        doc_id = documents.schema["doc_id"].dataType.simpleString()
        return (texts.groupBy("own").cogroup(answers.groupBy("block"))
                .applyInArrow(add_up, f"doc_id {doc_id}, n_tokens long, n_known long, "
                                      "log_counts double, score double")
                .select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long")
                        .alias("train_tokens"), (F.col("log_counts") - F.col("n_tokens") * math.log10(
                            tokens + kinds + 1)).alias("base_score"), "score").checkpoint())


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The language-model score of every document; one fold in seven is held out."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    fold = id_fold(F.col("doc_id"), 7)
    return score_texts(documents, fold != 2).select(
        "doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
