"""Near-duplicate documents: all pairs whose word shingles overlap enough, by Jaccard.

Shingles are hashed into groups.  Two sets that are similar enough differ in at
most D shingles, so with more than D groups they agree in a whole group: the
contents of the groups are the keys by which sets meet.  Where sets meet, their
counts per group are points in a flat list of boxes, and the sum of coordinate
minima bounds their overlap.  Pairs that pass are verified on their whole texts.

Equal sets are one set from the start.  Sets that meet are first compared with
the best-connected one among them; all others are compared only across the
components found so far, so that many near copies don't make many pairs.  Links lead
nowhere outside a component, so all of them can then be counted within each.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches, document_key, written
from contrail.llm.components import components
from contrail.session import fresh_dir
from contrail.sources.tables import read_table

MIX = np.uint64(0x9E3779B97F4A7C15)
# Coordinates of a box, members of a box, and sets compared in one go.
COORDINATES = 128
BOX = 32
PIECE = 4096
# Sets and shingles of a part of a component whose links are counted in one go.
PART_SETS = 2048
PART_SHINGLES = 1 << 20


@dataclass(frozen=True)
class Likeness:
    """Shingles of ``width`` words; sets link at ``percent`` of their union."""

    width: int = 5
    percent: int = 80

    @cached_property
    def levels(self) -> list[int]:
        """Least set size of each level; a level spans two steps of likeness."""
        out, size = [1], 1.0
        while out[-1] < 1 << 40:
            size *= (100 / self.percent) ** 2
            if math.ceil(size) > out[-1]:
                out.append(math.ceil(size))
        return out

    def level(self, size: int) -> int:
        return bisect_right(self.levels, size) - 1

    def differences(self, level: int) -> int:
        """Most shingles in which linked sets differ if the larger is in this level."""
        return 2 * (100 - self.percent) * (self.levels[level + 1] - 1) // (100 + self.percent)

    def links(self, shared: int, sizes: int) -> bool:
        """Whether sets with this overlap and sum of sizes are similar enough."""
        return 100 * shared >= self.percent * (sizes - shared)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a whole text.

    Words are runs without ASCII white space, A-Z lower-cased.  A text of fewer
    words than ``width`` is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    found = np.full(len(words) - width + 1, np.uint64(width))
    for i in range(width):
        found = (found ^ hashes[i:len(words) - width + 1 + i]) * MIX
        found ^= found >> np.uint64(29)
    return np.unique(found)


def meeting_keys(shingles: np.ndarray, like: Likeness) -> np.ndarray:
    """Keys of which any two linked, unequal sets share at least one.

    The hashes' range is cut into somewhat more groups than linked sets can differ
    in, and each group that isn't empty gives a key.  A set with too many empty
    groups for that to be certain gives keys for the empty ones as well.
    """
    size, keys = len(shingles), []
    for level in range(like.level(size), like.level(100 * size // like.percent) + 1):
        most = like.differences(level)
        if most == 0:
            continue  # only equal sets link
        groups = most + 2 + most // 10
        cuts = np.arange(groups, dtype=np.uint64) * np.uint64((1 << 64) // groups)
        starts = np.searchsorted(shingles, cuts)
        filled = np.flatnonzero(np.diff(np.append(starts, size)))
        sums = np.zeros(groups, np.uint64)
        sums[filled] = np.add.reduceat((shingles ^ (shingles >> np.uint64(31))) * MIX,
                                       starts[filled])
        of = np.arange(groups) if len(filled) <= most else filled
        key = (sums[of] ^ np.uint64(level << 32)) + of.astype(np.uint64) * MIX
        keys.append((key ^ (key >> np.uint64(32))) * MIX)
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def count_point(shingles: np.ndarray) -> np.ndarray:
    """Shingles per coordinate, as bytes.

    A larger set has more coordinates, so that the bound on its overlaps stays
    tight.  Their number is a multiple of ``COORDINATES`` by a power of two.
    """
    size = COORDINATES
    while True:
        counts = np.bincount((shingles % np.uint64(size)).astype(np.int64), minlength=size)
        if 4 * size >= len(shingles) and counts.max() < 256:
            return counts.astype(np.uint8)
        size *= 2


def fold(point: np.ndarray, size: int) -> np.ndarray:
    """The same counts in fewer coordinates."""
    return point if len(point) == size else point.reshape(-1, size).sum(axis=0, dtype=np.int64)


def index_texts(documents: DataFrame, like: Likeness) -> DataFrame:
    """``doc_id, key, n_shingles, set_id, keys, point`` of every document.

    ``set_id`` is equal for equal sets and null for an empty one.  A task gives the
    keys of equal sets once.
    """
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            sizes, ids, keys, points = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), like.width)
                sizes.append(len(shingles))
                own = xxhash.xxh3_64_intdigest(shingles.tobytes()) if len(shingles) else None
                ids.append(None if own is None else own - (1 << 63))
                new = own is not None and own not in met
                met.add(own)
                keys.append(meeting_keys(shingles, like).view(np.int64) if new else None)
                points.append(count_point(shingles).tobytes() if new else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["key"], pa.array(sizes, pa.int64()),
                 pa.array(ids, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(points, pa.binary())],
                ["doc_id", "key", "n_shingles", "set_id", "keys", "point"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "key", "text").mapInArrow(
        indexed, "doc_id long, key long, n_shingles long, set_id long, keys array<long>, "
                 "point binary")


def runs(batches: Iterator[pa.RecordBatch], by: list[str]) -> Iterator[dict[str, list]]:
    """Sorted rows as one dictionary of lists for each run of equal ``by`` values."""
    rest: dict[str, list] = {}
    last = None
    for batch in batches:
        rows = batch.to_pydict()
        names = list(zip(*(rows[c] for c in by), strict=True))
        start = 0
        for i in range(1, len(names) + 1):
            if i < len(names) and names[i] == names[start]:
                continue
            part = {c: v[start:i] for c, v in rows.items()}
            if names[start] == last:
                for c, v in part.items():
                    rest[c].extend(v)
            else:
                if rest:
                    yield rest
                rest, last = part, names[start]
            start = i
    if rest:
        yield rest


def close_pairs(fine: list[np.ndarray], parts: np.ndarray, like: Likeness) -> list[tuple[int, int]]:
    """Pairs of points of different parts whose sets may be similar enough.

    The points, sorted by size, lie in boxes whose upper corners bound the overlap
    with any member; only boxes that can hold partners are compared.  What passes
    there in few coordinates is bounded again in all that both points have.
    """
    points = np.stack([fold(point, COORDINATES) for point in fine], dtype=np.int32)
    order = np.lexsort((points[:, 0], points.sum(axis=1)))
    points, parts, sizes = points[order], parts[order], points.sum(axis=1)[order]
    starts = np.arange(0, len(points), BOX)
    corners, least = np.maximum.reduceat(points, starts), sizes[starts]
    need = like.percent / (100 + like.percent) - 1e-9
    out = []
    for i, start in enumerate(starts):
        own = slice(start, start + BOX)
        near = (np.minimum(corners[i:], corners[i]).sum(axis=1)
                >= need * (least[i:] + least[i]))
        for other in starts[i:][near]:
            box = slice(other, other + BOX)
            shared = np.minimum(points[own, None], points[None, box]).sum(axis=2)
            close = ((parts[own, None] != parts[None, box])
                     & (shared >= need * (sizes[own, None] + sizes[None, box])))
            for j, k in np.argwhere(close) + (start, other):
                if j >= k:
                    continue
                a, b = fine[order[j]], fine[order[k]]
                size = min(len(a), len(b))
                if np.minimum(fold(a, size), fold(b, size)).sum() >= need * (sizes[j] + sizes[k]):
                    out.append((order[j], order[k]))
    return out


def deal(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``a, pieces`` of every ``a``, and the pairs with the ``piece`` that holds them.

    All partners of one ``a`` stream past its set.  Where there are very many, they
    are dealt into pieces that each get the set.
    """
    counted = pairs.groupBy("a").agg(F.ceil(F.count("b") / PIECE * 8).cast("int").alias("pieces"))
    dealt = pairs.join(counted, "a").select(
        "a", "b", F.pmod(F.xxhash64("b"), F.col("pieces")).cast("int").alias("piece"))
    return counted, dealt


def verify(members: DataFrame, heads: DataFrame, like: Likeness) -> DataFrame:
    """The pairs ``a, b`` whose sets link, computed from whole texts.

    ``members`` has ``a, piece, b`` and the text of ``b``; ``heads`` has ``a, pieces``
    and the text of ``a``.
    """
    heads = heads.select("a", F.explode(F.expr("sequence(0, pieces - 1)")).alias("piece"),
                         F.lit(None).cast("long").alias("b"), "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, text in zip(batch["a"], batch["b"], batch["text"], strict=True):
                shingles = shingle_set(text.as_py(), like.width)
                if not b.is_valid:
                    head = shingles
                elif like.links(len(np.intersect1d(head, shingles, assume_unique=True)),
                                len(head) + len(shingles)):
                    found.append((a.as_py(), b.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[k] for p in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (members.select("a", "piece", "b", "text").unionByName(heads)
            .repartition("a", "piece").sortWithinPartitions("a", "piece", F.col("b").asc_nulls_first())
            .mapInArrow(compare, "a long, b long"))


def link_sets(documents: DataFrame, like: Likeness, sets_path: str,
              scratch: ExitStack) -> tuple[DataFrame, DataFrame]:
    """``node, root`` for every set of shingles that links with another one, and texts.

    The texts, ``set_id, text``, are one for each such set, and some others.

    Writes the index of all documents, without its keys, to ``sets_path``.  Other
    tables last as long as ``scratch``; the keys, by far the largest, go earlier.
    """
    def kept(rows: DataFrame, label: str) -> DataFrame:
        return scratch.enter_context(written(rows, label))

    # Sets that share a key with another one.
    at_key = Window.partitionBy("meet")
    with written(index_texts(documents, like), "shingle-index") as index:
        index.drop("keys").write.parquet(sets_path)
        met = kept(index.where("keys IS NOT NULL")
                   .select(F.explode("keys").alias("meet"), "set_id")
                   .withColumn("low", F.min("set_id").over(at_key))
                   .withColumn("high", F.max("set_id").over(at_key))
                   .where("low < high").select("meet", "set_id").distinct(), "shared-keys")
    sets = documents.sparkSession.read.parquet(sets_path)
    first = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min(F.struct("key", "doc_id")).alias("of"))

    # Compare each set with the best-connected one that it shares most keys with.
    degree = (met.groupBy("meet").agg(F.count("set_id").alias("sets")).join(met, "meet")
              .groupBy("set_id").agg(F.sum("sets").alias("degree")))
    ranked = met.join(degree, "set_id").withColumn("rank", F.struct("degree", "set_id"))
    heads = ranked.groupBy("meet").agg(F.max("rank").alias("head"))
    stars = kept(met.join(heads, "meet").select(F.col("head.set_id").alias("a"),
                                                F.col("set_id").alias("b"))
                 .where("a != b").groupBy("a", "b").agg(F.count("a").alias("shared"))
                 .groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")), "stars")

    # Each set knows its star before its text is fetched: texts are large, and move less so.
    counted, dealt = deal(stars)
    placed = (met.select("set_id").distinct().join(first, "set_id")
              .select("set_id", F.col("of.key").alias("key"))
              .join(dealt.withColumnRenamed("b", "set_id"), "set_id", "left")
              .join(counted.withColumnRenamed("a", "set_id"), "set_id", "left"))
    texts = kept(documents.select("key", "text").join(placed, "key").dropDuplicates(["key"])
                 .drop("key"), "similar-texts")
    links = kept(verify(texts.where("a IS NOT NULL").withColumnRenamed("set_id", "b"),
                        texts.where("pieces IS NOT NULL").drop("a").withColumnRenamed("set_id", "a"),
                        like), "links")
    roots = components(links)

    # Then compare what still shares a key across components, in pieces.
    points = sets.where("point IS NOT NULL").groupBy("set_id").agg(F.first("point").alias("point"))
    # Close sets share many keys: keys with the same members count once.
    apart = (met.join(roots, met["set_id"] == roots["node"], "left")
             .select("meet", "set_id", F.coalesce("root", "set_id").alias("root"))
             .withColumn("low", F.min("root").over(at_key))
             .withColumn("high", F.max("root").over(at_key))
             .withColumn("members", F.bit_xor(F.xxhash64("set_id")).over(at_key))
             .where("low < high").select("members", "set_id", "root").distinct())
    together = Window.partitionBy("members")
    dealt = (apart.withColumn("pieces", F.ceil(F.count("set_id").over(together) / PIECE).cast("int"))
             .withColumn("own", F.pmod("set_id", F.col("pieces")))
             .withColumn("other", F.explode(F.expr("sequence(0, pieces - 1)")))
             .select("members", "set_id", "root", F.least("own", "other").alias("p"),
                     F.greatest("own", "other").alias("q")).join(points, "set_id"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["members", "p", "q"]):
            ids = run["set_id"]
            pairs = close_pairs([np.frombuffer(point, np.uint8) for point in run["point"]],
                                np.array(run["root"]), like)
            ends = [sorted((ids[i], ids[j])) for i, j in pairs]
            yield pa.RecordBatch.from_arrays(
                [pa.array([e[k] for e in ends], pa.int64()) for k in (0, 1)], ["a", "b"])

    across = (dealt.repartition("members", "p", "q").sortWithinPartitions("members", "p", "q")
              .mapInArrow(search, "a long, b long").distinct())
    counted, dealt = deal(kept(across, "candidates"))
    texts = texts.select("set_id", "text")
    more = kept(verify(dealt.join(texts.withColumnRenamed("set_id", "b"), "b"),
                       counted.join(texts.withColumnRenamed("set_id", "a"), "a"), like), "links")
    return components(links.unionByName(more)), texts


def shared_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set on the left shares with each one on the right."""
    shared = np.zeros((len(left), len(right)), np.int64)
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets]))
             for sets in (left, right)]
    common = np.intersect1d(*(shingles for shingles, _ in sides))
    if left is right:  # what only one set has is shared with none but itself
        common, times = np.unique(sides[0][0], return_counts=True)
        common = common[times > 1]
    places = []
    for shingles, owner in sides:
        at = np.searchsorted(common, shingles)
        known = at < len(common)
        known[known] = common[at[known]] == shingles[known]
        order = np.argsort(at[known], kind="stable")
        places.append((at[known][order], owner[known][order]))
    for start in range(0, len(common), PIECE):
        tables = []
        for (at, owner), sets in zip(places, (left, right), strict=True):
            part = slice(*np.searchsorted(at, (start, start + PIECE)))
            table = np.zeros((len(sets), min(PIECE, len(common) - start)), np.float32)
            table[owner[part], at[part] - start] = 1
            tables.append(table)
        shared += (tables[0] @ tables[1].T).astype(np.int64)
    return shared


def count_links(roots: DataFrame, texts: DataFrame, sizes: DataFrame, like: Likeness) -> DataFrame:
    """``set_id, links``: with how many documents of other sets each set links.

    ``sizes`` has ``set_id, n_shingles, copies``.  Components are cut into parts, and
    each two parts are compared in one place; the pairs themselves are not kept.
    """
    members = roots.select(F.col("node").alias("set_id"), "root").join(sizes, "set_id")
    parts = members.groupBy("root").agg(F.ceil(F.greatest(
        F.count("set_id") / PART_SETS, F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"))
    dealt = (members.join(parts, "root").withColumn("own", F.pmod("set_id", F.col("parts")).cast("int"))
             .join(texts, "set_id")
             .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
             .select("root", F.least("own", "other").alias("p"), F.greatest("own", "other").alias("q"),
                     "own", "set_id", "copies", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, ["root", "p", "q"]):
            sets = [shingle_set(text, like.width) for text in run["text"]]
            own, ids, copies = (np.array(run[c]) for c in ("own", "set_id", "copies"))
            sides = [np.flatnonzero(own == run[c][0]) for c in ("p", "q")]
            if not all(map(len, sides)):
                continue
            same = run["p"][0] == run["q"][0]
            left = [sets[i] for i in sides[0]]
            right = left if same else [sets[i] for i in sides[1]]
            shared = shared_shingles(left, right)
            both = np.add.outer([len(x) for x in left], [len(x) for x in right])
            linked = like.links(shared, both)
            if same:
                np.fill_diagonal(linked, False)
            found = [(ids[sides[0]], linked @ copies[sides[1]])]
            if not same:
                found.append((ids[sides[1]], copies[sides[0]] @ linked))
            for names, links in found:
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(links, pa.int64())],
                                                 ["set_id", "links"])

    return (dealt.repartition("root", "p", "q").sortWithinPartitions("root", "p", "q")
            .mapInArrow(count, "set_id long, links long")
            .groupBy("set_id").agg(F.sum("links").alias("links")))


def group_similar(documents: DataFrame, like: Likeness, with_links: bool = False) -> DataFrame:
    """``doc_id, key, n_shingles, component_id, root`` of every document.

    ``root`` names the group even where documents repeat ids; it is null without words.
    ``with_links`` adds ``n_links``, the number of other documents that are similar
    enough to this one, equal ones included.

    ``component_id`` is the smallest ``doc_id`` that links of similar documents lead
    to.  Null, empty and blank texts have no shingles and link with nothing.
    ``key`` comes from the column of that name, a hash that names the row.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    sets_path = fresh_dir(spark, "shingle-sets")
    with ExitStack() as scratch:
        roots, texts = link_sets(documents, like, sets_path, scratch)
        sets = spark.read.parquet(sets_path)
        if with_links:
            sizes = sets.where("set_id IS NOT NULL").groupBy("set_id").agg(
                F.first("n_shingles").alias("n_shingles"), F.count("set_id").alias("copies"))
            links = sizes.join(count_links(roots, texts, sizes, like), "set_id", "left").select(
                "set_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")).checkpoint()

    least = (sets.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("least"))
             .join(roots.withColumnRenamed("node", "set_id"), "set_id", "left")
             .select("set_id", "least", F.coalesce("root", "set_id").alias("root")))
    smallest = least.groupBy("root").agg(F.min("least").alias("smallest"))
    final = least.join(smallest, "root").select("set_id", "root", "smallest")
    if with_links:
        final = final.join(links, "set_id")
    return sets.select("doc_id", "key", "n_shingles", "set_id").join(
        final, "set_id", "left").select(
        "doc_id", "key", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"), "root",
        *([F.coalesce("n_links", F.lit(0)).alias("n_links")] if with_links else []))


def keep_one(documents: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """One document of each group of similar ones: that with the smallest id.

    Of rows that are equal in id, source and text, one stays.  Documents without
    words are in no group.
    """
    groups = group_similar(documents.select("doc_id", "text", document_key().alias("key")), like)
    alone = F.when(F.col("root").isNull(), F.col("key"))
    chosen = (groups.groupBy("root", alone.alias("alone"))
              .agg(F.min(F.struct("doc_id", "key")).alias("chosen"))
              .select(F.col("chosen.key").alias("similar_key")).distinct())
    return (documents.join(chosen, document_key() == F.col("similar_key"))
            .dropDuplicates(["similar_key"]).drop("similar_key"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups and links of documents that share at least 85% of their shingles of four words."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", "text", document_key().alias("key"))
    return group_similar(documents, Likeness(4, 85), with_links=True).drop("key", "root")
