"""A trie of the turns that conversations open with, built in range shards.

Conversations are sorted by their turns and dealt out in ranges, so that those with a
common opening lie side by side.  Each shard numbers its distinct turns and inserts its
conversations into a ternary search tree, the middle one first, which keeps the tree
balanced.  One pass over the nodes, the last made first, adds up members, leaves and
savings.  Nodes on the way to a shard's first or last conversation can go on in the
neighbouring shards; these boundary nodes are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches, written

# Turns that a shard holds, about.
SHARD_TURNS = 500_000
# Ends of a node whose ids are joined before they meet in one task: those of one
# stretch of so many ids.
STRETCH = 1024
KEY = 16
NODE_TYPE = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, "
             "n_convs long, n_children long, n_leaves long, saved_tokens long")
SHARD_TYPE = NODE_TYPE + ", size long, boundary boolean"


def encode_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: a key and the text's length for each turn, in order.

    Equal keys stand for equal roles and texts; null ones count as empty.  Turns
    without a number come first, and turns of one number in the order of their keys.
    Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
                        .cast("binary")))
    turn = F.struct("turn", key.alias("key"), F.length(text).cast("long").alias("size"))
    return (conversations.where(F.col("conv_id").isNotNull())
            .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t.key, t["size"]))))


def last_node(turns: Column) -> Column:
    """The key of the node that a conversation ends in; empty for the root."""
    return F.aggregate(turns, F.lit(b""), lambda node, turn: F.unhex(F.md5(
        F.concat(node, turn.key))))


class Trie:
    """A ternary search tree over numbered turns; node 0 is the root."""

    def __init__(self) -> None:
        self.turn, self.size, self.parent, self.depth = [-1], [0], [-1], [0]
        self.lower, self.higher, self.inner = [-1], [-1], [-1]

    def node(self, turn: int, size: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.size, size), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.lower, -1),
                              (self.higher, -1), (self.inner, -1)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: list[int], sizes: list[int]) -> int:
        """The node of a sequence of turns, made where it is missing."""
        node = 0
        for turn, size in zip(turns, sizes, strict=True):
            links, link, at = self.inner, node, self.inner[node]
            while at >= 0 and self.turn[at] != turn:
                links, link = self.lower if turn < self.turn[at] else self.higher, at
                at = links[link]
            if at < 0:
                at = links[link] = self.node(turn, size, node)
            node = at
        return node

    def way(self, node: int) -> Iterator[int]:
        """The node and all above it."""
        while node >= 0:
            yield node
            node = self.parent[node]


def middle_first(n: int) -> Iterator[int]:
    """The numbers below ``n``: the middle one, then the middles of both halves, and so on."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            yield (a + b) // 2
            ranges += [(a, (a + b) // 2), ((a + b) // 2 + 1, b)]


def shard_nodes(ids: np.ndarray, paths: list[bytes], sizes: list[list[int]]) -> pa.RecordBatch:
    """The nodes of a shard's conversations, which are sorted by path and id."""
    names, turns = np.unique(np.frombuffer(b"".join(paths), f"S{KEY}"), return_inverse=True)
    ends = np.cumsum([len(p) // KEY for p in paths])
    firsts = [i for i, p in enumerate(paths) if not i or p != paths[i - 1]]
    copies = np.diff([*firsts, len(paths)]).tolist()
    trie = Trie()
    last = [0] * len(firsts)
    for j in middle_first(len(firsts)):
        i = firsts[j]
        last[j] = trie.insert(turns[ends[i] - len(sizes[i]):ends[i]].tolist(), sizes[i])
    n = len(trie.turn)
    members, smallest = [0] * n, [np.iinfo(np.int64).max] * n
    for j, node in enumerate(last):
        members[node], smallest[node] = copies[j], int(ids[firsts[j]])
    boundary = {*trie.way(last[0]), *trie.way(last[-1])}
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        p = trie.parent[i]
        members[p] += members[i]
        smallest[p] = min(smallest[p], smallest[i])
        if i not in boundary:
            leaves[i] = leaves[i] or 1
            saved[i] += (members[i] - 1) * trie.size[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    keys = [b""]
    for i in range(1, n):
        name = bytes(names[trie.turn[i]]).ljust(KEY, b"\0")
        keys.append(hashlib.md5(keys[trie.parent[i]] + name).digest())
    up = trie.parent
    return pa.RecordBatch.from_arrays([
        pa.array(keys, pa.binary()), pa.array([keys[p] if p >= 0 else None for p in up], pa.binary()),
        *(pa.array(c, pa.int64()) for c in (
            trie.depth, smallest,
            [None if p < 0 or p in boundary else smallest[p] for p in up],
            members, children, leaves, saved, trie.size)),
        pa.array([i in boundary for i in range(n)])],
        ["node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children",
         "n_leaves", "saved_tokens", "size", "boundary"])


def merge_boundaries(rows: DataFrame) -> DataFrame:
    """One row per boundary node, with what lies below it in all shards.

    A shard has at most two boundary nodes of each depth, so that one task merges them.
    """
    once = rows.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "size")),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = {r["node"]: r for batch in batches for r in batch.to_pylist()}
        for r in sorted(nodes.values(), key=lambda r: -r["depth"]):
            r["n_leaves"] = r["n_leaves"] or 1
            r["saved_tokens"] += (r["n_convs"] - 1) * r["size"]
            above = nodes.get(r["parent"])
            r["parent_conv_id"] = above and above["conv_id"]
            if above:
                above["n_children"] += 1
                above["n_leaves"] += r["n_leaves"]
                above["saved_tokens"] += r["saved_tokens"]
        schema = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64())
                            for c in NODE_TYPE.split(", ")])
        if nodes:
            yield pa.RecordBatch.from_pylist(
                [{c: r[c] for c in schema.names} for r in nodes.values()], schema)

    return once.repartition(1).mapInArrow(merge, NODE_TYPE)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """A row per distinct opening of the conversations, from the root without turns down.

    ``conversations`` has one row per ``conv_id``, with ``turns`` as ``encode_turns`` gives
    them; no turns at all make a member of the root.  ``conv_id`` is a node's smallest
    member, so that turn number ``depth`` of that conversation holds the node's text.
    ``n_convs`` counts the members, ``n_children`` the openings that are one turn longer,
    ``n_leaves`` those below that none goes on from, and ``saved_tokens`` the characters
    that needn't be repeated if each opening is kept once.  Of no conversations there is
    no trie.  A shard is held in memory, and so is each conversation: 24 bytes a turn.
    """
    bound_batches(conversations.sparkSession)
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t.key)), ""))
    rows = conversations.select("conv_id", path.alias("path"), F.col("turns.size").alias("sizes"))
    shards = 1 + (conversations.agg(F.sum(F.size("turns"))).first()[0] or 0) // SHARD_TURNS

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [r for batch in batches for r in zip(
            *(batch[c].to_pylist() for c in ("conv_id", "path", "sizes")), strict=True)]
        if table:
            ids, paths, sizes = zip(*table, strict=True)
            yield shard_nodes(np.array(ids), list(paths), list(sizes))

    dealt = (rows.repartitionByRange(shards, "path", "conv_id")
             .sortWithinPartitions("path", "conv_id").mapInArrow(build, SHARD_TYPE))
    with (written(dealt, "trie-shards") as nodes,
          written(merge_boundaries(nodes.where("boundary")), "trie-boundaries") as merged):
        above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
        inner = nodes.where("NOT boundary").join(above, "parent", "left").withColumn(
            "parent_conv_id", F.coalesce("parent_conv_id", "above"))
        return inner.select(*merged.columns).unionByName(merged).checkpoint()


def digest_ends(conversations: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ascending ids of the conversations that end there.

    Ids are joined by commas, first within stretches of ids; the digests then take up
    one stretch after the other and hold none of them.
    """
    bound_batches(conversations.sparkSession)
    pieces = (conversations.groupBy(last_node(F.col("turns")).alias("node"),
                                    F.floor(F.col("conv_id") / STRETCH).alias("stretch"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                if key == node:
                    state.update(f",{ids}".encode())
                    continue
                if state:
                    done.append((node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if state:
            yield rows([(node, state.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()),
                                           pa.array([d[1] for d in done], pa.string())],
                                          ["node", "ends_sha256"])

    return (pieces.repartition("node").sortWithinPartitions("node", "stretch")
            .select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string"))


def trie_with_ends(conversations: DataFrame) -> DataFrame:
    """The prefix trie with a digest of the conversations that end in each node."""
    with written(conversations, "encoded-turns") as encoded:
        nodes = prefix_trie(encoded)
        none = hashlib.sha256().hexdigest()
        return (nodes.join(digest_ends(encoded), "node", "left")
                .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
                .checkpoint())
