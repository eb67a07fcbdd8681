"""Ranked search, prefix tries and language-model scores against plain loops."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.llm import matching, prefixes, ranking
from contrail.llm.batches import written
from tests.llm.rows import documents, odd_documents, prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def ranked(texts: list, query: str, k: int) -> list:
    """Every document scored for every term of the query."""
    terms = [Counter(TERM.findall(t.lower())) for t in texts]
    n, size = sum(map(bool, terms)), sum(t.total() for t in terms)
    scores = Counter()
    for term in TERM.findall(query.lower()):
        df = sum(term in t for t in terms)
        for i, t in enumerate(terms):
            if t[term]:
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                length = 75 + 25 * t.total() * n // size
                scores[i] += weight * (10 ** 9 * t[term] // (1000 * t[term] + 12 * length))
    return sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]


@pytest.mark.parametrize("shard", [100, 2_000_000])
def test_search_finds_the_best_documents(spark, monkeypatch, shard):
    monkeypatch.setattr(ranking, "FIRST_STEP", 8)
    monkeypatch.setattr(ranking, "BLOCK", 4)
    texts = [prose(i % 90, 5 + i % 60) for i in range(300)] + ["", "...", "Été été ÉTÉ river"]
    asked = [prose(1000 + i, 12) for i in range(8)] + ["river, river! sea", "été", "absent", ""]
    docs = documents(spark, texts).repartition(3)
    queries = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    monkeypatch.setattr(ranking, "SHARD_POSTINGS", shard)
    size = ranking.corpus_size(docs)
    with written(ranking.index_documents(docs, size), "test-index") as index:
        found = defaultdict(list)
        for r in ranking.search_index(index, size, queries, 7).orderBy("item_id", "rank").collect():
            found[r.item_id].append((-r.score, r.doc_id))
    # Python lower-cases accents too, so the accented query is left to the line below.
    want = {i: hits for i, q in enumerate(asked) if q != "été" and (hits := ranked(texts, q, 7))}
    assert [d for _, d in found.pop(9)] == [302]
    assert {i: [h for h in hits if h[1] != 302] for i, hits in found.items()} == {
        i: [h for h in hits if h[1] != 302] for i, hits in want.items()}


def test_search_of_odd_and_empty_tables(spark):
    queries = spark.createDataFrame([(1, "word"), (1, "word"), (2, None), (None, "word")],
                                    "item_id long, text string")
    for docs, hits in ((odd_documents(spark), {5}), (documents(spark, [None]), set())):
        size = ranking.corpus_size(docs)
        with written(ranking.index_documents(docs, size), "test-index") as index:
            found = ranking.search_index(index, size, queries).collect()
        assert {r.doc_id for r in found} == hits and {r.item_id for r in found} <= {1}


@pytest.mark.parametrize("turns_per_shard", [7, 500_000])
def test_trie_counts_every_opening(spark, monkeypatch, turns_per_shard):
    monkeypatch.setattr(prefixes, "SHARD_TURNS", turns_per_shard)
    pick = random.Random(3)
    talks = {c: [(pick.choice(["user", "bot", None]), pick.choice(["é", "ab", None]))
                 for _ in range(pick.randrange(1, 6))] for c in range(40)}
    # Made up for the test: one conversation that many others repeat, and a long one.
    talks |= {c: talks[0] for c in range(100, 130)} | {200: [("user", "again")] * 300}
    rows = [(c, i or None, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = prefixes.encode_turns(table)
    empty = turns.limit(1).select((F.col("conv_id") * 0 + 500).alias("conv_id"),
                                  F.slice("turns", 1, 0).alias("turns"))
    got = {tuple(r) for r in prefixes.trie_with_ends(turns.unionByName(empty)).collect()}
    members, below = defaultdict(list), defaultdict(list)
    for c, turns in sorted((talks | {500: []}).items()):
        path = tuple((role or "", text or "") for role, text in turns)
        for d in range(len(path) + 1):
            members[path[:d]].append((c, len(path)))
    leaves, saved, want = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        ids, up = members[path], path[:-1]
        leaves[path] = sum(leaves[p] for p in below[path]) or 1
        saved[path] = sum(saved[p] for p in below[path]) + (len(ids) - 1) * len(
            path[-1][1] if path else "")
        if path:
            below[up].append(path)
        ends = ",".join(str(c) for c, n in ids if n == len(path))
        want.add((ids[0][0], len(path), members[up][0][0] if path else None, len(ids),
                  len(below[path]), leaves[path], saved[path],
                  hashlib.sha256(ends.encode()).hexdigest()))
    assert got == want


def test_trie_of_no_conversations_is_empty(spark):
    none = spark.createDataFrame([(None, 1, "user", "hi")],
                                 "conv_id long, turn long, role string, text string")
    assert prefixes.trie_with_ends(prefixes.encode_turns(none)).count() == 0


def plain_scores(texts: list, trained: list) -> list:
    """Each text's score, byte by byte from counters of all contexts."""
    lines = [bytes(matching.ORDER) + b" ".join([*(t or "").encode().lower().split(), b"\n"])
             for t in texts]
    contexts = defaultdict(Counter)

    for line in (own for own, learn in zip(lines, trained, strict=True) if learn):
        for i in range(matching.ORDER, len(line)):
            for j in range(matching.ORDER + 1):
                contexts[line[i - j:i]][line[i]] += 1

    def log(before: bytes, byte: int) -> float:
        out, seen = 0.0, set()
        for start in range(len(before) + 1):
            left = {b: n for b, n in contexts[before[start:]].items() if b not in seen}
            if byte in left:
                return out + math.log10((left[byte] - 0.5) / sum(left.values()))
            if left:
                out += math.log10(len(left) / 2 / sum(left.values()))
                seen |= set(left)
        return out - math.log10(256 - len(seen))

    return [sum(log(line[i - matching.ORDER:i], line[i])
                for i in range(matching.ORDER, len(line))) for line in lines]


@pytest.mark.parametrize("size", [300, 1 << 20])
def test_scores_match_a_plain_model(spark, monkeypatch, size):
    for bound in ("GROUP_BYTES", "PIECE_BYTES", "GROUP_ENTRIES", "PACKED_ANSWERS"):
        monkeypatch.setattr(matching, bound, size)
    texts = [prose(i, 30, "fr" if i % 2 else "en") for i in range(30)] + ["", None, "ZZ \x00\x00q 漢字"]
    trained = [i % 7 != 2 for i in range(len(texts))]
    got = {r.doc_id: r for r in matching.score_texts(
        documents(spark, texts), F.col("doc_id") % 7 != 2).collect()}
    assert [got[i].score for i in range(len(texts))] == pytest.approx(plain_scores(texts, trained))
    counts = Counter(w for t, learn in zip(texts, trained, strict=True) if learn
                     for w in [*(t or "").encode().lower().split(), b"\n"])
    for i, text in enumerate(texts):
        own = [*(text or "").encode().lower().split(), b"\n"]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (
            len(own), sum(w in counts for w in own), counts.total())
        assert got[i].base_score == pytest.approx(sum(math.log10(
            (counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own))


def test_word_order_makes_new_texts_likelier(spark):
    phrases = [prose(i, 4) for i in range(60)]
    texts = [" ".join(random.Random(i).choices(phrases, k=20)) for i in range(400)]
    got = matching.score_texts(documents(spark, texts), F.col("doc_id") % 7 != 2)
    held_out = got.where("doc_id % 7 = 2 AND n_known = n_tokens").agg(
        F.sum("score"), F.sum("base_score")).first()
    assert held_out[0] > held_out[1]


def test_scores_of_odd_rows(spark):
    rows = matching.score_texts(odd_documents(spark), F.col("doc_id") > 2).collect()
    assert len(rows) == 9 and all(r.score < 0 and math.isfinite(r.score) for r in rows)
    repeated = [tuple(r) for r in rows if r.doc_id == 3]
    assert len(repeated) == 2 and repeated[0] == repeated[1]
    untrained = matching.score_texts(odd_documents(spark), F.lit(None).cast("boolean")).first()
    assert untrained.train_tokens == 0 and untrained.n_known == 0
