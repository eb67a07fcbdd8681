"""Operators over whole tables: near duplicates, mixing, links, archives, search, licences."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from contrail.llm import archives, licenses, mixing, nearest, similar
from contrail.llm.batches import bounded_sample
from contrail.llm.components import components
from tests.llm.rows import documents, odd_documents, prose


def shingles(text: str, width: int) -> set:
    words = text.lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}


def test_groups_match_all_pairs(spark):
    pick, texts = random.Random(5), []
    for base in range(12):
        words = prose(base, pick.choice([6, 30, 90, 300])).split()
        for edits in (0, 0, 1, 2, 4, 8):
            copy = list(words)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = f"new{pick.random()}"
            texts.append(" ".join(copy))
    like = similar.Likeness(4, 85)
    sets = [shingles(t, 4) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = documents(spark, texts).withColumn("key", F.xxhash64("doc_id"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.group_similar(docs, like).collect()}
    assert got == {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root, strict=True))}


def test_every_link_is_counted(spark, monkeypatch):
    pick, texts = random.Random(6), []
    for base, copies in ((1, 40), (2, 5), (3, 1)):
        words = prose(base, 120).split()
        for _ in range(copies):
            copy = list(words)
            for _ in range(pick.randrange(4)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(9)}"
            texts.append(" ".join(copy))
    texts += [texts[0], texts[0], "", None]
    sets = [shingles(t, 4) if t else set() for t in texts]
    want = {i: sum(i != j and bool(a) and 100 * len(a & b) >= 85 * len(a | b) for j, b in enumerate(sets))
            for i, a in enumerate(sets)}
    docs = documents(spark, texts).withColumn("key", F.xxhash64("doc_id"))
    for part in (similar.PART_SETS, 7):
        monkeypatch.setattr(similar, "PART_SETS", part)
        got = similar.group_similar(docs, similar.Likeness(4, 85), with_links=True)
        assert {r.doc_id: r.n_links for r in got.collect()} == want


def test_unlike_documents_with_one_id_both_stay(spark):
    docs = documents(spark, [prose(1), prose(2), prose(2)]).withColumn("doc_id", F.lit(7).cast("long"))
    assert {r.text for r in similar.keep_one(docs).collect()} == {prose(1), prose(2)}
    assert similar.keep_one(docs).count() == 2


def test_linked_sets_always_share_a_key():
    like, pick = similar.Likeness(4, 85), np.random.default_rng(3)
    for size in [*range(1, 40), 100, 500, 3000]:
        whole = np.unique(pick.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        most = 15 * size // 100
        part = np.sort(pick.permutation(whole)[:size - most])
        if like.links(len(part), len(part) + len(whole)) and most:
            assert np.intersect1d(similar.meeting_keys(whole, like), similar.meeting_keys(part, like)).size


def test_bounds_keep_every_link_and_drop_distant_pairs():
    like, pick = similar.Likeness(5, 80), np.random.default_rng(4)
    sets = []
    for size in (1, 3, 90, 700, 5000, 40000):
        whole = pick.integers(0, 1 << 63, size, dtype=np.uint64)
        for kept in (size, size * 19 // 20, size * 9 // 10, size // 2):
            other = pick.integers(0, 1 << 63, size - kept, dtype=np.uint64)
            sets.append(np.unique(np.concatenate([pick.permutation(whole)[:kept], other])))
    shared = {(i, j): len(np.intersect1d(a, b)) / len(np.union1d(a, b))
              for j, b in enumerate(sets) for i, a in enumerate(sets[:j])}
    found = similar.close_pairs([similar.count_point(s) for s in sets], np.arange(len(sets)), like)
    found = {(min(p), max(p)) for p in found}
    assert {p for p, part in shared.items() if part >= 0.8} <= found
    assert not any(shared[p] < 0.4 for p in found if len(sets[p[0]]) >= 700)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [prose(i, 50 + i % 90) for i in range(300)])
    rows = mixing.mix_documents(docs).toPandas()
    assert (rows.taken <= 3 * rows["size"]).all()
    sums = rows.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert np.allclose(sums.taken, sums.target, atol=1)
    assert abs(sums.target.sum() - rows["size"].sum()) < 1e-6
    again = mixing.mix_documents(docs.repartition(5)).toPandas()
    assert again.set_index("doc_id").taken.sort_index().equals(rows.set_index("doc_id").taken.sort_index())


def test_archives_are_read_in_several_tasks(spark, tmp_path):
    # As many bundles as shuffle partitions.
    index = spark.createDataFrame([(f"{tmp_path}/{i}",) for i in range(8)], "bundle string")
    assert archives.read_archives(index).rdd.getNumPartitions() == 8


def test_samples_keep_their_share(spark):
    rows = spark.range(50_000)
    chosen = bounded_sample(rows, "id", 1000)
    assert 850 < chosen.count() < 1150
    assert chosen.exceptAll(bounded_sample(rows.repartition(3), "id", 1000)).count() == 0
    assert bounded_sample(rows, "id", 50_000).count() == 50_000


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    rows = [(5, "http://a/\r\n%", long), (2, None, long), (9, "u", long), (3, "u", "short"), (4, "u", "short"),
            (6, "u", None), (None, "u", long), (7, "u", "x" * 600_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archives.write_archives(pages, str(tmp_path / "warc"))
    got = {r.page_id: r for r in archives.read_archives(index).collect()}
    assert len(got) == len(rows)
    for page_id, url, html in rows:
        data = (html or "").encode()
        assert (got[page_id].url, got[page_id].payload_bytes) == (url, len(data))
        assert got[page_id].payload_digest == hashlib.sha256(data).hexdigest()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {5: 2, 9: 2, None: 2}
    place = index.where("page_id = 2").first()
    assert archives.fetch(*place[1:])[1] == long.encode()
    assert archives.read_archives(archives.write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0


def test_search_matches_all_products(spark):
    pick = np.random.default_rng(2)
    vectors = (pick.normal(size=(700, 8)) * pick.gamma(2, 1, (700, 1))).round(3)
    vectors[50:90] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    whole = nearest.whole_numbers(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = nearest.top_products(whole, whole.where("vec_id % 20 = 0")).collect()
    numbers, want = np.floor(vectors * 1024).astype(int), []
    for q in range(0, 700, 20):
        scores = numbers @ numbers[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want += [(q, k + 1, i, scores[i]) for k, i in enumerate(order)]
    assert sorted(map(tuple, got)) == want
    assert nearest.top_products(whole.limit(0), whole.limit(0)).count() == 0


def test_bundles_are_read_in_several_tasks(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    index = archives.write_archives(pages, str(tmp_path / "0"))
    for i in range(1, 6):
        index = index.unionByName(archives.write_archives(pages, str(tmp_path / str(i))))
    read = archives.read_archives(index).withColumn("task", F.spark_partition_id()).collect()
    assert len(read) == 6 and len({r.task for r in read}) > 1


def test_licences_are_stated_or_inherited(spark):
    files = spark.createDataFrame([
        (1, "a/LICENSE", "x\nReleased under the MIT License."), (2, "a/b/c.txt", "text"),
        (3, "a/b/d.txt", "Licensed under the Apache License, Version 2.0."), (4, "z/e.txt", None),
        (5, None, "y"), (6, "a/k/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        (7, "a/k/m/n.txt", "")], "doc_id long, path string, text string")
    got = {r.doc_id: (r.licence, r.inherited_from) for r in licenses.scan_licences(files).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", "a"), 3: ("Apache-2.0", None), 4: (None, None),
                   5: (None, None), 6: ("GPL-3.0", None), 7: ("GPL-3.0", "a/k")}
    assert licenses.scan_licences(files.limit(0)).count() == 0


def test_whole_licence_texts_headers_and_spdx_lines_are_known(spark):
    known = licenses.known_templates()
    texts = {name: max((t for n, t in known if n == name), key=len) for name in (
        "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1",
        "Apache-2.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0")}
    # The holder is made up for the test.
    rows = [(name, f"{name}/LICENSE", "Copyright (c) 2020 Ada Example\n\n" + " ".join(text.split("\n")[2:]))
            for name, text in texts.items()]
    header = next(t for n, t in known if n == "GPL-2.0" and t.startswith("This program"))
    rows += [("GPL-2.0", "x/a.c", "/* Sorts rows.\n * " + header.replace("\n", "\n * ")
              + "*/\n\n/* " + prose(1) + " */\nint main;"),
             ("MIT", "x/b.py", "#!/bin/python\n# SPDX-License-Identifier: MIT\nimport os"),
             ("GPL-3.0", "x/c.py", "# SPDX-License-Identifier: GPL-3.0-or-later\n"),
             (None, "x/d.py", "# SPDX-License-Identifier: Example-7\n"), ("MIT", "MIT/src/e.py", "import os")]
    files = spark.createDataFrame([(i, path, text) for i, (_, path, text) in enumerate(rows)],
                                  "doc_id long, path string, text string")
    got = {r.path: r.licence for r in licenses.scan_licences(files).collect()}
    assert got == {path: name for name, path, _ in rows}


def test_every_stage_takes_odd_rows_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    spark.createDataFrame([(3, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, rows, str(tmp_path))
            if name != corpus_pipeline.STAGES[-1][0]:
                assert out.columns == docs.columns, name
            assert rows.count() > 0 or out.count() == 0
    kept = similar.keep_one(docs).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 2, 3, 5, 6]
