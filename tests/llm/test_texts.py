"""Operators that judge or encode single texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import boosting, language, quality, tokens, toxicity
from tests.llm.rows import documents, odd_documents, prose


def test_counts_of_a_text():
    text = "a b c ##\nx\nx\n\na b c y"
    # "a b c" comes twice: six words lie in a repeated window.
    assert quality.count_text(text) == (10, 11, 2, 1, 6, 4, 6)
    assert quality.count_text(None) == quality.count_text(" \n") == (0,) * 7


def test_trees_learn_keep_their_direction_and_match_the_column(spark):
    pick = np.random.default_rng(1)
    rows = pick.random((2000, 3))
    labels = (rows[:, 0] + 0.3 * pick.random(2000) < 0.6).astype(float)
    forest = boosting.train(rows, labels, [-1, 0, 1])
    assert ((forest.probability(rows) > 0.5) == labels).mean() > 0.85
    line = np.stack([np.linspace(0, 1, 50), np.full(50, 0.5), np.full(50, 0.5)], axis=1)
    assert (np.diff(forest.probability(line)) <= 1e-12).all()
    df = spark.createDataFrame(rows[:200].tolist(), "a double, b double, c double")
    got = [r[0] for r in df.select(forest.column([df.a, df.b, df.c])).collect()]
    assert np.allclose(got, forest.probability(rows[:200]))


def test_quality_rejects_junk_of_unseen_documents(spark):
    good = [prose(i) for i in range(60)]
    junk = [" ".join(w + "###" for w in prose(i).split()) for i in range(60)]
    docs = documents(spark, [x for pair in zip(good, junk, strict=True) for x in pair])
    labels = docs.where("doc_id < 90").selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality")
    forest = quality.train_quality(docs, labels)
    kept = {r.doc_id for r in quality.judge(docs, forest).where("verdict.kept").collect()}
    assert kept == set(range(0, 120, 2))


def test_language_of_unseen_documents(spark):
    langs = ["en", "fr"] * 30
    docs = documents(spark, [prose(i, 40, lang) for i, lang in enumerate(langs)], langs)
    model = language.train_language(docs.where("doc_id < 40"))
    found = language.identify(docs, model).where("doc_id >= 40 AND lang != language.lang")
    assert found.count() == 0


def test_texts_without_letters_have_no_language(spark):
    docs = documents(spark, [prose(1), prose(2, 40, "fr"), "²½ 12 _ №", "٣", "漢", "ª"], ["en", "fr", *[None] * 4])
    found = language.identify(docs, language.train_language(docs)).orderBy("doc_id").collect()
    assert [r.language.lang == "und" for r in found] == [False, False, True, True, False, False]


def test_toxic_words_are_found_and_placed(spark):
    # "grobnik" stands for an insult; it is made up for the test.
    texts = [prose(i, 60) + (f" you grobnik {prose(i, 5)} grobnik{'s' * (i % 4 == 0)}" if i % 2 else "")
             for i in range(120)]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 80").selectExpr("doc_id", "int(doc_id % 2) AS toxic")
    model = toxicity.train_toxicity(docs, labels)
    rows = toxicity.score_toxicity(docs, model).where("doc_id >= 80").collect()
    assert all((r.toxicity.score >= 0.5) == bool(r.doc_id % 2) for r in rows)
    spans = [r.text[s.start:s.stop] for r in rows for s in r.toxicity.spans]
    assert spans and all("grobnik" in s for s in spans)
    model.slope, model.level = 0.0, -5.0
    found = [toxicity.score_text(r.text, model) for r in rows if r.toxicity.spans]
    assert all(score < 0.5 and marked for score, marked in found)


def test_marginals_match_all_paths():
    model = toxicity.ToxicityModel({"bad": 2.0}, -1.0, -0.5, -0.7, 0.2, 0.6)
    words = ["bad", "x", "bad", "y"]
    weight = [model.other + model.stems.get(w, 0) for w in words]
    total, sums = 0.0, np.zeros(4)
    for path in np.ndindex(2, 2, 2, 2):
        score = sum(w for w, y in zip(weight, path, strict=True) if y) + model.start * path[0]
        score += sum({(0, 1): model.enter, (1, 0): model.leave, (1, 1): model.stay}.get(step, 0)
                     for step in zip(path, path[1:], strict=False))
        total += np.exp(score)
        sums += np.exp(score) * np.array(path)
    assert np.allclose(toxicity.marginals(words, model), sums / total)


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary()


def test_tokens_match_the_library(vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    texts = ["", "a\x1cb  c", "ΑΣ ΟΔΟΣ", "<|startoftext|> Hi <|ENDOFTEXT|><|endoftext|>x", "aaaaaaa aaa",
             "it's I'LL ½² 123", "é café é", "日本語 🎉👩‍👩‍👧", *(prose(i) for i in range(50))]
    # Letters, digits and capitals that Unicode got lately, alone and inside a word.
    texts += [text for c in [*range(0xA7C0, 0xA7F8), *range(0x10D40, 0x10D90), *range(0x16EA0, 0x16ED4),
                             0x1C89, 0x88F, 0x1CCF0, 0x1E5F1] for text in (chr(c), f"a{chr(c) * 2}b")]
    found, sizes = tokens.Encoder(vocabulary).encode(texts)
    got = [x.tolist() for x in np.split(found, np.cumsum(sizes)[:-1])]
    assert got == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_odd_rows_and_empty_tables(spark, vocabulary):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(3, 1, 0), (3, None, 1), (None, 1, 1), (99, 0, 0)],
                                   "doc_id long, quality int, toxic int")
    for rows in (docs, docs.limit(0)):
        judged = quality.judge(rows, quality.train_quality(rows, labels))
        found = language.identify(judged, language.train_language(rows))
        found = toxicity.score_toxicity(found, toxicity.train_toxicity(rows, labels))
        found = tokens.decode(tokens.encode(found, vocabulary), vocabulary)
        out = found.collect()
        assert len(out) == rows.count()
        for r in out:
            if not (r.text or "").strip():
                assert (r.verdict.kept, r.language.lang, r.tokens, r.decoded) == (False, "und", [], "")
