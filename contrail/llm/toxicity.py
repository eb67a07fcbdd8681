"""Toxic spans from a linear-chain conditional random field over words.

Labels mark whole documents, so the word beginnings that set toxic documents
apart are found first: those they use in many contexts and clean documents
seldom.  The field is trained on windows whose words are labelled that way.  Its
forward-backward marginals give each word's probability and the toxic spans; a
calibrated sum of the marginals' log-odds is the document's score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches, id_fold, labelled_texts
from contrail.session import ensure_checkpoint_dir
from contrail.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+")

TRAINING_ROWS = 12_000
WINDOW = 24
# A word is known by its beginnings of these lengths and, ended by "$", as a whole.
STEMS = range(3, 9)
# Training may take this many beginnings for toxic by mere chance, on average.
CHANCE_STEMS = 0.1
# Words whose weights a task keeps at hand.
CACHED_WORDS = 200_000

SCORED_TYPE = "score double, spans array<struct<start: int, stop: int, probability: double>>"


@dataclass
class ToxicityModel:
    """Weights of a two-state chain; each is the log-odds of toxic against clean.

    A word weighs ``other`` plus the weights of its known ``stems``.  ``start`` is
    the first state's weight; ``enter``, ``leave`` and ``stay`` are those of the
    transitions into, out of and within a toxic span.  A document scores
    ``level`` plus ``slope`` times its evidence, as log-odds.
    """

    stems: dict[str, float]
    other: float
    start: float
    enter: float
    leave: float
    stay: float
    slope: float = 1.0
    level: float = 0.0
    odds: dict[str, float] = field(default_factory=dict)

    @cached_property
    def heads(self) -> list[str]:
        """The shortest known stems; a text without any has no evidence."""
        short: list[str] = []
        for s in sorted({s.rstrip("$") for s in self.stems}):
            if not short or not s.startswith(short[-1]):
                short.append(s)
        return short

    def word_odds(self, word: str) -> float:
        """The word's own odds, kept for words that come again."""
        if len(self.odds) > CACHED_WORDS:
            self.odds.clear()
        found = math.exp(min(30.0, self.other + sum(
            self.stems.get(s, 0.0) for s in stems_of(word))))
        self.odds[word] = found
        return found


def lowered(text: str) -> str:
    """The text in lower case, each character in its place."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return low


def words_of(text: str) -> list[str]:
    return LETTERS.findall(lowered(text))


def stems_of(word: str) -> list[str]:
    return [word[:k] for k in STEMS if k <= len(word)] + [word + "$"]


def marginals(words: list[str], model: ToxicityModel) -> list[float]:
    """Probability of each word to be toxic, by forward-backward over the chain.

    With two states it is enough to carry the ratio of toxic to clean.
    """
    enter, leave, stay = map(math.exp, (model.enter, model.leave, model.stay))
    known, odds = model.odds, model.word_odds
    emitted = [known.get(w) or odds(w) for w in words]
    forward, ratio = [], 0.0
    for e in emitted:
        ratio = e * ((enter + stay * ratio) / (1 + leave * ratio) if forward
                     else math.exp(model.start))
        forward.append(ratio)
    out, back = [0.0] * len(words), 1.0
    for t in range(len(words) - 1, -1, -1):
        joint = forward[t] * back
        out[t] = joint / (1 + joint)
        ahead = emitted[t] * back
        back = (leave + stay * ahead) / (1 + enter * ahead)
    return out


def evidence(words: list[str], found: list[float]) -> float:
    """Log-odds of the words that are more likely toxic than not, each word once."""
    toxic: dict[str, float] = {}
    for w, p in zip(words, found, strict=True):
        if p > 0.5:
            toxic[w] = max(p, toxic.get(w, 0.0))
    return sum(min(10.0, math.log(p / (1 - p + 1e-9))) for p in toxic.values())


def toxic_stems(sample: DataFrame, chance_stems: float = CHANCE_STEMS) -> list[str]:
    """Word beginnings that toxic documents use in significantly more contexts.

    A context is a word and the word before it.  Counting contexts, not
    documents, keeps a text that was copied many times from making its words
    look toxic.  The test is a likelihood ratio whose bound allows for the
    number of beginnings tested.
    """
    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text, label in zip(batch.text, batch.label, strict=True):
                words = words_of(text)
                found.update(zip(["", *words], words, [label] * len(words), strict=False))
            yield pd.DataFrame(sorted(found), columns=["before", "word", "label"])

    word = F.col("word")
    stems = F.array(*(F.when(F.length(word) >= k, word.substr(1, k)) for k in STEMS),
                    F.concat(word, F.lit("$")))
    seen = (sample.select("text", "label")
            .mapInPandas(contexts, "before string, word string, label int").distinct()
            .groupBy("word").agg(F.sum("label").alias("t"), F.count("label").alias("n"))
            .select(F.explode(F.array_compact(stems)).alias("stem"), "t", "n")
            .groupBy("stem").agg(F.sum("t").alias("t"), F.sum("n").alias("n")).checkpoint())
    total = seen.where(F.col("stem").endswith("$")).agg(F.sum("t"), F.sum("n")).first()
    if not total[0] or total[0] == total[1]:
        return []
    rate, bound = total[0] / total[1], math.log(seen.count() / chance_stems)
    share, clean = F.col("t") / F.col("n"), F.col("n") - F.col("t")
    ratio = (F.col("t") * F.log(share / rate)
             + F.when(clean > 0, clean * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    return sorted(r.stem for r in seen.where((F.col("t") > 0) & (share >= 0.7)
                                             & (ratio >= bound)).select("stem").collect())


def fit_chain(windows: list[list[str]], labels: list[list[int]], stems: list[str],
              steps: int = 200, rate: float = 0.1, decay: float = 1e-4) -> ToxicityModel:
    """Fit the chain to labelled windows by gradient ascent on their likelihood."""
    n, length = len(windows), max(map(len, windows), default=0)
    marks, real = np.zeros((n, length)), np.zeros((n, length), bool)
    known = {s: i for i, s in enumerate(stems)}
    at, which = [], []  # word position and stem of each known stem found
    for i, (window, label) in enumerate(zip(windows, labels, strict=True)):
        marks[i, :len(window)], real[i, :len(window)] = label, True
        for t, w in enumerate(window):
            for s in stems_of(w):
                if s in known:
                    at.append(i * length + t)
                    which.append(known[s])
    at, which = np.array(at, np.int64), np.array(which, np.int64)
    both = real[:, 1:]

    def sums(node: np.ndarray, enter: np.ndarray, leave: np.ndarray,
             stay: np.ndarray) -> np.ndarray:
        """How often each weight counts: stems, other, start, enter, leave, stay."""
        return np.concatenate([
            np.bincount(which, node.ravel()[at], len(known)),
            [node[real].sum(), node[:, 0].sum(), *((x * both).sum() for x in (enter, leave, stay))]])

    before, after = marks[:, :-1], marks[:, 1:]
    seen = sums(marks, (1 - before) * after, before * (1 - after), before * after)
    weights = np.concatenate([np.zeros(len(known)), [-1.0, -1.0, -1.0, -1.0, 0.0]])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        other, start, enter, leave, stay = np.exp(weights[len(known):])
        own = np.bincount(at, weights[which], n * length).reshape(n, length)
        emitted = other * np.exp(np.clip(own, -30, 30))
        forward, back = np.empty((n, length)), np.ones((n, length))
        forward[:, 0] = emitted[:, 0] * start
        for t in range(1, length):
            r = forward[:, t - 1]
            forward[:, t] = emitted[:, t] * (enter + stay * r) / (1 + leave * r)
        for t in range(length - 2, -1, -1):
            ahead = emitted[:, t + 1] * back[:, t + 1]
            back[:, t] = np.where(real[:, t + 1],
                                  (leave + stay * ahead) / (1 + enter * ahead), 1.0)
        r, ahead = forward[:, :-1], emitted[:, 1:] * back[:, 1:]
        whole = 1 + enter * ahead + r * leave + r * stay * ahead
        expected = sums(forward * back / (1 + forward * back), enter * ahead / whole,
                        r * leave / whole, r * stay * ahead / whole)
        slope = (seen - expected) / n - decay * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        weights += (rate * mean / (1 - 0.9 ** step)
                    / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8))
    return ToxicityModel({s: float(weights[i]) for s, i in known.items()},
                         *map(float, weights[len(known):]))


def fit_score(evidences: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and level of a logistic regression of the labels on the evidence."""
    x = np.stack([evidences, np.ones(len(evidences))], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        weights += np.clip(np.linalg.solve(bend, x.T @ (labels - p) - 1e-3 * weights), -2, 2)
    return float(weights[0]), float(weights[1])


def train_toxicity(documents: DataFrame, labels: DataFrame,
                   max_rows: int = TRAINING_ROWS) -> ToxicityModel | None:
    """Train on at most about ``max_rows`` labelled documents (``labels.toxic``).

    The driver gets at most two windows of 24 words from each, and a number.
    None where the labels don't set any words apart.
    """
    spark = documents.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    sample = labelled_texts(documents, labels, "toxic", max_rows).checkpoint()
    stems = toxic_stems(sample)
    if not stems:
        return None
    toxic = frozenset(stems)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, label in zip(batch.doc_id, batch.text, batch.label, strict=True):
                words = words_of(text)
                hits = [not toxic.isdisjoint(stems_of(w)) for w in words]
                first = hits.index(True) if True in hits else 0
                for near in {first, doc_id * 7919 % max(1, len(words))}:
                    begin = max(0, near - doc_id % WINDOW)
                    if part := words[begin:begin + WINDOW]:
                        rows.append((doc_id, begin, part, [
                            int(label == 1 and hit) for hit in hits[begin:begin + WINDOW]]))
            yield pd.DataFrame(rows, columns=["doc_id", "begin", "words", "marks"])

    found = sorted(sample.mapInPandas(
        windows, "doc_id long, begin int, words array<string>, marks array<int>").collect())
    model = fit_chain([r.words for r in found], [r.marks for r in found], stems)

    @F.pandas_udf("double")
    def weighed(texts: pd.Series) -> pd.Series:
        return pd.Series([evidence(w := words_of(t), marginals(w, model)) for t in texts],
                         dtype=float)

    pairs = np.array(sample.select(weighed("text"), "label").collect(), float)
    model.slope, model.level = fit_score(pairs[:, 0], pairs[:, 1])
    return model


def score_text(text: str | None, model: ToxicityModel | None,
               least: float = 0.5) -> tuple[float, list[tuple[int, int, float]]]:
    """A text's score and its toxic spans.

    Spans are character offsets into the text, one for each run of words that
    are toxic with at least the probability ``least``, whatever the text's score.
    """
    if model is None:
        return 0.0, []
    low = lowered(text or "")
    words = LETTERS.findall(low) if any(map(low.__contains__, model.heads)) else []
    found = marginals(words, model)
    score = 1 / (1 + math.exp(-model.level - model.slope * evidence(words, found)))
    spans: list[tuple[int, int, float]] = []
    inside = False
    for p, word in zip(found, LETTERS.finditer(low), strict=False):
        if p >= least and inside:
            spans[-1] = (spans[-1][0], word.end(), max(p, spans[-1][2]))
        elif p >= least:
            spans.append((word.start(), word.end(), p))
        inside = p >= least
    return score, spans


def score_toxicity(documents: DataFrame, model: ToxicityModel | None,
                   into: str = "toxicity") -> DataFrame:
    """Add a struct column ``into`` with the score and the toxic spans of each text.

    Texts that are null or have no word score like texts without a toxic one; all
    score 0 without a model.
    A column already named ``into`` is replaced; all else stays as it is.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(SCORED_TYPE)
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [score_text(t, shared.value) for t in texts]
        return pd.DataFrame({"score": [s for s, _ in found], "spans": [
            [{"start": a, "stop": b, "probability": p} for a, b, p in spans]
            for _, spans in found]})

    return documents.withColumn(into, scored("text"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document; one fold in five is held out of training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels")
    fold = id_fold(F.col("doc_id"), 5)
    model = train_toxicity(documents, labels.where(fold != 0))
    return score_toxicity(documents, model).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"), "toxicity.spans")
