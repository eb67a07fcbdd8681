"""Byte-pair encoding and decoding of whole texts with a given vocabulary.

Works with tokenizer files whose words end in a suffix, whose text is lower-cased
and whose white space is dropped.  The distinct words of many texts are merged
together in numpy; each text is then put together from its words' tokens.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.batches import bound_batches
from contrail.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"

# Unicode white space; str.split() also splits at the separators \x1c-\x1f.
SPACE = re.compile("[\t-\r \x85\xa0  -     　]+")
SEPARATOR = re.compile("[\x1c-\x1f]")

# Capital letters that tokenizers lower-case and Python 3.13 doesn't know yet: the first
# and last of each run, and the small letter of the first.
LATER_CAPITALS = [(0x1C89, 0x1C89, 0x1C8A), (0xA7CB, 0xA7CB, 0x0264), (0xA7CC, 0xA7CC, 0xA7CD),
                  (0xA7CE, 0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2, 0xA7D3), (0xA7D4, 0xA7D4, 0xA7D5),
                  (0xA7DA, 0xA7DA, 0xA7DB), (0xA7DC, 0xA7DC, 0x019B), (0x10D50, 0x10D65, 0x10D70),
                  (0x16EA0, 0x16EB8, 0x16EBB)]
LATER_SMALL = {a + i: small + i for a, b, small in LATER_CAPITALS for i in range(b - a + 1)}

# Letters and digits that came with Unicode 16, first and last of each run: tokenizers
# know them, Python 3.13 doesn't.
UNICODE_16 = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D40, 0x10D65),
    (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x113B7), (0x113D1, 0x113D3),
    (0x116D0, 0x116E3), (0x11BC0, 0x11BE0), (0x11BF0, 0x11BF9), (0x13460, 0x143FA),
    (0x16100, 0x1611D), (0x16130, 0x16139), (0x16D40, 0x16D6C), (0x16D70, 0x16D79),
    (0x18CFF, 0x18CFF), (0x1CCF0, 0x1CCF9), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5FA)]

# Characters of text whose words are merged together, and words kept at hand.
GROUP_CHARS = 1 << 20
CACHED_WORDS = 400_000


class Vocabulary:
    """The contents of a tokenizer file, arranged for numpy."""

    def __init__(self, file_text: str) -> None:
        spec = json.loads(file_text)
        ids = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.texts = [""] * (1 + max(*ids.values(), *self.special.values()))
        for text, i in {**ids, **self.special}.items():
            self.texts[i] = text
        # Printable bytes stand for themselves, the others for code points from 256.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(shown)]
        letters = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.byte_ids = np.array([ids[letters[b]] for b in range(256)], np.int64)
        self.last_ids = np.array([ids[letters[b] + suffix] for b in range(256)], np.int64)
        self.size = len(self.texts)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    @cached_property
    def word_pattern(self) -> regex.Pattern:
        return regex.compile(self.words)

    @cached_property
    def exact_pattern(self) -> regex.Pattern:
        """The word pattern with only the letters and digits that Unicode 16 knows.

        The regex module's own tables are newer than the ones that tokenizers split by.
        """
        known = regex.findall(r"[\p{L}\p{N}]", "".join(
            chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000))
        later = "".join(c for c in known if unicodedata.category(c) == "Cn"
                        and not any(a <= ord(c) <= b for a, b in UNICODE_16))
        words = self.words
        for kind in (r"\p{L}", r"\p{N}") if later else ():
            words = words.replace(kind, f"[{kind}--[{later}]]")
        return regex.compile(words, regex.V1)

    @cached_property
    def special_pattern(self) -> re.Pattern:
        return re.compile("(" + "|".join(map(re.escape, self.special)) + ")")

    def ranks(self, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Rank of each symbol's pair with the next one; past the last if none."""
        none = len(self.merged)
        found = np.full(len(symbols), none)
        keys = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), none - 1)
        fits = (self.pair_keys[at] == keys) & (word[:-1] == word[1:])
        found[:-1][fits] = self.pair_ranks[at[fits]]
        return found

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all (non-empty) words in one run, and the word each belongs to.

        Each round merges, in every word, all places of its lowest-ranked pair;
        words without a pair that merges leave the rounds.
        """
        lengths = np.array([len(w) for w in words], np.int64)
        raw = np.frombuffer(b"".join(words), np.uint8)
        symbols, word = self.byte_ids[raw], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last_ids[raw[ends]]
        done = []
        while len(symbols):
            ranks = self.ranks(symbols, word)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(symbols)))
            lowest = np.repeat(least, sizes)
            going = lowest < len(self.merged)
            done.append((symbols[~going], word[~going]))
            hits = np.flatnonzero(going & (ranks == lowest))
            if len(hits) == 0:
                break
            # In a run of one symbol its pairs overlap: every other one merges.
            begins = np.append(True, np.diff(hits) > 1)
            run = np.flatnonzero(begins)[np.cumsum(begins) - 1]
            hits = hits[(np.arange(len(hits)) - run) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            going[hits + 1] = False
            symbols, word = symbols[going], word[going]
        tokens, owner = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return tokens[order], owner[order]


class Encoder:
    """Encodes texts, keeping the tokens of words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {s: i for i, s in enumerate(self.vocabulary.special)}
        self.tokens = np.array(list(self.vocabulary.special.values()), np.int32)
        self.ends = np.arange(len(self.index) + 1)

    def chunks(self, text: str) -> list[str]:
        """The normalised text without white space, and its special tokens."""
        out: list[str] = []
        parts = self.vocabulary.special_pattern.split(text) if "<|" in text else [text]
        for i, part in enumerate(parts):
            if i % 2:
                out.append(part)
                continue
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found = (SPACE.split(part) if SEPARATOR.search(part) else part.split())
            # A lower-cased text may spell a special token: it is ordinary text.
            out.extend([f" {c}" if c in self.vocabulary.special else c for c in found]
                       if "<|" in part else found)
        return out

    def learn(self, chunks: set[str]) -> None:
        """Add the tokens of chunks that are not known yet."""
        new = sorted(chunks.difference(self.index))
        if not new:
            return
        find = self.vocabulary.word_pattern.findall
        # Only characters that Python knows are printable; the others are rare.
        words = [[c] if c.isalpha() else find(c) if c.isprintable() else
                 self.vocabulary.exact_pattern.findall(c.translate(LATER_SMALL)) for c in new]
        of = np.repeat(np.arange(len(new)), [len(w) for w in words])
        flat = [w.encode("utf-8", "replace") for ws in words for w in ws]
        tokens, owner = (self.vocabulary.merge(flat) if flat
                         else (np.zeros(0, np.int64), np.zeros(0, np.int64)))
        counts = np.bincount(of[owner], minlength=len(new))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)),
                              strict=True))
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(counts)])
        self.tokens = np.concatenate([self.tokens, tokens.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one run, and how many each text has."""
        if len(self.index) > CACHED_WORDS:
            self.forget()
        chunks = [self.chunks(t) for t in texts]
        self.learn(set().union(*chunks))
        sizes = np.array([len(c) for c in chunks], np.int64)
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(chunks)), np.int64,
                         sizes.sum())
        lengths = self.ends[at + 1] - self.ends[at]
        total = np.append(0, np.cumsum(lengths))
        places = np.arange(total[-1]) + np.repeat(self.ends[at] - total[:-1], lengths)
        ends = total[np.cumsum(sizes)]
        return self.tokens[places], np.diff(np.append(0, ends))


def groups(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in runs of bounded length; null texts are empty."""
    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= GROUP_CHARS:
            yield group
            group, chars = [], 0
    if group:
        yield group


def read_vocabulary(folder: str | None = None) -> Vocabulary:
    """Read the tokenizer file on the driver; by default TOKENIZER_DIR names its folder."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Vocabulary(Path(folder, VOCABULARY_FILE).read_text(encoding="utf-8"))


def encode(documents: DataFrame, vocabulary: Vocabulary, into: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text as an array column ``into``.

    Null, empty and blank texts have no tokens.  Special tokens spelled out in a
    text become their ids; none are added.  A column already named ``into`` is
    replaced; all else stays.
    """
    bound_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(shared.value)
        for batch in batches:
            found = [encoder.encode(group) for group in groups(batch.to_pylist())]
            tokens = [t for t, _ in found] or [np.zeros(0, np.int32)]
            ends = np.cumsum(np.concatenate([[0], *(sizes for _, sizes in found)]))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.concatenate(tokens), pa.int32()))

    return documents.withColumn(into, encoded("text"))


def decode(encoded: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens",
           into: str = "decoded") -> DataFrame:
    """Add the text of each array of token ids: the tokens' own texts, by spaces.

    The vocabulary has no decoder, so word ends and byte letters stay visible,
    and special tokens are kept.  A null or empty array gives an empty text.
    """
    bound_batches(encoded.sparkSession)
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts = pa.array(shared.value.texts, pa.string())
        for ids in batches:
            sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
            ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
            yield pc.binary_join(pa.ListArray.from_arrays(ends, texts.take(ids.flatten())), " ")

    return encoded.withColumn(into, decoded(tokens))


def encode_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    vocabulary = read_vocabulary(folder)
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = decode(encode(documents, vocabulary).drop("text"), vocabulary)
    listed = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return found.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
