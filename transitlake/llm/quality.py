"""Quality rules for documents: fixed rules on text statistics, then boosted trees.

Statistics are counted over whole texts. A document fails the fixed rules if
it is too short or mostly repeats itself; of the others, those are dropped
which trees trained on labelled documents find poor.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlake.llm.boosted_trees import BoostedTrees, fit
from transitlake.llm.tables import read_table
from transitlake.llm.words import SPACE_SEPARATED, Texts, chunks, find_words, windows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WORDS = 3
# Labelled documents used for training, taken in the order of a hash of their id.
SAMPLE_ROWS = 20_000
# A document is dropped if its probability of being good is below this.
MIN_GOOD = 0.3

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CLASSES = {
    "symbols": b"#*$%&|<>",
    "upper": bytes(range(65, 91)),
    "letters_ascii": bytes(range(65, 91)) + bytes(range(97, 123)),
    "digits": b"0123456789",
    "stops": b".?",
    "shouts": b"!",
    "pauses": b",;:",
    "lines": b"\n",
}
# How the score may follow a feature: 1 up only, -1 down only, 0 freely.
FEATURES = {
    "n_words": 0, "word_length": 0, "symbols": -1, "dup_lines": -1, "repeat_words": -1, "upper": 0,
    "letters_ascii": 0, "digits": -1, "stops": 0, "shouts": -1, "pauses": 0, "lines": 0,
}


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags in every text."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def _duplicate_lines(texts: Texts, letters: np.ndarray, running: np.ndarray) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.offsets[:-1], breaks + 1)
    starts = starts[starts < len(texts.data)]
    ends = np.append(starts[1:], len(texts.data))
    ends = ends - (texts.data[ends - 1] == 10)
    word_bytes = np.concatenate([[0], np.cumsum(letters)])
    real = word_bytes[ends] > word_bytes[starts]
    starts, ends = starts[real], ends[real]
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    distinct = np.unique(np.stack([text.astype(np.uint64), texts.span_hash(running, starts, ends)]), axis=1)[0]
    size = len(texts)
    return np.bincount(text, minlength=size) - np.bincount(distinct.astype(np.int64), minlength=size)


def _repeated_words(hashes: np.ndarray, words) -> np.ndarray:
    """Words that lie in a three-word window which occurs twice or more in their text."""
    found, first = windows(hashes, words, REPEAT_WORDS)
    text = words.text_index()
    keys = found ^ (text[first].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice = first[order[np.append(same, False) | np.insert(same, 0, False)]] if len(keys) else first
    covered = np.zeros(len(hashes), bool)
    for k in range(REPEAT_WORDS):
        covered[twice + k] = True
    return np.bincount(text[covered], minlength=len(words.bounds) - 1)


def statistics(column: pa.Array) -> pa.StructArray:
    """The five counts and the tree features of every text; null counts as empty."""
    parts = []
    for texts in chunks(column):
        # Case matters for equal lines and words, so spans are hashed as they are written.
        running = texts.prefix_hash(lower=False)
        words = find_words(texts, SPACE_SEPARATED)
        inside = SPACE_SEPARATED[texts.data]
        characters = (texts.data & 0xC0) != 0x80
        n = words.counts
        chars = _per_text(inside & characters, texts.offsets)
        shares = {k: _per_text(np.isin(_BYTES, np.frombuffer(v, np.uint8))[texts.data], texts.offsets) for k, v in _CLASSES.items()}
        dup_lines = _duplicate_lines(texts, inside, running)
        repeated = _repeated_words(texts.span_hash(running, words.starts, words.ends), words)
        counts = [n, chars, shares["symbols"], dup_lines, repeated]
        per_char, per_word = np.maximum(chars, 1), np.maximum(n, 1)
        features = {"n_words": n, "word_length": chars / per_word, "dup_lines": dup_lines / (shares["lines"] + 1),
                    "repeat_words": repeated / per_word} | {k: v / per_char for k, v in shares.items()}
        parts.append((np.stack(counts, axis=1), np.stack([features[f] for f in FEATURES], axis=1)))
    counts = np.concatenate([np.zeros((0, len(COUNTS)), np.int64), *(p[0] for p in parts)]).astype(np.int64)
    features = np.concatenate([np.zeros((0, len(FEATURES))), *(p[1] for p in parts)])
    lists = pa.ListArray.from_arrays(pa.array(np.arange(0, features.size + 1, len(FEATURES)), pa.int32()), pa.array(features.ravel()))
    return pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T), lists], [*COUNTS, "features"])


_BYTES = np.arange(256, dtype=np.uint8)
_COUNTS_TYPE = ", ".join(f"{c}: bigint" for c in COUNTS)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, doc_id: str = "doc_id",
          text: str = "text", label: str = "quality") -> BoostedTrees:
    """Fit the trees on at most ``sample_rows`` labelled documents (label 1: good, 0: poor).

    Rows without a label or an id are ignored. Without any labelled document
    every text scores 0.5.
    """

    @arrow_udf("array<double>")
    def features_of(texts: pa.Array) -> pa.Array:
        return statistics(texts).field("features")

    known = labels.filter(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(sample_rows)
    rows = (docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(F.broadcast(chosen), "_id")
            .select(features_of("_text").alias("features"), "_label").toArrow())
    features = np.array(rows["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(features, rows["_label"].to_numpy().astype(float), list(FEATURES.values()))


def verdict(trees: BoostedTrees, min_good: float = MIN_GOOD) -> Callable[[Column], Column]:
    """A column function text -> struct of the five counts, ``base_failed``, ``score`` and ``kept``."""

    @arrow_udf(f"struct<{_COUNTS_TYPE}, base_failed: boolean, score: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        found = statistics(texts)
        n, repeated = (found.field(c).to_numpy() for c in ("n_words", "n_repeat_words"))
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        score = trees.score(found.field("features").values.to_numpy().reshape(-1, len(FEATURES)))
        return pa.StructArray.from_arrays(
            [*(found.field(c) for c in COUNTS), pa.array(failed), pa.array(score), pa.array(~failed & (score >= min_good))],
            [*COUNTS, "base_failed", "score", "kept"])

    return judge


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = read_table(spark, root, "documents")
    judge = verdict(train(docs, read_table(spark, root, "labels")))
    return docs.select("doc_id", judge(F.col("text")).alias("v")).select("doc_id", "v.*")
