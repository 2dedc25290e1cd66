"""Phrases whose words stand together more often than chance would have it, per language.

Every run of one to five words gets a Rabin-Karp fingerprint from prefix
polynomials over a batch of texts. Only fingerprints and counts are shuffled.
A phrase can't be frequent unless all shorter runs within it are, so what one
pass over the corpus finds frequent decides, through a table of bits of fixed
size, what the next one counts; a full table costs time, never a phrase. The
last pass keeps a pointer to one occurrence of each fingerprint that is left,
compares the words of all others with it, and writes out only these phrases,
counted by their text. So two phrases with one fingerprint never mix.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm.tables import read_table, stored
from transitlake.llm.words import LOWER, Texts, chunks, find_words, mix
from transitlake.operators.joins import join_lookup

MAX_WORDS = 5
MIN_COUNT = 100
PER_LANGUAGE = 2000
UNKNOWN_LANGUAGE = "und"

_BYTES = np.arange(256)
_BREAK = np.isin(_BYTES, list(b".,;:!?\n\x0b\x0c\r"))
_WORD = ~(_BREAK | np.isin(_BYTES, list(b" \t")))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# Short fingerprints are cheaper to shuffle. They only choose what is counted by its text in the end.
FINGERPRINT_BITS = 40
# The table of frequent fingerprints has 2**27 bits, or 16 MB.
_TABLE_BITS = 27
# Fingerprints and phrases that a task collects before it hands over their counts.
_MOST_FINGERPRINTS = 1 << 21
_MOST_PHRASES = 1 << 18
# Text that is worked on at once: the larger, the fewer phrases are met again in the next batch.
_BATCH_BYTES = 1 << 20
# Parts into which each language's phrases are split to find their best ones.
_RANK_PARTS = 64


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class Runs:
    """The words of a batch of texts, and fingerprints of runs of words.

    A run stays within one text and has no punctuation or line end inside.
    ``bits`` shortens the fingerprints.
    """

    def __init__(self, texts: Texts, languages: np.ndarray, bits: int = FINGERPRINT_BITS):
        words = find_words(texts, _WORD)
        self.starts, self.ends = words.starts, words.ends
        self._lower = LOWER[texts.data]
        self._bytes = self._lower.tobytes()
        self.owner, n = words.text_index(), len(words.starts)
        # Both parts only grow, so a new text or a break in between changes the sum.
        self._piece = np.cumsum(_BREAK[texts.data])[words.starts] + self.owner
        hashes = texts.span_hash(texts.prefix_hash(), words.starts, words.ends)
        self._prefix = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * _powers(_BASE, n), dtype=np.uint64)])
        self._inverse = _powers(_INVERSE, n)
        self._language, self._shift = languages[self.owner], np.uint64(64 - bits)

    def __len__(self) -> int:
        return len(self.starts)

    def of_size(self, size: int) -> np.ndarray:
        """The first word of every run of ``size`` words."""
        n = max(len(self) - size + 1, 0)
        return np.flatnonzero(self._piece[:n] == self._piece[size - 1:size - 1 + n])

    def fingerprints(self, first: np.ndarray, size: int) -> np.ndarray:
        total = (self._prefix[first + size] - self._prefix[first]) * self._inverse[first]
        return mix(total + self._language[first] * np.uint64(2 * size + 1)) >> self._shift

    def phrase(self, first: int, size: int) -> bytes:
        return b" ".join([self._bytes[a:b] for a, b in zip(self.starts[first:first + size].tolist(), self.ends[first:first + size].tolist())])

    def word_numbers(self) -> np.ndarray:
        """A number for each word that only equal words share: the place of the first one."""
        every, size = np.arange(len(self)), self.ends - self.starts
        _, pointer, group = np.unique(self.fingerprints(every, 1), return_index=True, return_inverse=True)
        number = pointer[group]
        same = size == size[number]
        rows = np.flatnonzero(same & (number != every))
        if len(rows):
            length = size[rows]
            begin = np.cumsum(length) - length
            step = np.arange(length.sum()) - np.repeat(begin, length)
            here, there = (self._lower[np.repeat(self.starts[w], length) + step] for w in (rows, number[rows]))
            same[rows] = np.logical_and.reduceat(here == there, begin)
        others: dict[bytes, int] = {}
        for i in np.flatnonzero(~same).tolist():
            number[i] = others.setdefault(self.phrase(i, 1), i)
        return number

    def counted(self, first: np.ndarray, size: int, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
        """The runs that begin at ``first``, each different one by one of its places and how often it occurs."""
        _, pointer, group = np.unique(self.fingerprints(first, size), return_index=True, return_inverse=True)
        place = first[pointer][group]
        same = self._language[first] == self._language[place]
        for k in range(size):
            same &= numbers[first + k] == numbers[place + k]
        yield from zip(first[pointer].tolist(), np.bincount(group[same], minlength=len(pointer)).tolist())
        yield from ((i, 1) for i in first[~same].tolist())


class FrequentTable:
    """Fingerprints known to be frequent, one bit each. Others may share a bit, so some more may seem frequent."""

    def __init__(self) -> None:
        self.words = np.zeros(1 << _TABLE_BITS - 6, np.uint64)

    def add(self, counts: DataFrame, min_count: int) -> None:
        """Take in all fingerprints with at least ``min_count``; at most one row per 64 bits reaches the driver."""
        slot = F.col("fingerprint").bitwiseAND((1 << _TABLE_BITS) - 1)
        bits = (counts.groupBy("fingerprint").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
                .select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(fingerprint & 63 as int))").alias("bit"))
                .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.words[bits["word"].to_numpy()] |= bits["bits"].to_numpy().view(np.uint64)

    def has(self, fingerprints: np.ndarray) -> np.ndarray:
        slot = fingerprints & np.uint64((1 << _TABLE_BITS) - 1)
        return (self.words[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def _read_runs(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[tuple[Runs, pa.Array]]:
    for batch in batches:
        language, at = batch.column(2).to_numpy().view(np.uint64), 0
        for texts in chunks(batch.column(0), _BATCH_BYTES):
            yield Runs(texts, language[at:at + len(texts)], bits), batch.column(1).slice(at, len(texts))
            at += len(texts)


def _count_fingerprints(texts: DataFrame, sizes: range, bits: int, inner: int = 0, frequent: FrequentTable | None = None) -> DataFrame:
    """Counts of the fingerprints of all runs of ``sizes`` words, as each task found them.

    Left out are runs that hold one of ``inner`` words that isn't ``frequent``.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0

        def handed_over() -> pa.RecordBatch:
            values, n = np.unique(np.concatenate(found), return_counts=True)
            return pa.record_batch([pa.array(values.view(np.int64)), pa.array(n)], ["fingerprint", "n"])

        for runs, _ in _read_runs(batches, bits):
            if inner:
                first = runs.of_size(inner)
                within = np.zeros(len(runs) + max(sizes), bool)
                within[first] = known.value.has(runs.fingerprints(first, inner))
            for size in sizes:
                first = runs.of_size(size)
                for k in range(size - inner + 1 if inner else 0):
                    first = first[within[first + k]]
                found.append(runs.fingerprints(first, size))
                waiting += len(first)
            if waiting >= _MOST_FINGERPRINTS:
                yield handed_over()
                found, waiting = [], 0
        if waiting:
            yield handed_over()

    return texts.mapInArrow(count, "fingerprint long, n long")


def _count_phrases(texts: DataFrame, frequent: FrequentTable, max_words: int, bits: int) -> DataFrame:
    """Text, number of words and count of the phrases whose fingerprints are frequent, as each task found them.

    A row with no words has the number of all words of a language.
    """
    known = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def handed_over() -> pa.RecordBatch:
            lang, size, phrase = zip(*found)
            return pa.record_batch([pa.array(lang), pa.array(size, pa.int32()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                    pa.array(found.values(), pa.int64())], ["lang", "size", "phrase", "n"])

        for runs, languages in _read_runs(batches, bits):
            names = languages.to_pylist()
            for text, n in enumerate(np.bincount(runs.owner, minlength=len(names)).tolist()):
                found[names[text], 0, b""] += n
            numbers = runs.word_numbers()
            for size in range(1, max_words + 1):
                first = runs.of_size(size)
                first = first[known.value.has(runs.fingerprints(first, size))]
                for place, n in runs.counted(first, size, numbers):
                    found[names[runs.owner[place]], size, runs.phrase(place, size)] += n
            if len(found) >= _MOST_PHRASES:
                yield handed_over()
                found.clear()
        if found:
            yield handed_over()

    return texts.mapInArrow(count, "lang string, size int, phrase string, n long")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, text: str = "text",
                     lang: str = "lang", fingerprint_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """All phrases of up to ``max_words`` words with at least ``min_count`` occurrences: ``lang``, ``size``, ``phrase``, ``n``.

    The row of each language with ``size`` 0 has the number of all its words.
    """
    name = F.coalesce(lang, F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(F.col(text).alias("text"), name.alias("lang"), F.xxhash64(name).alias("_lang"))
    every, last = FrequentTable(), None
    for sizes, inner in ((range(1, 2), 0), (range(2, 3), 1), (range(3, max_words + 1), 2)):
        if sizes and sizes[0] <= max_words:
            counts = _count_fingerprints(texts, sizes, fingerprint_bits, inner, last)
            last = FrequentTable()
            last.add(counts, min_count)
            every.words |= last.words
    counted = _count_phrases(texts, every, max_words, fingerprint_bits)
    return counted.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("size") == 0))


def _joined(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def _best(rows: DataFrame, groups: list[Column], order: list[Column], n: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long")).where(F.col("rank") <= n)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, per_language: int = PER_LANGUAGE,
                 covered_percent: int = 100, text: str = "text", lang: str = "lang", fingerprint_bits: int = FINGERPRINT_BITS) -> DataFrame:
    """The ``per_language`` phrases of each language that stand out most.

    A phrase of ``a`` occurrences is cut in two where its parts, with ``l`` and
    ``r`` occurrences among ``n`` words, explain it best; its score is 1000
    times the ratio of ``a`` to what chance would give, ``l * r / n``, rounded
    down. A phrase within a longer frequent one that has at least
    ``covered_percent`` of its occurrences is left out. Letters A-Z count as
    lower case; a null text is empty and a null language is ``und``.
    """
    known = stored(frequent_phrases(docs, min_count, max_words, text, lang, fingerprint_bits), "frequent-phrases")
    totals = known.where("size = 0").select("lang", F.col("n").alias("total"))
    found = known.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    phrases = known.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("_words"))

    runs = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: _joined(F.col("_words"), start, size))))
    longer = (phrases.where("size > 2").select("lang", F.explode(F.array_distinct(runs)).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    own = (phrases.join(longer, ["lang", "phrase"], "left")
           .where(F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("a") * covered_percent)))

    cuts = own.select("lang", "phrase", "a", "_words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("_words"), F.lit(1), F.col("k")).alias("_left"),
        _joined(F.col("_words"), F.col("k") + 1, F.col("size")).alias("_right"))
    part = lambda side, name: found.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    counted = join_lookup(cuts.join(part("_left", "l"), ["lang", "_left"]).join(part("_right", "r"), ["lang", "_right"]), totals, "lang")
    # Whole decimals of up to 38 digits: products of two counts pass 64 bits.
    exact = F.expr("(cast(a as decimal(18, 0)) * 1000 * cast(total as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = (counted.withColumn("score", exact).groupBy("lang", "phrase", "a", F.col("total").alias("n"))
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("_cut")).select("lang", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    first = _best(scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(_RANK_PARTS))), [F.col("lang"), F.col("_part")], order, per_language)
    return _best(first, [F.col("lang")], order, per_language).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases that stand out most in each language of all documents."""
    return collocations(read_table(spark, root, "documents"))
