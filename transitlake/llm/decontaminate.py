"""Finding benchmark passages in training documents.

A document leaks a benchmark item if one of its windows, as many words long as
the item, has a weighted shingle similarity of 0.8 or more with it.

Sliding windows of every item's size over every document would be far too
many. A window that reaches the threshold must share most of its shingles
with the item, so an index of the items' shingles finds the windows that can
qualify. Of these, SimHash fingerprints and their 8-bit blocks rule out those
beyond the radius, and the exact similarity of the rest decides.

The benchmark is the small side: it is read in blocks of bounded size, each of
which is sent to the tasks that read the documents. Documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlake.llm.tables import read_table
from transitlake.llm.words import ALPHANUMERIC, Texts, chunks, find_words, windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bits in which fingerprints of a window and an item may differ. Unlike pairs differ
# in 32 +- 4 bits, pairs at a similarity of 0.8 in about 10 +- 3.
RADIUS = 24
# Characters of benchmark text sent to the tasks at a time.
BLOCK_CHARS = 50_000_000
_BLOCKS = 8


def _shingles(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and each text's range of shingles and number of words.

    A text with fewer words than ``size`` is one shingle of all its words.
    """
    words = find_words(texts, ALPHANUMERIC)
    hashes = texts.span_hash(texts.prefix_hash(), words.starts, words.ends)
    found, first = windows(hashes, words, size)
    counts = words.counts
    bounds = np.searchsorted(first, words.bounds)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = []
        for i in short:
            # The length takes part, so that a short text equals only short texts of its length.
            part = hashes[words.bounds[i]:words.bounds[i + 1]]
            whole.append(reduce(lambda a, h: (a * 0x9E3779B97F4A7C15 + int(h)) % (1 << 64), part, len(part)))
        found = np.insert(found, bounds[short], np.array(whole, np.uint64))
        added = np.zeros(len(bounds), np.int64)
        added[short + 1] = 1
        bounds = bounds + np.cumsum(added)
    return found, bounds, counts


def _simhash(bit_sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fingerprints (rows of 8 bytes) from the number of shingles that set each of 64 bits."""
    return np.packbits(2 * bit_sums > counts[:, None], axis=1)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle sequences; a shingle weighs as often as it occurs."""
    values, owner = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(owner[:len(a)], minlength=len(values))
    y = np.bincount(owner[len(a):], minlength=len(values))
    return float(np.minimum(x, y).sum() / max(1, np.maximum(x, y).sum()))


class ItemIndex:
    """Shingles and fingerprints of one block of benchmark items."""

    def __init__(self, ids: list, texts: list[str], shingle_words: int, similarity: float, radius: int):
        self.similarity, self.radius = similarity, radius
        hashes, sizes, kept = [], [], []
        for part, start in _with_start(pa.array(texts, pa.string())):
            found, bounds, _ = _shingles(part, shingle_words)
            for i in np.flatnonzero(np.diff(bounds)):
                hashes.append(found[bounds[i]:bounds[i + 1]])
                sizes.append(bounds[i + 1] - bounds[i])
                kept.append(ids[start + i])
        self.ids, self.hashes, self.sizes = kept, hashes, np.array(sizes, np.int64)
        owner = np.repeat(np.arange(len(kept)), self.sizes)
        flat = np.concatenate([np.zeros(0, np.uint64), *hashes])
        pairs = np.unique(np.stack([flat, owner.astype(np.uint64)]), axis=1) if len(flat) else np.zeros((2, 0), np.uint64)
        self.seeds, self.owners = pairs[0], pairs[1].astype(np.int64)
        # One bit per hash prefix tells most foreign shingles apart without a search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seeds >> np.uint64(44)] = True
        sums = np.array([_bits(h).sum(axis=0, dtype=np.int64) for h in hashes]).reshape(-1, 64)
        self.prints = _simhash(sums, self.sizes)
        # Within the radius, one of the 8-bit blocks differs by at most radius // 8 bits.
        values = np.arange(256, dtype=np.uint8)
        self.near_values = np.bitwise_count(values[:, None] ^ values) <= radius // _BLOCKS

    def hits(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of shingles that occur in items, one entry for each such item."""
        at = np.flatnonzero(self.maybe[shingles >> np.uint64(44)])
        low = np.searchsorted(self.seeds, shingles[at], "left")
        count = np.searchsorted(self.seeds, shingles[at], "right") - low
        offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(at, count), self.owners[np.repeat(low, count) + offset]

    def best_window(self, item: int, shingles: np.ndarray, places: np.ndarray) -> tuple[float, int] | None:
        """The most similar window of one text and its first word, if one reaches the threshold.

        ``places`` are the positions of the text's shingles that occur in the item.
        """
        size = min(int(self.sizes[item]), len(shingles))
        needed = self.similarity * self.sizes[item]
        held = np.zeros(len(shingles) + 1, np.int64)
        held[places + 1] = 1
        held = np.cumsum(held)
        starts = np.flatnonzero(held[size:] - held[:-size] >= needed)
        best = None
        for part in np.array_split(starts, max(1, len(starts) // 4096)):
            if not len(part):
                continue
            low = int(part[0])
            running = np.zeros((part[-1] + size - low + 1, 64), np.int32)
            np.cumsum(_bits(shingles[low:part[-1] + size]), axis=0, dtype=np.int32, out=running[1:])
            prints = _simhash(running[part - low + size] - running[part - low], np.full(len(part), size))
            in_block = self.near_values[prints, self.prints[item]].any(axis=1)
            distance = np.bitwise_count(prints ^ self.prints[item]).sum(axis=1)
            for start in part[in_block & (distance <= self.radius)]:
                score = weighted_similarity(shingles[start:start + size], self.hashes[item])
                if score >= self.similarity and (best is None or score > best[0]):
                    best = score, int(start)
        return best


def _with_start(column: pa.Array) -> Iterator[tuple[Texts, int]]:
    start = 0
    for part in chunks(column):
        yield part, start
        start += len(part)


def _find(index: ItemIndex, column: pa.Array, shingle_words: int) -> Iterator[tuple[int, int, int, int, float]]:
    """(row, item, first word, words, similarity) of every leak in a column of texts."""
    for part, start in _with_start(column):
        shingles, bounds, counts = _shingles(part, shingle_words)
        at, item = index.hits(shingles)
        text = np.searchsorted(bounds, at, "right") - 1
        pair = text * max(1, len(index.ids)) + item
        order = np.argsort(pair, kind="stable")
        cuts = np.flatnonzero(np.diff(pair[order], prepend=-1))
        enough = np.diff(np.append(cuts, len(order))) >= index.similarity * index.sizes[item[order[cuts]]]
        for a, b in zip(cuts[enough], np.append(cuts, len(order))[1:][enough]):
            i, k = int(text[order[a]]), int(item[order[a]])
            own = shingles[bounds[i]:bounds[i + 1]]
            if best := index.best_window(k, own, at[order[a:b]] - bounds[i]):
                words = min(int(index.sizes[k]) + shingle_words - 1, int(counts[i]))
                yield start + i, k, best[1], words, best[0]


def _sent_blocks(items: DataFrame, shingle_words: int, similarity: float, radius: int, block_chars: int) -> Iterator[Broadcast]:
    """Arguments of :class:`ItemIndex`, broadcast for one block of items after the other.

    Each block is bounded by ``block_chars``, whatever the size of the benchmark.
    """
    items = items.filter("text is not null")
    blocks = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars) or 1
    for b in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == b).collect()
        yield items.sparkSession.sparkContext.broadcast(
            ([r.item_id for r in rows], [r.text for r in rows], shingle_words, similarity, radius))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text", shingle_words: int = SHINGLE_WORDS,
               similarity: float = SIMILARITY, radius: int = RADIUS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Columns: ``doc_id``, ``item_id``, ``first_word`` (from 0) and ``n_words``
    of the most similar window, and its ``similarity``. Words are runs of
    ASCII letters and digits and all non-ASCII characters, without regard to
    A-Z case, so that punctuation and line breaks don't hide a copy. Null or
    wordless texts match nothing; an item or text under ``shingle_words``
    words is one shingle and matches only the same words as a whole text.
    Repeated rows are reported as often as they are given.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text"))
    schema = docs.select(F.col(doc_id).alias("doc_id")).schema.add(
        "item_id", items.schema["item_id"].dataType).add("first_word", "long").add("n_words", "long").add("similarity", "double")
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = []
    for sent in _sent_blocks(items, shingle_words, similarity, radius, block_chars):

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(*sent.value)
            for batch in batches:
                hits = list(_find(index, batch.column(1), shingle_words))
                row, item, first, words, score = zip(*hits) if hits else ([],) * 5
                ids = pa.array([index.ids[k] for k in item])
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), ids, pa.array(first, pa.int64()),
                                       pa.array(words, pa.int64()), pa.array(score, pa.float64())], schema.names)

        found.append(slim.mapInArrow(scan, schema))
    return reduce(DataFrame.union, found)


def _clean(sent: Broadcast, shingle_words: int) -> Callable[[Column], Column]:
    """A column function that tells whether a text is free of the items of one block."""

    @arrow_udf("boolean")
    def clean(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(*sent.value)
        for column in columns:
            free = np.ones(len(column), bool)
            free[[hit[0] for hit in _find(index, column, shingle_words)]] = False
            yield pa.array(free)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_text: str = "text",
                  shingle_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY, radius: int = RADIUS,
                  block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Rows of ``docs`` that contain no benchmark item, as :func:`find_leaks` tells, unchanged."""
    items = benchmark.select(F.lit(0).alias("item_id"), F.col(item_text).alias("text"))
    for sent in _sent_blocks(items, shingle_words, similarity, radius, block_chars):
        docs = docs.filter(_clean(sent, shingle_words)(F.col(text)))
    return docs


def leaking_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the place."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
