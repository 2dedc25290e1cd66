"""Words of a whole Arrow text column as flat numpy arrays.

Word boundaries and hashes are computed over the column's byte buffer at
once, so no Python object is made per word. Separators are ASCII bytes, which
never occur inside a multi-byte UTF-8 character; every other byte belongs to a
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text worked on at once; working memory is about 60 times that.
CHUNK_BYTES = 1 << 18

_ALL = np.arange(256)
SPACE_SEPARATED = ~((_ALL == 0x20) | ((_ALL >= 0x09) & (_ALL <= 0x0D)))
ALPHANUMERIC = (
    (_ALL >= 0x80) | ((_ALL >= 0x30) & (_ALL <= 0x39)) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))
)
LETTERS = (_ALL >= 0x80) | ((_ALL >= 0x41) & (_ALL <= 0x5A)) | ((_ALL >= 0x61) & (_ALL <= 0x7A))
LOWER = np.where((_ALL >= 0x41) & (_ALL <= 0x5A), _ALL + 32, _ALL).astype(np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES[LOWER]
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls."""
    known = _powers[base]
    if len(known) < n:
        size = max(n, CHUNK_BYTES + 1)
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        known = np.multiply.accumulate(factors)
        if size <= 4 * CHUNK_BYTES:
            _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Texts:
    """Consecutive texts: ``data`` holds their UTF-8 bytes, text i is ``offsets[i]:offsets[i+1]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hash(self, lower: bool = True) -> np.ndarray:
        """Running polynomial sum over the bytes, A-Z lower-cased or as written, for :meth:`span_hash`."""
        terms = (_LOWER_VALUES if lower else _BYTE_VALUES)[self.data] * _power(_BASE, len(self.data))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def span_hash(self, running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span; equal bytes give equal hashes."""
        return mix((running[ends] - running[starts]) * _power(_BASE_INVERSE, len(self.data) + 1)[starts])


@dataclass
class Words:
    """Words of several texts: byte spans, and the index range of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about ``max_bytes``; null counts as empty."""
    column = pc.fill_null(column.cast(pa.string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, letters: np.ndarray) -> Words:
    """Maximal runs of ``letters`` bytes (a table of 256 booleans) within each text."""
    inside = letters[texts.data]
    before = np.empty_like(inside)
    if len(inside):
        before[0] = False
        before[1:] = inside[:-1]
        cuts = texts.offsets[:-1]
        before[cuts[cuts < len(inside)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    if len(inside):
        after[-1] = False
        after[:-1] = inside[1:]
        cuts = texts.offsets[1:]
        after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the index of its first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    text = words.text_index()
    whole = text[:n] == text[size - 1:]
    return mix(total[whole]), np.flatnonzero(whole)
