"""Groups of near-duplicate documents by SimHash fingerprints.

Two fingerprints of 64 bits that differ in at most 4 bits, cut into 3
segments, differ by at most one bit in one of them. So every fingerprint is
indexed under each segment with one bit left out (64 variants in all), equal
variants meet through one shuffle, and the whole fingerprints are then
compared. Links become groups by distributed connected components.

Copies share a fingerprint and are represented by one row before any search.
Fingerprints that meet under a variant never leave as all pairs: each one is
linked to the first fingerprint of its linked set only, which keeps every
group whole. A variant shared by very many fingerprints is dealt out as pairs
of bounded blocks, so that no task holds more than two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlake.llm.components import connected_components
from transitlake.llm.tables import read_table, stored
from transitlake.operators.joins import join_lookup

SHINGLE_WORDS = 4
MAX_BITS = 4
# Fingerprints of one variant that a task compares with each other in one block.
BLOCK = 1024
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it set.
    A text with fewer words than a shingle is one shingle; no words give 0.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[a:b], 42) for a, b in zip(starts.tolist(), ends[last:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
    # Sums of at most 255 rows fit a byte, which numpy adds fastest.
    parts = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8)
    ones = parts.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (bigint) of every row; a null text counts as empty."""

    @arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())

    return docs.select(F.col(doc_id).alias("doc_id"), of_texts(F.col(text)).alias("fingerprint"))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of the segments: so few that one must differ by at most one bit."""
    n = max_bits // 2 + 1
    edges = [round(i * 64 / n) for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def variants(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every fingerprint under each of its one-wildcard segments: ``slot``, ``rest``, ``fingerprint``.

    ``slot`` numbers the bit left out, ``rest`` holds the segment's other bits in place.
    """
    masks = [_signed((((1 << width) - 1) << first) ^ (1 << bit))
             for first, width in segments(max_bits) for bit in range(first, first + width)]
    rests = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])
    return prints.select(F.posexplode(rests).alias("slot", "rest"), "fingerprint")


def _crowded(prints: DataFrame, max_bits: int, block: int) -> DataFrame:
    """Variants that more than ``block`` fingerprints may share, with an upper bound of that number.

    A variant joins the two values of its segment that differ in the bit left
    out, so only a value held by over half a block can make it crowded. That
    takes 3 counted rows per fingerprint instead of 64.
    """
    parts = segments(max_bits)
    held = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(_signed(((1 << w) - 1) << a)).cast("long")) for a, w in parts])
    common = (prints.select(F.posexplode(held).alias("part", "value"))
              .groupBy("part", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > block // 2))
    bits = F.array(*[F.sequence(F.lit(a), F.lit(a + w - 1)) for a, w in parts])
    wild = common.select("n", "value", F.explode(F.element_at(bits, F.col("part") + 1)).alias("slot"))
    rest = F.col("value").bitwiseAND(F.expr("~shiftleft(1L, slot)"))
    return (wild.select("slot", rest.alias("rest"), "n").groupBy("slot", "rest")
            .agg((F.sum("n") + block // 2).alias("n")).filter(F.col("n") > block)
            .select("slot", "rest", F.ceil(F.col("n") / block).cast("int").alias("blocks")))


def _linked(slots: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within runs of equal ``slots``, as pairs of a fingerprint and the first of its linked set."""
    found, active, step = [], np.arange(len(slots)), 1
    bits = prints.view(np.uint64)
    while len(active):
        active = active[active + step < len(slots)]
        active = active[slots[active] == slots[active + step]]
        near = active[np.bitwise_count(bits[active] ^ bits[active + step]) <= max_bits]
        found.append((near, near + step))
        step += 1
    a, b = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
    first = np.arange(len(slots))
    while True:
        least = np.minimum(first[a], first[b])
        before = first.copy()
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
        if np.array_equal(first, before):
            break
    moved = np.flatnonzero(first != np.arange(len(slots)))
    return prints[moved], prints[first[moved]]


def links(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every such pair is a row, but both ends of each are connected by rows.
    """
    keyed = variants(prints, max_bits)
    crowded = stored(_crowded(prints, max_bits, block), "crowded-variants")
    if crowded.isEmpty():
        keyed = keyed.withColumn("pair", F.lit(0))
    else:
        # Blocks i and j of a crowded variant meet in the run named by both.
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        keyed = (join_lookup(keyed, crowded, ["slot", "rest"]).fillna(1, ["blocks"])
                 .select("slot", "rest", "fingerprint", "blocks", own.alias("own"), other.alias("other"))
                 .withColumn("pair", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).cast("int")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = (np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            if not batch.num_rows:
                continue
            runs, prints_ = (np.concatenate([kept[k], batch.column(k).to_numpy()]) for k in (0, 1))
            # The last run may go on in the next batch.
            cut = len(runs) - int(np.argmax(runs[::-1] != runs[-1])) if runs[0] != runs[-1] else 0
            kept = (runs[cut:], prints_[cut:])
            yield pa.record_batch(list(map(pa.array, _linked(runs[:cut], prints_[:cut], max_bits))), ["a", "b"])
        yield pa.record_batch(list(map(pa.array, _linked(*kept, max_bits))), ["a", "b"])

    # Runs are told apart by a hash; two that fall together only cost a few more comparisons.
    runs = keyed.select(F.xxhash64("slot", "rest", "pair").alias("run"), "fingerprint")
    return runs.repartition("run").sortWithinPartitions("run").mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id`` of every row.

    ``component_id`` is the smallest id reachable through links between
    fingerprints that differ in at most ``max_bits`` bits, the row's own
    included. Rows with null or empty text share fingerprint 0 and are linked
    like any others. A repeated row comes back as often as it is given. A null
    id stays null and never names a group.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(distinct.select("fingerprint"), max_bits, block), "a", "b")
    named = distinct.join(groups, distinct.fingerprint == groups.node, "left")
    # Only fingerprints with a link take part in the second grouping.
    grouped = named.filter("component is not null").groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = named.join(grouped, "component", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return join_lookup(prints, named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
