"""Packing tokenised documents into training sequences of a fixed length.

Minimum bin slack: for each sequence, subset sums over the available piece
lengths, kept as the bits of one integer, show the fullest feasible
combination that holds the longest remaining piece; it is taken out and the
search goes on. Pieces of one length are interchangeable, so the search runs
on how many pieces there are of each length, at most one number per length
whatever the size of the corpus, and a combination is repeated for as long as
its pieces last. Pieces then find their places by their rank among those of
their length, without moving any document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from transitlake.llm import tokens
from transitlake.llm.tables import read_table, stored
from transitlake.operators.joins import join_lookup

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
# Documents encoded at a time, since ids take more room than the text.
_BATCH = 200


def fullest(available: Counter, capacity: int) -> Counter:
    """Lengths of the fullest combination that holds the longest available length.

    Among equally full combinations, longer pieces are preferred, since short
    ones fill later gaps more easily.
    """
    longest = max(available)
    room = capacity - longest
    target, reached = 1 << room, 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted((x for x in available if x <= room), reverse=True):
        left = min(available[length] - (length == longest), room // length)
        group = 1
        while left > 0 and not reached & target:
            take = min(group, left)
            steps.append((length, take, reached))
            reached |= (reached << length * take) & ((target << 1) - 1)
            left, group = left - take, group * 2
        if reached & target:
            break
    total = reached.bit_length() - 1
    chosen = Counter([longest])
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


def fill(available: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Combinations of lengths that use up all pieces, and how many sequences each one fills."""
    rest = Counter({length: n for length, n in available.items() if n})
    plan = []
    while rest:
        chosen = fullest(rest, capacity)
        times = min(rest[length] // n for length, n in chosen.items())
        plan.append((chosen, times))
        for length, n in chosen.items():
            rest[length] -= n * times
            if not rest[length]:
                del rest[length]
    return plan


class Places:
    """Sequence and offset of the piece that is number ``rank`` among those of its length."""

    def __init__(self, plan: list[tuple[Counter, int]]):
        rows, used, sequence = [], Counter(), 0
        for chosen, times in plan:
            offset = 0
            for length, n in sorted(chosen.items(), reverse=True):
                rows.append((length, used[length], n, sequence, offset))
                used[length] += n * times
                offset += length * n
            sequence += times
        self.sequences = sequence
        self.rows = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.keys = (self.rows[:, 0] << 48) + self.rows[:, 1]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(length):
            return length, rank
        _, first, per_sequence, sequence, offset = self.rows[np.searchsorted(self.keys, (length << 48) + rank, "right") - 1].T
        nth, slot = np.divmod(rank - first, per_sequence)
        return sequence + nth, offset + slot * length


def token_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_TOKENS, doc_id: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Token ids of every document, followed by the end-of-text id, cut to at most ``capacity``.

    Columns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit). Of a
    longer document all pieces but the first are full. A null text counts as
    empty and gives the end-of-text id alone.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = slim.select("doc_id").schema.add("piece", "integer").add("start", "long").add("length", "long").add("ids", "binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(sent.value).ids
        for whole in batches:
            for at in range(0, whole.num_rows, _BATCH):
                batch = whole.slice(at, _BATCH)
                row, piece, start, length, ids = [], [], [], [], []
                for i, value in enumerate(batch.column(1)):
                    own = np.append(encode(value.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                    cuts = [0, *range((len(own) - 1) % capacity + 1, len(own) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row.append(i), piece.append(k), start.append(a), length.append(b - a), ids.append(own[a:b].tobytes())
                yield pa.record_batch([batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                                      schema.names)

    return slim.mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece a ``sequence_id`` and the ``offset`` at which it starts there.

    ``pieces`` needs a ``length`` of 1 to ``capacity``; its other columns are
    kept, but for any of the two new names. Pieces of a sequence follow each
    other from 0 without gaps. Repeated rows are separate pieces.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(list(pieces.schema)).add("_part", "integer").add("_nth", "long")
    width, at = len(pieces.columns), pieces.columns.index("length")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column(at).to_numpy().astype(np.int64)
            order = np.argsort(length, kind="stable")
            run = length[order]
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(run)) - np.searchsorted(run, run, "left") + seen[run]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.record_batch([*batch.columns[:width], pa.array(np.full(len(length), part, np.int32)), pa.array(nth)], schema.names)

    # Written once: from here on each piece keeps the number that its task gave it.
    numbered = stored(pieces.mapInArrow(number, schema), "pieces")
    counts = stored(numbered.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn("_first", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per length: at most ``capacity`` of them for any corpus.
    available = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = pieces.sparkSession.sparkContext.broadcast(Places(fill(available, capacity)))

    @arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy().astype(np.int64), rank.to_numpy())
        return pa.StructArray.from_arrays([pa.array(f) for f in found], ["sequence_id", "offset"])

    placed = join_lookup(numbered, ranks, ["_part", "length"]).withColumn("_place", place("length", F.col("_nth") + F.col("_first")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's pieces in training sequences, with a checksum of each piece's ids."""
    definition = tokens.read_definition(tokenizer or tokens.tokenizer_path())
    pieces = token_pieces(read_table(spark, root, "documents"), definition)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
