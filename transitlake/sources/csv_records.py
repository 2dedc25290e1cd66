"""Records of delivered CSV files whose quoted fields may hold line breaks.

Whether a line break ends a record depends on all quotes before it in its
file. Large files are still read block by block: a first pass finds, for each
block, how it would end if it began inside or outside of a quoted field. Chained
over a file's blocks, this tells how each one really begins, and a second pass
cuts every block into records by itself. Only the parts of records that lie
across blocks are put together afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


# A field: quoted (with "" for a quote, and perhaps more text behind it), or text that begins otherwise.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_OPEN_AT_END = re.compile(rf'(?:(?:"{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED_TEXT}')


def ends_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open at the end of a line that begins inside or outside of one."""
    return _OPEN_AT_END.fullmatch('"' + line if inside else line) is not None


@dataclass
class _Block:
    """Where a block begins: lines of its file before it, and the line where the record open at its start began."""

    lines_before: int = 0
    open_since: int | None = None
    last: bool = True


@dataclass
class _Ending:
    """How a block ends, for a start outside (0) and inside (1) of a quoted field."""

    lines: int = 0
    open: list[bool] = field(default_factory=lambda: [False, True])
    # Line of the block in which the open record began; 0 is before the block.
    since: list[int] = field(default_factory=lambda: [0, 0])

    def add(self, at: int, line: str) -> None:
        for start in (0, 1):
            now = ends_open(line, self.open[start])
            if now and not self.open[start]:
                self.since[start] = at
            self.open[start] = now


def _segments(file: np.ndarray, block: np.ndarray) -> list[tuple[int, int]]:
    cuts = np.flatnonzero((file[1:] != file[:-1]) | (block[1:] != block[:-1])) + 1
    return list(zip([0, *cuts.tolist()], [*cuts.tolist(), len(file)])) if len(file) else []


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines in, one row per block out. Lines without a quote come as null."""
    key, ending = None, _Ending()
    names = ["file", "block", "lines", "open0", "open1", "since0", "since1"]

    def row() -> pa.RecordBatch:
        return pa.record_batch([pa.array([v]) for v in (*key, ending.lines, *ending.open, *ending.since)], names)

    for batch in batches:
        file, block = (batch.column(i).to_numpy() for i in (0, 1))
        for a, b in _segments(file, block):
            if (file[a], block[a]) != key:
                if key is not None:
                    yield row()
                key, ending = (file[a], block[a]), _Ending()
            lines = batch.column(2).slice(a, b - a)
            for i in np.flatnonzero(lines.is_valid().to_numpy(zero_copy_only=False)).tolist():
                ending.add(ending.lines + i + 1, lines[i].as_py())
            ending.lines += b - a
    if key is not None:
        yield row()


def _starts(endings: DataFrame) -> dict[tuple[int, int], _Block]:
    """How each block of the files with several blocks begins. One small row per block reaches the driver."""
    blocks = F.array_sort(F.collect_list(F.struct("block", "lines", "open0", "open1", "since0", "since1")))
    starts = {}
    for file, chain in endings.groupBy("file").agg(blocks.alias("b")).where(F.size("b") > 1).toLocalIterator():
        before, since = 0, None
        for b in chain:
            starts[file, b.block] = _Block(before, since, b is chain[-1])
            is_open, began = (b.open0, b.since0) if since is None else (b.open1, b.since1)
            since = (before + began if began else since) if is_open else None
            before += b.lines
    return starts


def _cut(batches: Iterator[pa.RecordBatch], starts: dict, parts: bool) -> Iterator[pa.RecordBatch]:
    """Records that lie within a block or, with ``parts``, the parts of all others."""
    names = ["source_file", "file", "line_no", "block", "line"]
    key, name, begin, number, since, text, inherited = None, None, _Block(), 0, None, [], False
    joined: list[tuple] = []

    def close(complete: bool) -> None:
        if parts == (inherited or not complete):
            joined.append((name, int(key[0]), since, int(key[1]), "\n".join(text)))

    for batch in batches:
        files, file, block, lines = batch.column(0), batch.column(1).to_numpy(), batch.column(2).to_numpy(), batch.column(3)
        texts = lines.to_pylist()
        quoted = pc.match_substring(lines, '"').to_numpy(zero_copy_only=False)
        single, line_no = np.zeros(len(lines), bool), np.zeros(len(lines), np.int64)
        for a, b in _segments(file, block):
            if (file[a], block[a]) != key:
                if since is not None:
                    close(begin.last)
                key, name = (file[a], block[a]), files[a].as_py()
                begin = starts.get((int(file[a]), int(block[a])), _Block())
                number, since, text, inherited = begin.lines_before, begin.open_since, [], begin.open_since is not None
            line_no[a:b] = np.arange(number + 1, number + 1 + b - a)
            at = a
            for i in [*(a + np.flatnonzero(quoted[a:b])).tolist(), b]:
                if since is None:
                    single[at:i] = True
                else:
                    text += texts[at:i]
                if i < b:
                    line = texts[i]
                    still_open = ends_open(line, since is not None)
                    if since is None and not still_open:
                        single[i] = True
                    else:
                        since = int(line_no[i]) if since is None else since
                        text.append(line)
                        if not still_open:
                            close(True)
                            since, text, inherited = None, [], False
                at = i + 1
            number += b - a
        if not parts and single.any():
            keep = pa.array(single)
            yield pa.record_batch([c.filter(keep) for c in (files, batch.column(1), pa.array(line_no), batch.column(2), lines)], names)
        if joined:
            yield pa.record_batch([pa.array(c) for c in zip(*joined)], names)
            joined.clear()
    if since is not None:
        close(begin.last)
    if joined:
        yield pa.record_batch([pa.array(c) for c in zip(*joined)], names)


def delivered_file_name(file_name: Column) -> Column:
    """The delivered file's own name from ``_metadata.file_name``, which is URL-encoded
    except for ``+``."""
    return F.url_decode(F.replace(file_name, F.lit("+"), F.lit("%2B")))


def delivered_records(spark: SparkSession, paths: str | Sequence[str], name: Column | None = None) -> DataFrame:
    """Records of delivered files: ``source_file``, ``line_no`` of the first line, and ``line``, its text with all line breaks.

    The result has the form that the typing of CSV text takes. ``name`` gives
    a delivery's name if it isn't that of its file. A quoted field that is
    never closed reaches to the end of its file.
    """
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    placed = lines.select(
        (delivered_file_name(F.col("_metadata.file_name")) if name is None else name).alias("source_file"),
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))
    # A file that is read as one block begins outside of a quoted field; the first pass leaves it out.
    quoted = placed.where(F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).select(
        "file", "block", F.when(F.contains("line", F.lit('"')), F.col("line")).alias("line"))
    starts = _starts(quoted.mapInArrow(_endings, "file long, block long, lines long, open0 boolean, open1 boolean, since0 long, since1 long"))
    sent = spark.sparkContext.broadcast(starts)
    schema = "source_file string, file long, line_no long, block long, line string"
    whole = placed.mapInArrow(lambda batches: _cut(batches, sent.value, False), schema).select("source_file", "line_no", "line")
    if all(s.open_since is None for s in starts.values()):
        return whole
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("block", "line"))), lambda part: part["line"]), "\n")
    across = placed.mapInArrow(lambda batches: _cut(batches, sent.value, True), schema)
    return whole.union(across.groupBy("source_file", "file", "line_no").agg(text.alias("line")).select("source_file", "line_no", "line"))
