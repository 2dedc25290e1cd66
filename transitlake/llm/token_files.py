"""Token ids of a corpus in Arrow files of equal-length sequences.

The documents' ids stand one after the other, in the order of their document
ids, cut into sequences of a fixed length. A file is in Arrow's IPC file
format; its record batches hold fixed-size lists ``ids`` and ``mask`` (false
where the last sequence of a file is padded), so any sequence is found by its
number and used where it lies, without copying or decoding. Beside each such
file, a second one says where each document's ids begin.

Every task writes files of its own with names that no other attempt uses, and
lists them when they are complete. A repeated task therefore never damages a
file that is listed.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlake.llm import tokens
from transitlake.llm.tables import read_table, stored
from transitlake.session import scratch_dir
from transitlake.sources.archive import local_path

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 2048
# Sequences in a record batch; all batches of a file but the last are full.
BATCH_SEQUENCES = 256
# A file is closed after the document that reaches this size.
FILE_TOKENS = 1 << 25
# Ids handed back to Spark at a time when documents are read.
_READ_TOKENS = 1 << 21

FILES_SCHEMA = "part int, nth int, sequences string, documents string, n_documents long, n_tokens long"


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    local = local_path(uri)
    return (fs.LocalFileSystem(), local) if local is not None else fs.FileSystem.from_uri(uri)


def id_type(vocabulary: int) -> pa.DataType:
    """The narrowest unsigned type that holds every id."""
    return pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()


class SequenceWriter:
    """Writes one file of sequences and the file that locates its documents."""

    def __init__(self, base: str, doc_type: pa.DataType, ids: pa.DataType, length: int):
        self.names = f"{base}.sequences.arrow", f"{base}.documents.arrow"
        self._length, self._numpy = length, ids.to_pandas_dtype()
        self._schema = pa.schema([("ids", pa.list_(ids, length)), ("mask", pa.list_(pa.bool_(), length))])
        self._index = pa.schema([("doc_id", doc_type), ("start", pa.int64()), ("n_tokens", pa.int64())])
        self._sinks, self._writers = [], []
        for name, schema in zip(self.names, (self._schema, self._index)):
            storage, path = _storage(name)
            storage.create_dir(path.rsplit("/", 1)[0], recursive=True)
            self._sinks.append(storage.open_output_stream(path))
            self._writers.append(pa.ipc.new_file(self._sinks[-1], schema))
        self._waiting: list[np.ndarray] = []
        self._n_waiting = self.n_tokens = self.n_documents = 0

    def _write(self, ids: np.ndarray, used: int) -> None:
        mask = pa.array(np.arange(len(ids)) < used)
        lists = [pa.FixedSizeListArray.from_arrays(values, self._length) for values in (pa.array(ids), mask)]
        self._writers[0].write_batch(pa.record_batch(lists, schema=self._schema))

    def add(self, doc_ids: pa.Array, encoded: list[np.ndarray]) -> None:
        """Append documents with the ids of each."""
        sizes = np.array([len(e) for e in encoded], np.int64)
        starts = self.n_tokens + np.cumsum(sizes) - sizes
        self._writers[1].write_batch(pa.record_batch([doc_ids, pa.array(starts), pa.array(sizes)], schema=self._index))
        self._waiting += [e.astype(self._numpy) for e in encoded]
        self._n_waiting += int(sizes.sum())
        self.n_tokens += int(sizes.sum())
        self.n_documents += len(encoded)
        size = BATCH_SEQUENCES * self._length
        if self._n_waiting >= size:
            ids = np.concatenate(self._waiting)
            full = len(ids) - len(ids) % size
            for at in range(0, full, size):
                self._write(ids[at:at + size], size)
            self._waiting, self._n_waiting = [ids[full:].copy()], len(ids) - full

    def close(self) -> None:
        if self._n_waiting:
            ids = np.concatenate(self._waiting)
            self._write(np.pad(ids, (0, -len(ids) % self._length)), len(ids))
        for writer, sink in zip(self._writers, self._sinks):
            writer.close()
            sink.close()


class SequenceFile:
    """Random access to the sequences of one file. On a local disk nothing is read before it is used."""

    def __init__(self, uri: str):
        storage, path = _storage(uri)
        source = pa.memory_map(path) if isinstance(storage, fs.LocalFileSystem) else storage.open_input_file(path)
        self._file = pa.ipc.open_file(source)
        self.length = self._file.schema.field("ids").type.list_size
        self._at, self._batch = -1, None

    def _load(self, number: int) -> pa.RecordBatch:
        if number != self._at:
            self._at, self._batch = number, self._file.get_batch(number)
        return self._batch

    def __len__(self) -> int:
        n = self._file.num_record_batches
        return (n - 1) * BATCH_SEQUENCES + self._load(n - 1).num_rows if n else 0

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Ids of sequence ``i`` as a view of the file, and its mask."""
        number, row = divmod(i, BATCH_SEQUENCES)
        batch = self._load(number)
        values = [column.flatten().slice(row * self.length, self.length) for column in batch.columns]
        return values[0].to_numpy(zero_copy_only=True), values[1]

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file's documents taken together."""
        size, parts = BATCH_SEQUENCES * self.length, []
        while start < stop:
            number, at = divmod(start, size)
            end = min(size, at + stop - start)
            parts.append(self._load(number).column(0).flatten().to_numpy(zero_copy_only=True)[at:end])
            start += end - at
        return parts[0] if len(parts) == 1 else np.concatenate(parts or [np.zeros(0, np.uint32)])


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_OF_DOCUMENT,
                      length: int = SEQUENCE_TOKENS, file_tokens: int = FILE_TOKENS, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Encode all documents into files below ``path``; returns the list of files in the order of their ids.

    Documents stand in ascending order of ``doc_id``, null first; those that
    share an id follow each other in any order. A null text counts as empty
    and leaves ``end_id`` alone. No documents give no files.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)
    # Rows that share an id, or have none, may be many: further keys let them be spread over several tasks.
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("_content"),
                        F.monotonically_increasing_id().alias("_row"))
    keys = ["doc_id", "_content", "_row"]
    ordered = keyed.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, part, writer, nth = tokens.encoder(sent.value), TaskContext.get().partitionId(), None, 0
        end, attempt = np.array([end_id], "<u4"), uuid.uuid4().hex[:12]

        def finish() -> pa.RecordBatch:
            writer.close()
            row = [part, nth, *writer.names, writer.n_documents, writer.n_tokens]
            types = [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            names = [field.split()[0] for field in FILES_SCHEMA.split(", ")]
            return pa.record_batch([pa.array([v], t) for v, t in zip(row, types)], names)

        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                batch = whole.slice(at, 100)
                if writer is None:
                    writer = SequenceWriter(f"{path}/{part:06d}-{nth:04d}-{attempt}", batch.column(0).type,
                                            id_type(encoder.size), length)
                writer.add(batch.column(0), [np.append(encoder.ids(t.as_py() or ""), end) for t in batch.column(1)])
                if writer.n_tokens >= file_tokens:
                    yield finish()
                    writer, nth = None, nth + 1
        if writer is not None:
            yield finish()

    return stored(ordered.mapInArrow(write, FILES_SCHEMA), "token-file-list")


def read_documents(files: DataFrame, doc_type: str = "bigint") -> DataFrame:
    """Every document's ids from the listed files: ``doc_id``, ``start``, ``n_tokens``, ``ids``.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit numbers.
    """
    # One row per file, so this order is small whatever the size of the corpus.
    before = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("sequences", "documents", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    tasks = max(files.count(), 1)
    names = ["doc_id", "start", "n_tokens", "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            sequences = SequenceFile(file["sequences"])
            storage, path = _storage(file["documents"])
            with storage.open_input_file(path) as source:
                index = pa.ipc.open_file(source)
                for number in range(index.num_record_batches):
                    batch = index.get_batch(number)
                    starts, sizes = (batch.column(c).to_numpy() for c in (1, 2))
                    first = 0
                    while first < len(sizes):
                        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _READ_TOKENS)))
                        ids = [sequences.tokens(a, a + n).astype("<u4").tobytes() for a, n in zip(starts[first:last], sizes[first:last])]
                        yield pa.record_batch([batch.column(0)[first:last], pa.array(starts[first:last] + file["first"]),
                                               batch.column(2)[first:last], pa.array(ids, pa.binary())], names)
                        first = last

    return placed.repartition(tasks).mapInArrow(read, f"doc_id {doc_type}, start long, n_tokens long, ids binary")


def document_token_files(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all documents to sequence files and report each document as read back from them."""
    definition = tokens.read_definition(tokenizer or tokens.tokenizer_path())
    docs = read_table(spark, root, "documents")
    files = write_token_files(docs, scratch_dir(spark, "token-files"), definition)
    read = read_documents(files, docs.schema["doc_id"].dataType.simpleString())
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
