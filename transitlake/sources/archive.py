"""Byte-for-byte copies of raw files into the archive zone, done by the executors.

Spark has no file-copy sink, so a manifest of (source, destination) pairs is
spread over tasks and each task copies its files with ``pyarrow.fs``. A copy
is first written under a temporary name beside the destination and then
renamed, so a retried or killed task never leaves a partial file under the
final name. A destination that already holds identical bytes is reported,
not copied again. Sources are only read, never moved or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COPY_SCHEMA = "path string, archive_path string, bytes long, status string"

_CHUNK = 8 * 1024 * 1024


def local_path(uri: str) -> str | None:
    """The local path of a ``file:`` URI or a plain path; None for other schemes."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return uri
    return None


def split_uri(uri: str) -> tuple[str, str]:
    """The storage (``scheme://authority/``) and the plain path in it; only the storage is a URI.

    File names are taken as they are: spaces, accents, ``+``, ``%``, ``?`` and ``#`` have no other meaning.
    """
    scheme, rest = uri.split("://", 1)
    authority, _, path = rest.partition("/")
    return f"{scheme}://{authority}/", path


def _filesystem(uri: str):
    from pyarrow import fs

    local = local_path(uri)
    if local is not None:
        return fs.LocalFileSystem(), local
    storage, path = split_uri(uri)
    filesystem, base = fs.FileSystem.from_uri(storage)
    return filesystem, f"{base.rstrip('/')}/{path}" if base else path


def _same_bytes(source_fs, a: str, target_fs, b: str) -> bool:
    with source_fs.open_input_stream(a) as fa, target_fs.open_input_stream(b) as fb:
        while True:
            ca, cb = fa.read(_CHUNK), fb.read(_CHUNK)
            if ca != cb:
                return False
            if not ca:
                return True


def copy_one(source: str, destination: str) -> tuple[int, str]:
    """Copy one file; returns (bytes at the destination, 'copied' or 'already_archived').

    Source and destination may be on different filesystems.
    """
    from pyarrow import fs

    source_fs, src = _filesystem(source)
    filesystem, dst = _filesystem(destination)
    info = source_fs.get_file_info(src)
    if info.type != fs.FileType.File:
        raise FileNotFoundError(source)
    existing = filesystem.get_file_info(dst)
    if existing.type == fs.FileType.File and existing.size == info.size and _same_bytes(source_fs, src, filesystem, dst):
        return int(existing.size), "already_archived"
    parent = dst.rsplit("/", 1)[0]
    filesystem.create_dir(parent, recursive=True)
    temp = f"{parent}/._copying-{uuid.uuid4().hex}"
    with source_fs.open_input_stream(src) as fin, filesystem.open_output_stream(temp) as fout:
        while True:
            chunk = fin.read(_CHUNK)
            if not chunk:
                break
            fout.write(chunk)
    filesystem.move(temp, dst)
    return int(filesystem.get_file_info(dst).size), "copied"


def _copy_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sizes, statuses = [], []
        for src, dst in zip(batch["_src"], batch["_dst"]):
            size, status = copy_one(src, dst)
            sizes.append(size)
            statuses.append(status)
        yield pd.DataFrame({
            "path": batch["path"], "archive_path": batch["archive_path"], "bytes": sizes, "status": statuses,
        })


def archive(manifest: DataFrame, storage_root: str = "", tasks: int | None = None) -> DataFrame:
    """Copy each ``path`` to ``archive_path`` on the executors; one status row per file.

    ``storage_root`` is prefixed to both paths to reach the actual storage
    (empty when the paths are already full URIs). The result is materialised
    to a checkpoint, so the copies run exactly once per call however often
    the returned DataFrame is used.
    """
    from transitlake.operators.joins import materialize

    n = tasks or int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    root = storage_root.rstrip("/")
    planned = manifest.select(
        "path", "archive_path",
        F.concat(F.lit(root), F.col("path")).alias("_src"),
        F.concat(F.lit(root), F.col("archive_path")).alias("_dst"),
    ).repartition(n, "path")
    return materialize(planned.mapInPandas(_copy_batches, COPY_SCHEMA))
