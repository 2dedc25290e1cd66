"""Reading the corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.session import scratch_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Folders written by ``stored`` within the innermost ``temporary_tables``.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, so a lost executor costs a re-read of the shared folder
    and not a second run of the work before. With ``keep`` the table outlives
    the :func:`temporary_tables` block in which it is written.
    """
    path = scratch_dir(df.sparkSession, name)
    if not keep and (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete what :func:`stored` writes inside the block when it ends, also after an error."""
    written: list[str] = []
    token = _written.set(written)
    try:
        yield
    finally:
        _written.reset(token)
        for name in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def id_remainder(doc_id: str, modulus: int) -> Column:
    """CRC-32 of an id's text modulo ``modulus``: a split that never changes between runs."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus
