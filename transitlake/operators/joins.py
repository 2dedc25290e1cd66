"""Joining a small derived table onto a large one without moving the large one.

Per-file means, file headers and similar lookups have one row per file, far
fewer than the trip rows they annotate, but their size still grows with the
number of delivered files. They are materialised once (a reliable checkpoint
in the shared checkpoint folder), counted, and broadcast only when the count
is under a bound; above it the join falls back to a shuffle join, where
adaptive execution splits a hot key's partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.session import checkpoint_root

# Largest number of lookup rows that is broadcast to every executor. One row
# of a per-file lookup is a file name and a few numbers (~100 bytes), so the
# bound keeps a broadcast under ~50 MB.
BROADCAST_ROW_LIMIT = 500_000


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_lookup(big: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "left",
                row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join ``lookup`` onto ``big``, broadcasting it only when its checked size allows."""
    small = materialize(lookup)
    if small.count() <= row_limit:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
