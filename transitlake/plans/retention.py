"""Retention: list raw files, age them, select by age, copy them to the archive.

Ages are whole elapsed 24-hour periods at a given moment, so a file modified
one hour before the moment is 0 days old and one modified after it is -1.
The default keeps files younger than 31 days out of the archive; the range
0 to 0 selects same-day files instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators import files
from transitlake.operators.files import Zones
from transitlake.sources.archive import archive


def select_for_archive(listing: DataFrame, zones: Zones, as_of: dt.datetime, min_days: int | None = 31,
                       max_days: int | None = None) -> DataFrame:
    """Raw files whose age lies in the inclusive range, with their archive destination."""
    aged = files.with_age(files.file_inventory(listing, zones), as_of)
    chosen = files.select_by_age(aged, min_days, max_days)
    return chosen.select(
        "path", "source_file", "modified_at", "age_days",
        F.concat(F.lit(zones.archive_prefix), F.col("source_file")).alias("archive_path"),
    )


def run_retention(listing: DataFrame, zones: Zones, as_of: dt.datetime, min_days: int | None = 31,
                  max_days: int | None = None, storage_root: str = "") -> DataFrame:
    """Select files by age and copy them unchanged to the archive; returns the selection.

    Copies run on the executors; a rerun finds identical copies and leaves
    them as they are, so each file has one archive copy.
    """
    selected = select_for_archive(listing, zones, as_of, min_days, max_days)
    copies = archive(selected.select("path", "archive_path"), storage_root)
    return selected.join(copies.select("path"), "path", "left_semi")
