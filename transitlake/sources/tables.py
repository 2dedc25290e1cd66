"""Stored tables of the transit zone, one Parquet dataset per table.

``trip_log`` holds typed trip rows per delivered file, ``csv_lines`` the raw
text of further deliveries, ``zone_listing`` a storage listing of the raw,
processed and archive zones, and ``ingest_ledger`` the files recorded as
done by the nightly ingest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("trip_log", "csv_lines", "zone_listing", "ingest_ledger")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def trip_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trip_log")


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines")


def zone_listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "zone_listing")


def ingest_ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ingest_ledger")
