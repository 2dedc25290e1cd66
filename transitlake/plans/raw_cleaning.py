"""Nightly cleaning straight from delivered CSV text.

Every pending file is typed by its own header, so files with other column
orders or extra columns share a run. Its trips are enriched and written to
the processed zone, its refused lines to the quarantine, and only then is the
file recorded as done. A file whose header lacks a trip column is reported
and stays pending, so that a corrected delivery is picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import enrich, files
from transitlake.operators.joins import BROADCAST_ROW_LIMIT, join_lookup, materialize
from transitlake.plans.csv_reports import replace_files
from transitlake.plans.ingest import rows_of, seed_ledger
from transitlake.plans.zone_reports import ZONES
from transitlake.schema import ENRICHED_COLUMNS, ENRICHED_SCHEMA
from transitlake.session import scratch_dir
from transitlake.sources import csv_text, trip_files
from transitlake.sources.tables import csv_lines, zone_listing

# Names lose surrounding spaces on the way into the processed zone; clocks are normalised anyway.
TRIMMED_FIELDS = ("TransportType", "Route", "DepartureStation", "ArrivalStation")


def clean_lines(spark: SparkSession, inventory: DataFrame, lines: DataFrame, zone_dir: str, ledger_path: str,
                row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Clean every pending file of ``lines`` and return its trips as read back.

    Writes below ``zone_dir``: ``processed`` (CSV per file), ``quarantine``
    (refused lines with their reason, per file) and ``unusable_headers``
    (file, missing columns, run). A file that is cleaned again replaces its
    earlier rows in the first two, also if it has none any more.
    """
    waiting = files.pending(inventory, trip_files.read_ledger(spark, ledger_path)).select("source_file")
    selected = materialize(lines.select("source_file").distinct().join(waiting, "source_file", "left_semi"))
    if selected.isEmpty():
        return spark.createDataFrame([], ENRICHED_SCHEMA)
    run_id = trip_files.new_run_id()
    chosen = rows_of(lines, selected, row_limit)
    parsed = materialize(csv_text.parse_lines(chosen, row_limit))
    unusable = materialize(csv_text.unusable_headers(chosen))

    trips = csv_text.typed_rows(parsed).withColumns({c: F.nullif(F.trim(c), F.lit("")) for c in TRIMMED_FIELDS})
    enriched = enrich.enrich_trips(trips, repair=True, peak="flag", row_limit=row_limit).select(*ENRICHED_COLUMNS)
    trip_files.write_by_file(enriched, f"{zone_dir}/processed", files=selected)
    replace_files(csv_text.refused_lines(parsed), selected, f"{zone_dir}/quarantine")
    unusable.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(f"{zone_dir}/unusable_headers")

    done = join_lookup(selected, unusable.select("source_file"), "source_file", "left_anti", row_limit)
    trip_files.append_ledger(done, ledger_path, run_id)
    return rows_of(trip_files.read_by_file(spark, f"{zone_dir}/processed"), selected, row_limit)


def clean_raw_csv(spark: SparkSession, root: str) -> DataFrame:
    """Clean the stored CSV text of every file that the stored ledger does not record."""
    work = scratch_dir(spark, "clean-raw-csv")
    seed_ledger(spark, root, f"{work}/ledger")
    inventory = files.file_inventory(zone_listing(spark, root), ZONES)
    return clean_lines(spark, inventory, csv_lines(spark, root), work, f"{work}/ledger")
