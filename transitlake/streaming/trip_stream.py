"""Structured Streaming versions of the ingest and the running reports.

Sources are file streams over a landing folder in which each delivered file
arrives whole. Progress and aggregation state live in the query's checkpoint
folder, so a stopped query resumes where it stopped: no file is read twice
and no row is counted twice.

* Running reports (route report, null profile, delay categories) are
  streaming aggregations whose state has one row per group (routes,
  categories, or a single profile row). Each micro-batch publishes the full
  current result by overwriting a result table, so a replayed batch is
  harmless. Readers can find the table gone while it is being replaced.
* The ingest stream cleans each micro-batch with the batch job's operators.
  A file never spans micro-batches, so each file's mean load is complete in
  its batch; outputs are written per file with dynamic partition overwrite,
  which makes a replayed batch idempotent.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from transitlake.functions.labels import delay_category
from transitlake.operators import quality, reports
from transitlake.plans.csv_reports import write_lines
from transitlake.plans.ingest import write_clean
from transitlake.schema import TRIP_COLUMNS, TRIP_FILE_SCHEMA
from transitlake.session import list_folders_together
from transitlake.sources import trip_files

# Files older than the newest seen are still read (the default skips files
# more than a week older than the newest one).
MAX_FILE_AGE = "36500d"
# Stored bytes of new files that one micro-batch takes; a larger file is a batch of its own.
MAX_BATCH_BYTES = 256 * 1024 * 1024


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options: str) -> DataFrame:
    """A stream of rows from files landing in ``path`` (each file read whole, once).

    Micro-batches are cut by volume unless a number of files is given: each
    one has its own cost, which many small files would otherwise multiply.
    """
    list_folders_together(spark)
    reader = spark.readStream.format(fmt).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return reader.options(**options).load(path)


def delivered_csv_stream(spark: SparkSession, raw_dir: str, sep: str = ",",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed trips from delivered CSV files landing in ``raw_dir``, named by their file.

    All files must have the standard order of columns; :func:`ingest_delivered_files` takes any.
    """
    df = file_stream(
        spark, raw_dir, TRIP_FILE_SCHEMA, "csv", max_files_per_trigger,
        header="true", sep=sep, enforceSchema="false",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false",
    )
    return df.select(
        trip_files.delivered_file_name(F.col("_metadata.file_name")).alias("source_file"),
        *TRIP_FILE_SCHEMA.fieldNames(),
    )


def _publish(result_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)
    return write


def _run(agg: DataFrame, result_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(
        _publish(result_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def route_stats_stream(trips: DataFrame, result_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the route report current in ``result_path``."""
    return _run(reports.route_stats(trips), result_path, checkpoint, available_now)


def null_profile_stream(trips: DataFrame, result_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep running null counts of every trip column in ``result_path``."""
    agg = trips.select(*TRIP_COLUMNS).agg(*quality.null_counts(TRIP_COLUMNS))
    return _run(agg, result_path, checkpoint, available_now)


def delay_category_stream(trips: DataFrame, result_path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep running trip counts per route and delay category in ``result_path``."""
    agg = (
        trips.withColumn("DelayCategory", delay_category("Delay"))
        .groupBy("Route", "DelayCategory")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    return _run(agg, result_path, checkpoint, available_now)


def ingest_stream(trips: DataFrame, processed_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Clean every arriving file once and write it under ``processed_dir/source_file=<name>/``."""
    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        write_clean(batch, processed_dir)

    writer = trips.writeStream.option("checkpointLocation", checkpoint).foreachBatch(clean_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _literal_path(path: str) -> str:
    """A path in which characters with a meaning in path patterns stand for themselves."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def ingest_delivered_files(spark: SparkSession, raw_dir: str, processed_dir: str, checkpoint: str, max_files_per_trigger: int = 1000,
                           available_now: bool = True) -> StreamingQuery:
    """Clean every CSV file that lands in ``raw_dir`` once, its columns bound by its own header.

    The stream only carries the names of new files; each batch of files is
    then read like any other delivery, so columns may stand in any order,
    quoted fields may hold line breaks and large files are read by many tasks.
    """
    schema = T.StructType.fromDDL("path string, modificationTime timestamp, length long, content binary")
    arriving = file_stream(spark, raw_dir, schema, "binaryFile", max_files_per_trigger).select("path")

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [_literal_path(r.path) for r in batch.collect()]
        if paths:
            write_clean(trip_files.read_trip_files(batch.sparkSession, paths), processed_dir)

    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(clean_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def csv_ingest_stream(lines: DataFrame, typed_dir: str, quarantine_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Type arriving delivered CSV text; refused lines go to the quarantine with a reason.

    Both outputs are partitioned by file and overwritten per file, so a
    replayed micro-batch rewrites the same rows instead of adding copies.
    """
    def type_batch(batch: DataFrame, batch_id: int) -> None:
        write_lines(batch, typed_dir, quarantine_dir)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(type_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
