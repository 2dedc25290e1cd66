"""File zones, ages, retention selection and the ingest ledger.

A storage listing (``path``, ``name``, ``size``, ``modification_time`` in
epoch milliseconds) of the raw, processed and archive zones is an ordinary
table here, so choosing files to ingest or archive is a filter or an
anti-join planned by Catalyst, not a driver loop. Names are compared
exactly: case, spaces, accents, ``+`` and ``%`` all matter.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.ordering import with_position

MS_PER_DAY = 86_400_000


@dataclass(frozen=True)
class Zones:
    """Locations of the three zones below one storage root."""

    root: str
    raw: str = "raw"
    processed: str = "processed"
    archive: str = "Archive"

    def prefix(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{zone}/"

    @property
    def raw_prefix(self) -> str:
        return self.prefix(self.raw)

    @property
    def processed_prefix(self) -> str:
        return self.prefix(self.processed)

    @property
    def archive_prefix(self) -> str:
        return self.prefix(self.archive)


def as_of_millis(as_of: dt.datetime) -> int:
    """Epoch milliseconds of a moment; a naive moment is taken as UTC."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return int(as_of.timestamp() * 1000)


def under(prefix: str) -> Column:
    return F.col("path").startswith(prefix)


def is_directory() -> Column:
    return F.col("name").endswith("/")


def file_inventory(listing: DataFrame, zones: Zones) -> DataFrame:
    """Ingestible raw files: no directories, no empty, ``_``- or ``.``-prefixed entries."""
    keep = (
        under(zones.raw_prefix)
        & ~is_directory()
        & ~F.col("name").startswith("_")
        & ~F.col("name").startswith(".")
        & (F.col("size") > 0)
    )
    return listing.where(keep).select(
        "path",
        F.col("name").alias("source_file"),
        "size",
        F.timestamp_millis("modification_time").alias("modified_at"),
        "modification_time",
    )


def age_days(modification_ms: Column, as_of_ms: int) -> Column:
    """Whole elapsed 24-hour periods, floored (a future time gives a negative age)."""
    elapsed = F.lit(as_of_ms).cast("long") - modification_ms.cast("long")
    return ((elapsed - F.pmod(elapsed, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("long")


def with_age(files: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add ``age_days`` at ``as_of`` to an inventory."""
    return files.withColumn("age_days", age_days(F.col("modification_time"), as_of_millis(as_of)))


def select_by_age(files: DataFrame, min_days: int | None = None, max_days: int | None = None) -> DataFrame:
    """Files whose ``age_days`` lies in the inclusive range (open ends allowed)."""
    cond = F.lit(True)
    if min_days is not None:
        cond = cond & (F.col("age_days") >= min_days)
    if max_days is not None:
        cond = cond & (F.col("age_days") <= max_days)
    return files.where(cond)


def pending(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose name is not recorded in the ledger (identity is the name only)."""
    done = ledger.select(F.col("source_file").alias("_done")).where(F.col("_done").isNotNull())
    return files.join(done, files["source_file"] == done["_done"], "left_anti")


def take_first(files: DataFrame, n: int | None, name: str = "position") -> DataFrame:
    """The ``n`` files with the smallest names (code-point order), numbered from 1.

    With ``n`` None every file is numbered, range-partitioned rather than in
    one task.
    """
    order = [F.col("source_file").asc(), F.col("path").asc()]
    if n is None:
        return with_position(files, order, name)
    top = files.orderBy(*order).limit(n)
    # The window below sees at most n rows.
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ledger_latest(ledger: DataFrame) -> DataFrame:
    """One row per file: its latest commit (ties to the greater run), first commit, attempts."""
    latest = F.max(F.struct("committed_at", "run_id"))
    return ledger.groupBy("source_file").agg(
        latest["run_id"].alias("run_id"),
        latest["committed_at"].alias("committed_at"),
        F.min("committed_at").alias("first_committed_at"),
        F.count(F.lit(1)).alias("attempts"),
    )


def processed_outputs(listing: DataFrame, zones: Zones) -> DataFrame:
    """Output directories of the processed zone, named after their source file."""
    keep = under(zones.processed_prefix) & is_directory() & ~F.col("name").startswith("_")
    return listing.where(keep).select("path", F.expr("substring(name, 1, length(name) - 1)").alias("source_file"))


def orphan_outputs(listing: DataFrame, ledger: DataFrame, zones: Zones) -> DataFrame:
    """Processed outputs with no ledger entry, and whether their raw file is still listed."""
    outputs = processed_outputs(listing, zones)
    orphans = pending(outputs, ledger)
    raw_names = file_inventory(listing, zones).select(F.col("source_file").alias("_raw")).distinct()
    return (
        orphans.join(raw_names, orphans["source_file"] == raw_names["_raw"], "left")
        .select("path", "source_file", F.col("_raw").isNotNull().alias("has_raw"))
    )


def ntz_as_utc(c: str) -> Column:
    """A UTC wall-clock timestamp without zone as an instant, whatever the session zone."""
    t = F.col(c)
    seconds = (F.second(t) + F.date_format(t, "SSSSSS").cast("int") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), seconds, F.lit("UTC"))


def changed_since_commit(listing: DataFrame, ledger: DataFrame, zones: Zones) -> DataFrame:
    """Raw files modified strictly after their file's last recorded commit."""
    last = ledger.groupBy("source_file").agg(F.max("committed_at").alias("_last"))
    files = file_inventory(listing, zones)
    return (
        files.join(last, "source_file", "inner")
        .select("source_file", "modified_at", ntz_as_utc("_last").alias("committed_at"))
        .where(F.col("modified_at") > F.col("committed_at"))
    )


def archive_gaps(listing: DataFrame, zones: Zones, as_of: dt.datetime, min_days: int = 31) -> DataFrame:
    """Expired raw files without a same-name, same-size archive entry.

    ``archived_size`` shows the size of a same-name archive entry whose size
    differs (the largest, if several), else null.
    """
    expired = select_by_age(with_age(file_inventory(listing, zones), as_of), min_days)
    archive = listing.where(under(zones.archive_prefix) & ~is_directory()).select(
        F.col("name").alias("_a_name"), F.col("size").alias("_a_size")
    )
    same = (expired["source_file"] == archive["_a_name"]) & (expired["size"] == archive["_a_size"])
    gaps = expired.join(archive, same, "left_anti")
    sizes = archive.groupBy("_a_name").agg(F.max("_a_size").alias("archived_size"))
    return gaps.join(sizes, gaps["source_file"] == sizes["_a_name"], "left").select(
        "path", "source_file", "age_days", "archived_size"
    )


def zone_storage_summary(listing: DataFrame, zones: Zones) -> DataFrame:
    """Entries, files, bytes and newest modification per zone below the root."""
    root = zones.root.rstrip("/") + "/"
    rest = F.expr(f"substring(path, {len(root) + 1})")
    return (
        listing.where(F.col("path").startswith(root))
        .withColumn("zone", F.split(rest, "/").getItem(0))
        .groupBy("zone")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(~is_directory()).alias("files"),
            F.sum("size").cast("long").alias("bytes"),
            F.timestamp_millis(F.max("modification_time")).alias("newest"),
        )
    )


def ingest_run_summary(ledger: DataFrame) -> DataFrame:
    """Per ingest run: entries, distinct files, retried files and the span of its commits.

    A run's file counts as retried when another run recorded the same file
    earlier. Per file only the smallest and second-smallest first commits
    over its runs are needed, so nothing pairs runs with each other.
    """
    pairs = ledger.groupBy("source_file", "run_id").agg(
        F.min("committed_at").alias("_first"), F.max("committed_at").alias("_last")
    )
    per_file = Window.partitionBy("source_file")
    pairs = pairs.withColumn("_g1", F.min("_first").over(per_file))
    pairs = pairs.withColumns({
        "_n1": F.count_if(F.col("_first") == F.col("_g1")).over(per_file),
        "_g2": F.min(F.when(F.col("_first") > F.col("_g1"), F.col("_first"))).over(per_file),
    })
    other_first = F.when((F.col("_first") > F.col("_g1")) | (F.col("_n1") > 1), F.col("_g1")).otherwise(F.col("_g2"))
    per_run_files = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.coalesce(other_first < F.col("_last"), F.lit(False))).alias("retried"),
    )
    per_run = ledger.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
    )
    return per_run.join(per_run_files, "run_id").select(
        "run_id", "entries", "files", "retried", "first_commit", "last_commit"
    )


def listing_from_storage(spark, zone_root: str) -> DataFrame:
    """A storage listing (path, name, size, modification_time) of every file below ``zone_root``.

    Reads ``binaryFile`` metadata only; the file content column is never
    selected, so no file body is read. Zero-byte and ``_``-prefixed files
    are not returned by the source.
    """
    meta = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(zone_root)
    return meta.select(
        F.col("path"),
        F.element_at(F.split(F.col("path"), "/"), -1).alias("name"),
        F.col("length").alias("size"),
        F.unix_millis(F.col("modificationTime")).alias("modification_time"),
    )


def service_day(name: Column) -> Column:
    """The service day a delivered file covers, from the ``_YYYYMMDD`` part of its name."""
    return F.try_to_date(F.regexp_extract(name, r"_([0-9]{8})", 1), "yyyyMMdd")


def delivery_lateness(listing: DataFrame, zones: Zones) -> DataFrame:
    """Raw files with their service day, upload time and hours after the service day ended."""
    inventory = file_inventory(listing, zones).withColumn("service_day", service_day(F.col("source_file")))
    day_end_ms = (F.unix_date(F.col("service_day")) + 1).cast("long") * F.lit(MS_PER_DAY)
    return inventory.where(F.col("service_day").isNotNull()).select(
        "path", "source_file", "service_day", F.col("modified_at").alias("uploaded_at"),
        ((F.col("modification_time") - day_end_ms) / F.lit(3_600_000.0)).alias("hours_late"),
    )


def feed_and_day(name: Column) -> tuple[Column, Column]:
    """Feed and service day from a file name like ``<feed>_trips_<YYYYMMDD>``; both null for other names."""
    feed = F.substring_index(name, "_trips_", 1)
    digits = F.substring(name, F.length(feed) + F.lit(8), F.lit(8))
    day = F.when(name.contains("_trips_") & digits.rlike(r"^[0-9]{8}\z"), F.try_to_date(digits, "yyyyMMdd"))
    return F.when(day.isNotNull(), feed), day


def with_feed_day(names: DataFrame) -> DataFrame:
    """Add ``feed`` and ``service_day`` from file names like ``<feed>_trips_<YYYYMMDD>``; other files are left out."""
    feed, day = feed_and_day(F.col("source_file"))
    return names.withColumns({"feed": feed, "service_day": day}).where("service_day is not null")


def delivery_gaps(names: DataFrame) -> DataFrame:
    """Longest runs of service days for which a feed has no file: ``feed``, ``first_day``, ``last_day``, ``days``.

    A feed's period begins with its own first day and ends with the last day
    of any feed, so one that stopped is reported.
    """
    days = with_feed_day(names).select("feed", F.col("service_day").alias("day")).distinct()
    last = days.agg(F.max("day")).first()[0]
    following = F.coalesce(F.lead("day").over(Window.partitionBy("feed").orderBy("day")), F.date_add(F.lit(last).cast("date"), 1))
    gaps = days.select("feed", F.date_add("day", 1).alias("first_day"), F.date_sub(following, 1).alias("last_day"))
    return gaps.where("last_day >= first_day").withColumn("days", F.datediff("last_day", "first_day") + 1)
