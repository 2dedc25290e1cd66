"""Jobs over the zone listing and the ingest ledger.

The listing describes the zones below ``ZONE_ROOT``; retention ages are
measured at ``AS_OF`` unless a job is given another moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.operators import files
from transitlake.operators.files import Zones
from transitlake.sources.tables import ingest_ledger, zone_listing

# Storage root of the raw, processed and Archive zones in the listing.
ZONE_ROOT = "/data/transit"
# Moment at which file ages are measured by default.
AS_OF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
AS_OF_MS = files.as_of_millis(AS_OF)
# Default retention: files aged this many whole days or more are archived.
RETENTION_DAYS = 31

ZONES = Zones(ZONE_ROOT)


def _inventory(spark: SparkSession, root: str, zones: Zones = ZONES) -> DataFrame:
    return files.file_inventory(zone_listing(spark, root), zones)


INVENTORY_SQL = (
    f"SELECT path, name AS source_file, size, make_timestamp(modification_time * 1000) AS modified_at, "
    f"modification_time FROM zone_listing WHERE starts_with(path, '{ZONE_ROOT}/raw/') "
    "AND NOT ends_with(name, '/') AND NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND size > 0"
)


def _aged_sql(as_of_ms: int = AS_OF_MS) -> str:
    return (
        f"SELECT path, source_file, modified_at, CAST(floor(({as_of_ms} - modification_time) / 86400000.0) AS BIGINT) "
        f"AS age_days, size FROM ({INVENTORY_SQL})"
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Ingestible raw files with name, size and modification time."""
    return _inventory(spark, root).select("path", "source_file", "size", "modified_at")


FILE_INVENTORY_SQL = f"SELECT path, source_file, size, modified_at FROM ({INVENTORY_SQL})"


def file_age_days(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Age in whole days of every raw file at ``as_of``."""
    return files.with_age(_inventory(spark, root), as_of).select("path", "source_file", "modified_at", "age_days")


FILE_AGE_DAYS_SQL = f"SELECT path, source_file, modified_at, age_days FROM ({_aged_sql()})"


def retention_same_day(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Raw files less than one day old (age 0)."""
    return files.select_by_age(file_age_days(spark, root, as_of), 0, 0)


RETENTION_SAME_DAY_SQL = f"SELECT path, source_file, modified_at, age_days FROM ({_aged_sql()}) WHERE age_days = 0"


def retention_expired(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                      min_days: int = RETENTION_DAYS) -> DataFrame:
    """Raw files aged ``min_days`` whole days or more."""
    return files.select_by_age(file_age_days(spark, root, as_of), min_days)


RETENTION_EXPIRED_SQL = (
    f"SELECT path, source_file, modified_at, age_days FROM ({_aged_sql()}) WHERE age_days >= {RETENTION_DAYS}"
)


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw files whose name the ledger does not record."""
    return files.pending(_inventory(spark, root), ingest_ledger(spark, root)).select("path", "source_file", "modified_at")


PENDING_FILES_SQL = (
    f"SELECT path, source_file, modified_at FROM ({INVENTORY_SQL}) i "
    "WHERE NOT EXISTS (SELECT 1 FROM ingest_ledger l WHERE l.source_file = i.source_file)"
)


def first_file(spark: SparkSession, root: str) -> DataFrame:
    """The raw file with the smallest name, processed or not."""
    return files.take_first(_inventory(spark, root), 1).select("path", "source_file")


FIRST_FILE_SQL = f"SELECT path, source_file FROM ({INVENTORY_SQL}) ORDER BY source_file, path LIMIT 1"


def next_pending_file(spark: SparkSession, root: str, max_files: int | None = 1) -> DataFrame:
    """The next ``max_files`` pending raw files by name, numbered from 1."""
    pend = files.pending(_inventory(spark, root), ingest_ledger(spark, root))
    return files.take_first(pend, max_files).select("path", "source_file", "position")


NEXT_PENDING_FILE_SQL = (
    f"SELECT path, source_file, CAST(row_number() OVER (ORDER BY source_file, path) AS INTEGER) AS position "
    f"FROM ({PENDING_FILES_SQL}) ORDER BY source_file, path LIMIT 1"
)


def ledger_latest(spark: SparkSession, root: str) -> DataFrame:
    """The ledger merged to one current row per file."""
    return files.ledger_latest(ingest_ledger(spark, root))


LEDGER_LATEST_SQL = (
    "SELECT source_file, arg_max(run_id, (committed_at, run_id)) AS run_id, max(committed_at) AS committed_at, "
    "min(committed_at) AS first_committed_at, count(*) AS attempts FROM ingest_ledger GROUP BY source_file"
)


def orphan_outputs(spark: SparkSession, root: str) -> DataFrame:
    """Processed outputs the ledger does not record."""
    return files.orphan_outputs(zone_listing(spark, root), ingest_ledger(spark, root), ZONES)


ORPHAN_OUTPUTS_SQL = (
    "WITH o AS (SELECT path, substr(name, 1, length(name) - 1) AS source_file FROM zone_listing "
    f"WHERE starts_with(path, '{ZONE_ROOT}/processed/') AND ends_with(name, '/') AND NOT starts_with(name, '_')) "
    f"SELECT path, source_file, source_file IN (SELECT source_file FROM ({INVENTORY_SQL})) AS has_raw FROM o "
    "WHERE source_file NOT IN (SELECT source_file FROM ingest_ledger)"
)


def changed_since_commit(spark: SparkSession, root: str) -> DataFrame:
    """Raw files modified after their last recorded commit."""
    return files.changed_since_commit(zone_listing(spark, root), ingest_ledger(spark, root), ZONES)


CHANGED_SINCE_COMMIT_SQL = (
    "WITH c AS (SELECT source_file, max(committed_at) AS committed_at FROM ingest_ledger GROUP BY 1) "
    f"SELECT i.source_file, i.modified_at, c.committed_at FROM ({INVENTORY_SQL}) i JOIN c USING (source_file) "
    "WHERE i.modified_at > c.committed_at"
)


def archive_gaps(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Expired raw files without a same-name, same-size archive copy."""
    return files.archive_gaps(zone_listing(spark, root), ZONES, as_of, RETENTION_DAYS)


ARCHIVE_GAPS_SQL = (
    f"WITH e AS (SELECT * FROM ({_aged_sql()}) WHERE age_days >= {RETENTION_DAYS}), "
    f"a AS (SELECT name, size FROM zone_listing WHERE starts_with(path, '{ZONE_ROOT}/Archive/') "
    "AND NOT ends_with(name, '/')) "
    "SELECT path, source_file, age_days, (SELECT max(a.size) FROM a WHERE a.name = e.source_file) AS archived_size "
    "FROM e WHERE NOT EXISTS (SELECT 1 FROM a WHERE a.name = e.source_file AND a.size = e.size)"
)


def zone_storage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Entries, files, bytes and newest modification per zone."""
    return files.zone_storage_summary(zone_listing(spark, root), ZONES)


ZONE_STORAGE_SUMMARY_SQL = (
    f"SELECT split_part(substr(path, {len(ZONE_ROOT) + 2}), '/', 1) AS zone, count(*) AS entries, "
    "count(*) FILTER (WHERE NOT ends_with(name, '/')) AS files, CAST(sum(size) AS BIGINT) AS bytes, "
    f"make_timestamp(max(modification_time) * 1000) AS newest FROM zone_listing "
    f"WHERE starts_with(path, '{ZONE_ROOT}/') GROUP BY 1"
)


def ingest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """What each ingest run committed."""
    return files.ingest_run_summary(ingest_ledger(spark, root))


INGEST_RUN_SUMMARY_SQL = (
    "WITH f AS (SELECT l.*, EXISTS (SELECT 1 FROM ingest_ledger o WHERE o.source_file = l.source_file "
    "AND o.run_id <> l.run_id AND o.committed_at < l.committed_at) AS is_retry FROM ingest_ledger l) "
    "SELECT run_id, count(*) AS entries, count(DISTINCT source_file) AS files, "
    "count(DISTINCT CASE WHEN is_retry THEN source_file END) AS retried, "
    "min(committed_at) AS first_commit, max(committed_at) AS last_commit FROM f GROUP BY run_id"
)


def delivery_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Raw deliveries with their service day and hours uploaded after the day ended."""
    return files.delivery_lateness(zone_listing(spark, root), ZONES)


DELIVERY_LATENESS_SQL = (
    "WITH i AS (SELECT *, TRY_STRPTIME(regexp_extract(source_file, '_([0-9]{8})', 1), '%Y%m%d')::DATE AS service_day "
    f"FROM ({INVENTORY_SQL})) SELECT path, source_file, service_day, modified_at AS uploaded_at, "
    "(modification_time - epoch_ms(CAST(service_day + 1 AS TIMESTAMP))) / 3600000.0 AS hours_late "
    "FROM i WHERE service_day IS NOT NULL"
)


def feed_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of service days without any file of a feed, up to the last day that any feed delivered."""
    return files.delivery_gaps(_inventory(spark, root).select("source_file"))


FEED_DELIVERY_GAPS_SQL = (
    "WITH n AS (SELECT split_part(source_file, '_trips_', 1) AS feed, "
    "substr(source_file, strpos(source_file, '_trips_') + 7, 8) AS digits "
    f"FROM ({INVENTORY_SQL}) WHERE contains(source_file, '_trips_')), "
    "d AS (SELECT DISTINCT feed, TRY_STRPTIME(digits, '%Y%m%d')::DATE AS day FROM n WHERE regexp_full_match(digits, '[0-9]{8}')), "
    "g AS (SELECT feed, day + 1 AS first_day, coalesce(lead(day) OVER (PARTITION BY feed ORDER BY day), "
    "(SELECT max(day) FROM d) + 1) - 1 AS last_day FROM d WHERE day IS NOT NULL) "
    "SELECT feed, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days FROM g WHERE last_day >= first_day"
)
