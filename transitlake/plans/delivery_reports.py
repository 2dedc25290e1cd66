"""Jobs over all deliveries together: resent files, missing routes, timetables and the analysts' table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from transitlake.operators import deliveries, enrich, files, timetable
from transitlake.operators.joins import materialize
from transitlake.plans.sql_fragments import clock_minutes_sql
from transitlake.plans.zone_reports import ZONES
from transitlake.schema import DERIVED_COLUMNS, ENRICHED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA
from transitlake.session import scratch_dir
from transitlake.sources import csv_text
from transitlake.sources.tables import csv_lines, trip_log, zone_listing

ANALYST_SCHEMA = StructType(TRIP_SCHEMA.fields + [ENRICHED_SCHEMA[c] for c in DERIVED_COLUMNS])


def resent_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries whose rows another file holds too, whole or in part."""
    return deliveries.resent_deliveries(trip_log(spark, root))


_FIELDS = "Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay"

RESENT_DELIVERIES_SQL = (
    f"WITH c AS (SELECT source_file, row({_FIELDS})::VARCHAR || '|' || concat_ws('', {', '.join(f'{f} IS NULL' for f in _FIELDS.split(', '))}) AS k, "
    "count(*) AS n FROM trip_log GROUP BY ALL), "
    "f AS (SELECT source_file, CAST(sum(n) AS BIGINT) AS total FROM c GROUP BY ALL), "
    "p AS (SELECT a.source_file, b.source_file AS other, CAST(sum(least(a.n, b.n)) AS BIGINT) AS shared "
    "FROM c a JOIN c b ON a.k = b.k AND a.source_file <> b.source_file GROUP BY ALL), "
    "r AS (SELECT p.*, f.total, row_number() OVER (PARTITION BY p.source_file ORDER BY shared DESC, total, other) AS place "
    "FROM p JOIN f ON f.source_file = p.other) "
    "SELECT f.source_file, f.total AS rows, other AS closest_file, coalesce(shared, 0) AS shared_rows, "
    "coalesce(shared = f.total AND shared = r.total, false) AS full_copy "
    "FROM f LEFT JOIN r ON r.source_file = f.source_file AND place = 1"
)


def route_headways(spark: SparkSession, root: str) -> DataFrame:
    """Gaps between successive departures of each route from each station."""
    return timetable.route_headways(trip_log(spark, root))


ROUTE_HEADWAYS_SQL = (
    "WITH d AS (SELECT DISTINCT upper(trim(Route)) AS Route, DepartureStation, Date, "
    f"{clock_minutes_sql('DepartureTime')} AS m FROM trip_log), "
    "g AS (SELECT *, m - lag(m) OVER (PARTITION BY Route, DepartureStation, Date ORDER BY m) AS gap FROM d "
    "WHERE Route IS NOT NULL AND DepartureStation IS NOT NULL AND Date IS NOT NULL AND m IS NOT NULL) "
    "SELECT Route, DepartureStation, count(DISTINCT Date) AS service_days, count(*) AS departures, "
    "avg(gap) AS mean_gap, max(gap) AS longest_gap FROM g GROUP BY ALL"
)


def connection_waits(spark: SparkSession, root: str, max_wait: int = 60) -> DataFrame:
    """How long arriving passengers wait for the next departure of another route."""
    return timetable.connection_waits(trip_log(spark, root), max_wait)


CONNECTION_WAITS_SQL = (
    "WITH t AS (SELECT upper(trim(Route)) AS Route, DepartureStation, ArrivalStation, "
    f"date_diff('day', DATE '1970-01-01', Date) * 1440 AS day, {clock_minutes_sql('DepartureTime')} AS dep, "
    f"{clock_minutes_sql('ArrivalTime')} AS arr FROM trip_log WHERE Date IS NOT NULL AND Route IS NOT NULL), "
    "d AS (SELECT DISTINCT DepartureStation AS station, Route, day + dep AS m FROM t "
    "WHERE DepartureStation IS NOT NULL AND dep IS NOT NULL), "
    "a AS (SELECT ArrivalStation, Route, day + arr + CASE WHEN arr < dep THEN 1440 ELSE 0 END AS m, count(*) AS n FROM t "
    "WHERE ArrivalStation IS NOT NULL AND dep IS NOT NULL AND arr IS NOT NULL GROUP BY ALL), "
    "w AS (SELECT a.ArrivalStation, a.Route, a.m, a.n, min(d.m) - a.m AS wait FROM a LEFT JOIN d "
    "ON d.station = a.ArrivalStation AND d.Route <> a.Route AND d.m BETWEEN a.m AND a.m + 60 GROUP BY a.ArrivalStation, a.Route, a.m, a.n) "
    "SELECT ArrivalStation, Route, CAST(sum(n) AS BIGINT) AS arrivals, "
    "CAST(coalesce(sum(n) FILTER (wait IS NOT NULL), 0) AS BIGINT) AS connected, "
    "sum(n * wait) / sum(n) FILTER (wait IS NOT NULL) AS mean_wait FROM w GROUP BY ALL"
)


def feed_route_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and service day, the feed's usual routes that delivered no trips."""
    lines = csv_lines(spark, root)
    trips = trip_log(spark, root).select("source_file", "Route")
    accepted = csv_text.typed_rows(csv_text.parse_lines(lines)).select("source_file", "Route")
    inventory = files.file_inventory(zone_listing(spark, root), ZONES).select("source_file")
    return deliveries.route_coverage(inventory.union(lines.select("source_file").distinct()), trips.union(accepted))


def build_analyst_table(trips: DataFrame, path: str) -> DataFrame:
    """Write all trips once, enriched and with unified names, by service day; returns them as stored.

    A file's mean load covers all the trips it delivered, also those that
    are kept from another file.
    """
    kind = F.trim("TransportType")
    # Trips are gathered by day before derived columns are added, which would only add to what is moved.
    kept = deliveries.without_resent(trips).hint("rebalance", "Date").withColumns({
        "_day": F.col("Date"),
        "Route": F.upper(F.trim("Route")),
        "TransportType": F.concat(F.upper(F.substring(kind, 1, 1)), F.lower(F.substring(kind, 2, 2**31 - 1))),
    })
    enriched = enrich.enrich_trips(kept, peak="flag", mean_of=trips).withColumnRenamed("_day", "Date")
    enriched.select(*ANALYST_SCHEMA.fieldNames()).write.mode("overwrite").partitionBy("Date").parquet(path)
    return trips.sparkSession.read.schema(ANALYST_SCHEMA).parquet(path).select(*ANALYST_SCHEMA.fieldNames())


def analyst_trip_table(spark: SparkSession, root: str) -> DataFrame:
    """The analysts' table over stored trips and delivered CSV text."""
    typed = materialize(csv_text.typed_rows(csv_text.parse_lines(csv_lines(spark, root))).select(*TRIP_COLUMNS))
    trips = trip_log(spark, root).select(*TRIP_COLUMNS).union(typed)
    return build_analyst_table(trips, f"{scratch_dir(spark, 'analyst-trips')}/trips")
