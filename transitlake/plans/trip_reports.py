"""Jobs over the typed trip table: row-level cleaning views and reports.

Each job takes a session and the folder holding the stored tables and
returns a lazy DataFrame. Where a job's result can be stated in SQL, the
``*_SQL`` constant beside it states it in DuckDB's dialect over the stored
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.functions import clock
from transitlake.functions.labels import delay_category
from transitlake.operators import enrich, quality, reports
from transitlake.plans.sql_fragments import (
    DELAY_CATEGORY_SQL,
    STRICT_CLOCK_RE,
    TRIP_COLS_SQL,
    TRIPS_WITH_MINUTES_SQL,
    duration_sql,
    hhmm_sql,
)
from transitlake.schema import ENRICHED_COLUMNS, TRIP_COLUMNS
from transitlake.sources.tables import trip_log

ROUTE_REPORT = ["RetardMoyen", "NombrePassagersMoyen", "NombreTotalVoyages"]


def _route_report_sql(keys: str) -> str:
    return (
        f"SELECT {keys}, avg(Delay) AS RetardMoyen, avg(Passengers) AS NombrePassagersMoyen, "
        f"count(*) AS NombreTotalVoyages FROM trip_log GROUP BY {keys}"
    )


# --- route report and its groupings -------------------------------------------------

def route_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean delay, mean load and trip count per exact Route value."""
    return reports.route_stats(trip_log(spark, root), "Route").select("Route", *ROUTE_REPORT)


ROUTE_STATS_SQL = _route_report_sql("Route")


def route_stats_by_file(spark: SparkSession, root: str) -> DataFrame:
    """The route report per delivered file."""
    return reports.route_stats(trip_log(spark, root), ["source_file", "Route"])


ROUTE_STATS_BY_FILE_SQL = _route_report_sql("source_file, Route")


def route_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The route report per service day (a late row counts on its own Date)."""
    return reports.route_stats(trip_log(spark, root), ["Date", "Route"])


ROUTE_STATS_BY_DAY_SQL = _route_report_sql("Date, Route")


def transport_type_stats(spark: SparkSession, root: str) -> DataFrame:
    """The route report grouped by exact TransportType."""
    return reports.route_stats(trip_log(spark, root), "TransportType")


TRANSPORT_TYPE_STATS_SQL = _route_report_sql("TransportType")


def weekday_profile(spark: SparkSession, root: str) -> DataFrame:
    """Delay, load and trips per day of the week (Sunday = 1)."""
    return reports.weekday_profile(trip_log(spark, root))


WEEKDAY_PROFILE_SQL = (
    "SELECT CAST(dayofweek(Date) + 1 AS INTEGER) AS day_of_week, avg(Delay) AS mean_delay, "
    "avg(Passengers) AS mean_passengers, count(*) AS trips FROM trip_log GROUP BY 1"
)


def monthly_route_trend(spark: SparkSession, root: str) -> DataFrame:
    """Delay, load and trips per year, month and route."""
    return reports.monthly_route_trend(trip_log(spark, root))


MONTHLY_ROUTE_TREND_SQL = (
    "SELECT CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month, Route, "
    "avg(Delay) AS mean_delay, avg(Passengers) AS mean_passengers, count(*) AS trips "
    "FROM trip_log GROUP BY 1, 2, 3"
)


def delay_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per route and delay category."""
    return reports.delay_category_counts(trip_log(spark, root), "Route")


DELAY_CATEGORY_COUNTS_SQL = (
    f"SELECT Route, {DELAY_CATEGORY_SQL} AS DelayCategory, count(*) AS trips FROM trip_log GROUP BY 1, 2"
)


_FILE_MEANS_SQL = "SELECT source_file, avg(Passengers) AS mp FROM trip_log GROUP BY source_file"


def peak_share_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Share of each route's trips fuller than their own file's mean load."""
    return reports.peak_share(trip_log(spark, root), "Route").select("Route", "trips", "peak_trips", "peak_share")


PEAK_SHARE_BY_ROUTE_SQL = (
    f"WITH m AS ({_FILE_MEANS_SQL}) "
    "SELECT Route, count(*) AS trips, count(*) FILTER (WHERE t.Passengers > m.mp) AS peak_trips, "
    "(count(*) FILTER (WHERE t.Passengers > m.mp))::DOUBLE / count(*) AS peak_share "
    "FROM trip_log t LEFT JOIN m USING (source_file) GROUP BY Route"
)


def route_delay_rank(spark: SparkSession, root: str) -> DataFrame:
    """Routes ranked by mean delay within each transport mode, worst first."""
    return reports.rank_within(
        trip_log(spark, root), ["TransportType", "Route"], "TransportType",
        F.avg("Delay"), "mean_delay", "delay_rank",
    ).select("TransportType", "Route", "mean_delay", "trips", "delay_rank")


ROUTE_DELAY_RANK_SQL = (
    "WITH s AS (SELECT TransportType, Route, avg(Delay) AS mean_delay, count(*) AS trips "
    "FROM trip_log GROUP BY 1, 2 HAVING count(Delay) > 0) "
    "SELECT TransportType, Route, mean_delay, trips, "
    "CAST(rank() OVER (PARTITION BY TransportType ORDER BY mean_delay DESC) AS INTEGER) AS delay_rank FROM s"
)


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest non-null routes by trips, ties by route name."""
    return reports.top_by_count(trip_log(spark, root), "Route", 10, "trips").select("Route", "trips", "position")


TOP_ROUTES_SQL = (
    "SELECT Route, trips, CAST(row_number() OVER (ORDER BY trips DESC, Route) AS INTEGER) AS position "
    "FROM (SELECT Route, count(*) AS trips FROM trip_log WHERE Route IS NOT NULL GROUP BY Route) "
    "ORDER BY trips DESC, Route LIMIT 10"
)


def cumulative_daily_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passengers per service day and the running total."""
    return reports.cumulative_daily(trip_log(spark, root)).select("Date", "trips", "passengers", "running_passengers")


CUMULATIVE_DAILY_PASSENGERS_SQL = (
    "WITH d AS (SELECT Date, count(*) AS trips, CAST(coalesce(sum(Passengers), 0) AS BIGINT) AS passengers "
    "FROM trip_log WHERE Date IS NOT NULL GROUP BY Date) "
    "SELECT Date, trips, passengers, CAST(sum(passengers) OVER (ORDER BY Date) AS BIGINT) AS running_passengers FROM d"
)


def departure_station_load(spark: SparkSession, root: str) -> DataFrame:
    """Trips, total and mean passengers per departure station."""
    return reports.departure_station_load(trip_log(spark, root))


DEPARTURE_STATION_LOAD_SQL = (
    "SELECT DepartureStation, count(*) AS trips, CAST(sum(Passengers) AS BIGINT) AS passengers, "
    "avg(Passengers) AS mean_passengers FROM trip_log GROUP BY DepartureStation"
)


# --- percentiles and sketches --------------------------------------------------------

def delay_percentiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, 90th and 99th percentile of delay per route."""
    return reports.exact_percentiles(trip_log(spark, root), "Delay", "Route").select(
        "Route", "n", F.col("p50").cast("int"), F.col("p90").cast("int"), F.col("p99").cast("int")
    )


DELAY_PERCENTILES_BY_ROUTE_SQL = (
    "WITH d AS (SELECT Route, Delay, row_number() OVER (PARTITION BY Route ORDER BY Delay) AS rn, "
    "count(*) OVER (PARTITION BY Route) AS n FROM trip_log WHERE Delay IS NOT NULL) "
    "SELECT Route, n, "
    "CAST(min(Delay) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS p50, "
    "CAST(min(Delay) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90, "
    "CAST(min(Delay) FILTER (WHERE rn >= ceil(0.99 * n)) AS INTEGER) AS p99 "
    "FROM d GROUP BY Route, n"
)


def approx_delay_quantiles_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delay per route in one pass."""
    return reports.approx_percentiles(trip_log(spark, root), "Delay", "Route").select(
        "Route", "n", F.col("p50").cast("int"), F.col("p90").cast("int"), F.col("p99").cast("int")
    )


def approx_distinct_stations_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Trips and an estimate of distinct departure stations per route."""
    return reports.approx_distinct(trip_log(spark, root), "DepartureStation", "Route", "stations")


def approx_median_passengers_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Exact count and approximate median load per delivered file."""
    return reports.approx_median(trip_log(spark, root), "Passengers", "source_file").select(
        "source_file", "n", F.col("median").cast("int")
    )


# --- clocks ------------------------------------------------------------------------

def clock_is_valid(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with flags for strictly formatted HH:mm clocks as stored."""
    return enrich.with_clock_validity(trip_log(spark, root)).select(*TRIP_COLUMNS, "departure_valid", "arrival_valid")


CLOCK_IS_VALID_SQL = (
    f"SELECT {TRIP_COLS_SQL}, regexp_full_match(DepartureTime, '{STRICT_CLOCK_RE}') AS departure_valid, "
    f"regexp_full_match(ArrivalTime, '{STRICT_CLOCK_RE}') AS arrival_valid FROM trip_log"
)


def clock_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Both clocks as HH:mm where they parse; unparsed text kept as stored."""
    return enrich.normalize_clocks(trip_log(spark, root), keep_unparsed=True).select(*TRIP_COLUMNS)


CLOCK_NORMALIZE_SQL = (
    f"SELECT source_file, Date, TransportType, Route, "
    f"CASE WHEN dep_m IS NULL THEN DepartureTime ELSE {hhmm_sql('dep_m')} END AS DepartureTime, "
    f"CASE WHEN arr_m IS NULL THEN ArrivalTime ELSE {hhmm_sql('arr_m')} END AS ArrivalTime, "
    f"Passengers, DepartureStation, ArrivalStation, Delay FROM ({TRIPS_WITH_MINUTES_SQL})"
)


def clock_repair(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals normalised, unreadable ones replaced by 00:00; departures as stored."""
    return enrich.repair_clock(trip_log(spark, root), "ArrivalTime").select(*TRIP_COLUMNS)


CLOCK_REPAIR_SQL = (
    f"SELECT source_file, Date, TransportType, Route, DepartureTime, "
    f"CASE WHEN arr_m IS NOT NULL THEN {hhmm_sql('arr_m')} WHEN ArrivalTime IS NOT NULL THEN '00:00' END AS ArrivalTime, "
    f"Passengers, DepartureStation, ArrivalStation, Delay FROM ({TRIPS_WITH_MINUTES_SQL})"
)


def invalid_clock_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit of trips with a present but unreadable clock (normalised where readable)."""
    return quality.invalid_clock_rows(trip_log(spark, root)).select(*TRIP_COLUMNS)


INVALID_CLOCK_ROWS_SQL = (
    f"SELECT source_file, Date, TransportType, Route, "
    f"CASE WHEN dep_m IS NULL THEN DepartureTime ELSE {hhmm_sql('dep_m')} END AS DepartureTime, "
    f"CASE WHEN arr_m IS NULL THEN ArrivalTime ELSE {hhmm_sql('arr_m')} END AS ArrivalTime, "
    f"Passengers, DepartureStation, ArrivalStation, Delay FROM ({TRIPS_WITH_MINUTES_SQL}) "
    f"WHERE (DepartureTime IS NOT NULL AND dep_m IS NULL) OR (ArrivalTime IS NOT NULL AND arr_m IS NULL)"
)


def trip_duration(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its travel time HH:mm, wrapping past midnight, without repair."""
    return enrich.with_duration(trip_log(spark, root)).select(*TRIP_COLUMNS, "Duration")


TRIP_DURATION_SQL = (
    f"SELECT {TRIP_COLS_SQL}, {hhmm_sql(duration_sql('dep_m', 'arr_m'))} AS Duration "
    f"FROM ({TRIPS_WITH_MINUTES_SQL})"
)


def midnight_crossing_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose parsed arrival falls before their departure in the day."""
    return reports.midnight_crossings(trip_log(spark, root)).select(*TRIP_COLUMNS, "Duration")


MIDNIGHT_CROSSING_TRIPS_SQL = (
    f"SELECT {TRIP_COLS_SQL}, {hhmm_sql(duration_sql('dep_m', 'arr_m'))} AS Duration "
    f"FROM ({TRIPS_WITH_MINUTES_SQL}) WHERE arr_m < dep_m"
)


def duration_stats_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Shortest, longest and mean travel minutes per route."""
    return reports.duration_stats(trip_log(spark, root), "Route").select(
        "Route", "timed_trips", "min_minutes", "max_minutes", "mean_minutes"
    )


DURATION_STATS_BY_ROUTE_SQL = (
    f"WITH d AS (SELECT Route, {duration_sql('dep_m', 'arr_m')} AS mins FROM ({TRIPS_WITH_MINUTES_SQL})) "
    "SELECT Route, count(*) AS timed_trips, CAST(min(mins) AS INTEGER) AS min_minutes, "
    "CAST(max(mins) AS INTEGER) AS max_minutes, avg(mins) AS mean_minutes FROM d "
    "WHERE mins IS NOT NULL GROUP BY Route"
)


def station_pair_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trips, timed trips, mean travel minutes and mean delay per station pair."""
    return reports.station_pair_stats(trip_log(spark, root))


STATION_PAIR_STATS_SQL = (
    f"WITH d AS (SELECT DepartureStation, ArrivalStation, Delay, {duration_sql('dep_m', 'arr_m')} AS mins "
    f"FROM ({TRIPS_WITH_MINUTES_SQL})) "
    "SELECT DepartureStation, ArrivalStation, count(*) AS trips, count(mins) AS timed_trips, "
    "avg(mins) AS mean_minutes, avg(Delay) AS mean_delay FROM d GROUP BY 1, 2"
)


def hourly_departures_by_route(spark: SparkSession, root: str) -> DataFrame:
    """Departures and mean load per route and departure hour."""
    return reports.hourly_departures(trip_log(spark, root), "Route").select("Route", "hour", "trips", "mean_passengers")


HOURLY_DEPARTURES_BY_ROUTE_SQL = (
    f"SELECT Route, CAST(dep_m // 60 AS INTEGER) AS hour, count(*) AS trips, avg(Passengers) AS mean_passengers "
    f"FROM ({TRIPS_WITH_MINUTES_SQL}) WHERE dep_m IS NOT NULL GROUP BY 1, 2"
)


def clock_format_census(spark: SparkSession, root: str) -> DataFrame:
    """Count of stored clock values by text shape, per clock column."""
    return quality.clock_format_census(trip_log(spark, root))


def _census_class_sql(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 'null' "
        f"WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN 'HH:mm' "
        f"WHEN regexp_full_match({x}, '[0-9]:[0-5][0-9]') THEN 'H:mm' "
        f"WHEN regexp_full_match({x}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'HH:mm:ss' "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?(Z|[+-][0-9]{{2}}:?[0-9]{{2}})?') "
        f"THEN 'timestamp' ELSE 'other' END"
    )


CLOCK_FORMAT_CENSUS_SQL = (
    f"SELECT 'DepartureTime' AS column_name, {_census_class_sql('DepartureTime')} AS format, count(*) AS rows "
    f"FROM trip_log GROUP BY 2 UNION ALL "
    f"SELECT 'ArrivalTime' AS column_name, {_census_class_sql('ArrivalTime')} AS format, count(*) AS rows "
    f"FROM trip_log GROUP BY 2"
)


# --- row-level enrichment steps ----------------------------------------------------

def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with year, month, day and day_of_week; Date dropped."""
    out = enrich.calendar_parts(trip_log(spark, root), "Date", drop=True)
    return out.select(*[c for c in TRIP_COLUMNS if c != "Date"], "year", "month", "day", "day_of_week")


CALENDAR_PARTS_SQL = (
    "SELECT source_file, TransportType, Route, DepartureTime, ArrivalTime, Passengers, DepartureStation, "
    "ArrivalStation, Delay, CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month, "
    "CAST(day(Date) AS INTEGER) AS day, CAST(dayofweek(Date) + 1 AS INTEGER) AS day_of_week FROM trip_log"
)


def delay_category_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with its delay category."""
    return trip_log(spark, root).withColumn("DelayCategory", delay_category("Delay")).select(*TRIP_COLUMNS, "DelayCategory")


DELAY_CATEGORY_SQL_QUERY = f"SELECT {TRIP_COLS_SQL}, {DELAY_CATEGORY_SQL} AS DelayCategory FROM trip_log"


def mean_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Mean load of each delivered file."""
    return enrich.group_mean(trip_log(spark, root), "Passengers", "source_file", "mean_passengers")


MEAN_PASSENGERS_SQL = "SELECT source_file, avg(Passengers) AS mean_passengers FROM trip_log GROUP BY source_file"


def peak_label(spark: SparkSession, root: str) -> DataFrame:
    """Every trip labelled 'peak' when its load exceeds its own file's mean load."""
    return enrich.peak_labels(trip_log(spark, root)).select(*TRIP_COLUMNS, "HeureDePointe")


PEAK_LABEL_SQL = (
    f"WITH m AS ({_FILE_MEANS_SQL}) SELECT {TRIP_COLS_SQL}, "
    "CASE WHEN t.Passengers > m.mp THEN 'peak' ELSE 'off-peak' END AS HeureDePointe "
    "FROM trip_log t LEFT JOIN m USING (source_file)"
)


def peak_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every trip flagged true when its load exceeds its own file's mean load."""
    return enrich.peak_flag(trip_log(spark, root)).select(*TRIP_COLUMNS, "HeureDePointe")


PEAK_FLAG_SQL = (
    f"WITH m AS ({_FILE_MEANS_SQL}) SELECT {TRIP_COLS_SQL}, "
    "coalesce(t.Passengers > m.mp, false) AS HeureDePointe FROM trip_log t LEFT JOIN m USING (source_file)"
)


def enrich_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every trip cleaned and enriched, with the peak label against its own file's mean."""
    return enrich.enrich_trips(trip_log(spark, root), repair=True, peak="label").select(*ENRICHED_COLUMNS)


def enriched_sql(peak: str) -> str:
    """Reference SQL of enrichment with a 'label' or 'flag' peak column."""
    peak_expr = (
        "CASE WHEN r.Passengers > m.mp THEN 'peak' ELSE 'off-peak' END" if peak == "label"
        else "coalesce(r.Passengers > m.mp, false)"
    )
    return (
        f"WITH m AS ({_FILE_MEANS_SQL}), "
        f"r AS (SELECT *, CASE WHEN arr_m IS NOT NULL THEN arr_m WHEN ArrivalTime IS NOT NULL THEN 0 END AS arr_r "
        f"FROM ({TRIPS_WITH_MINUTES_SQL})) "
        f"SELECT source_file, TransportType, Route, {hhmm_sql('dep_m')} AS DepartureTime, "
        f"{hhmm_sql('arr_r')} AS ArrivalTime, Passengers, DepartureStation, ArrivalStation, Delay, "
        "CAST(year(Date) AS INTEGER) AS year, CAST(month(Date) AS INTEGER) AS month, "
        "CAST(day(Date) AS INTEGER) AS day, CAST(dayofweek(Date) + 1 AS INTEGER) AS day_of_week, "
        f"{hhmm_sql(duration_sql('dep_m', 'arr_r'))} AS Duration, {DELAY_CATEGORY_SQL} AS DelayCategory, "
        f"{peak_expr} AS HeureDePointe FROM r LEFT JOIN m USING (source_file)"
    )


ENRICH_TRIPS_SQL = enriched_sql("label")

# Enriched trips with the boolean peak flag, as the unattended jobs write them.
CLEAN_FILE_SQL = enriched_sql("flag")


# --- quality -----------------------------------------------------------------------

def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """One row of null counts per trip column."""
    return quality.null_profile(trip_log(spark, root).select(*TRIP_COLUMNS))


NULL_PROFILE_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in TRIP_COLUMNS
) + " FROM trip_log"


def null_profile_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Row count and null counts of every trip column per delivered file."""
    return quality.null_profile_by(trip_log(spark, root).select(*TRIP_COLUMNS), "source_file")


NULL_PROFILE_BY_FILE_SQL = "SELECT source_file, count(*) AS rows, " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in TRIP_COLUMNS if c != "source_file"
) + " FROM trip_log GROUP BY source_file"


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trip rows delivered more than once within a file, with their copies."""
    return quality.duplicate_rows(trip_log(spark, root).select(*TRIP_COLUMNS), "copies")


DUPLICATE_TRIP_ROWS_SQL = (
    f"SELECT {TRIP_COLS_SQL}, count(*) AS copies FROM trip_log GROUP BY ALL HAVING count(*) > 1"
)


def file_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One quality line per delivered file."""
    return quality.file_quality_summary(trip_log(spark, root).select(*TRIP_COLUMNS))


FILE_QUALITY_SUMMARY_SQL = (
    f"WITH t AS ({TRIPS_WITH_MINUTES_SQL}), "
    "base AS (SELECT source_file, count(*) AS rows, "
    "count(*) FILTER (WHERE DepartureTime IS NOT NULL AND dep_m IS NULL) AS bad_departures, "
    "count(*) FILTER (WHERE ArrivalTime IS NOT NULL AND arr_m IS NULL) AS bad_arrivals, "
    "count(*) FILTER (WHERE Passengers IS NULL) AS null_passengers, "
    "count(*) FILTER (WHERE Delay IS NULL) AS null_delay, avg(Passengers) AS mean_passengers "
    "FROM t GROUP BY source_file), "
    "days AS (SELECT source_file, Date, count(*) AS n FROM trip_log WHERE Date IS NOT NULL GROUP BY 1, 2), "
    "mode AS (SELECT source_file, arg_max(Date, n * 100000 + (Date - DATE '1970-01-01')) AS mode_date "
    "FROM days GROUP BY 1), "
    "late AS (SELECT d.source_file, sum(CASE WHEN d.Date < mode.mode_date THEN n ELSE 0 END) AS late_rows "
    "FROM days d JOIN mode USING (source_file) GROUP BY 1), "
    f"dist AS (SELECT source_file, count(*) AS distinct_rows FROM (SELECT DISTINCT {TRIP_COLS_SQL} FROM trip_log) "
    "GROUP BY 1) "
    "SELECT source_file, rows, bad_departures, bad_arrivals, null_passengers, null_delay, "
    "CAST(coalesce(late_rows, 0) AS BIGINT) AS late_rows, CAST(rows - distinct_rows AS BIGINT) AS repeated_rows, "
    "mean_passengers FROM base LEFT JOIN late USING (source_file) LEFT JOIN dist USING (source_file)"
)


# --- further quality reports -----------------------------------------------------------

def route_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Route names that differ only by case or surrounding spaces, with their trips."""
    return quality.name_variants(trip_log(spark, root), "Route")


ROUTE_NAME_VARIANTS_SQL = (
    "WITH c AS (SELECT lower(trim(Route)) AS name_key, Route, count(*) AS trips FROM trip_log "
    "WHERE Route IS NOT NULL GROUP BY Route), v AS (SELECT *, count(*) OVER (PARTITION BY name_key) AS variants FROM c) "
    "SELECT name_key, Route, trips, variants FROM v WHERE variants > 1"
)


def late_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Trips dated before their file's service day, counted per file and days late."""
    return quality.late_rows_by_file(trip_log(spark, root))


LATE_TRIP_ROWS_SQL = (
    "WITH t AS (SELECT source_file, Date, TRY_STRPTIME(regexp_extract(source_file, '_([0-9]{8})', 1), '%Y%m%d')::DATE "
    "AS file_day FROM trip_log) SELECT source_file, file_day, CAST(file_day - Date AS INTEGER) AS days_late, "
    "count(*) AS trips FROM t WHERE Date < file_day GROUP BY 1, 2, 3"
)
