"""Trip-table jobs against their reference SQL on real and odd tables."""

import pytest

from tests.oracle import assert_same, duck
from transitlake.plans import trip_reports as tr

CASES = [
    ("route_stats", tr.route_stats, tr.ROUTE_STATS_SQL),
    ("route_stats_by_file", tr.route_stats_by_file, tr.ROUTE_STATS_BY_FILE_SQL),
    ("route_stats_by_day", tr.route_stats_by_day, tr.ROUTE_STATS_BY_DAY_SQL),
    ("transport_type_stats", tr.transport_type_stats, tr.TRANSPORT_TYPE_STATS_SQL),
    ("weekday_profile", tr.weekday_profile, tr.WEEKDAY_PROFILE_SQL),
    ("monthly_route_trend", tr.monthly_route_trend, tr.MONTHLY_ROUTE_TREND_SQL),
    ("delay_category_counts", tr.delay_category_counts, tr.DELAY_CATEGORY_COUNTS_SQL),
    ("peak_share_by_route", tr.peak_share_by_route, tr.PEAK_SHARE_BY_ROUTE_SQL),
    ("route_delay_rank", tr.route_delay_rank, tr.ROUTE_DELAY_RANK_SQL),
    ("top_routes", tr.top_routes, tr.TOP_ROUTES_SQL),
    ("cumulative_daily_passengers", tr.cumulative_daily_passengers, tr.CUMULATIVE_DAILY_PASSENGERS_SQL),
    ("departure_station_load", tr.departure_station_load, tr.DEPARTURE_STATION_LOAD_SQL),
    ("delay_percentiles_by_route", tr.delay_percentiles_by_route, tr.DELAY_PERCENTILES_BY_ROUTE_SQL),
    ("clock_is_valid", tr.clock_is_valid, tr.CLOCK_IS_VALID_SQL),
    ("clock_normalize", tr.clock_normalize, tr.CLOCK_NORMALIZE_SQL),
    ("clock_repair", tr.clock_repair, tr.CLOCK_REPAIR_SQL),
    ("invalid_clock_rows", tr.invalid_clock_rows, tr.INVALID_CLOCK_ROWS_SQL),
    ("trip_duration", tr.trip_duration, tr.TRIP_DURATION_SQL),
    ("midnight_crossing_trips", tr.midnight_crossing_trips, tr.MIDNIGHT_CROSSING_TRIPS_SQL),
    ("duration_stats_by_route", tr.duration_stats_by_route, tr.DURATION_STATS_BY_ROUTE_SQL),
    ("station_pair_stats", tr.station_pair_stats, tr.STATION_PAIR_STATS_SQL),
    ("hourly_departures_by_route", tr.hourly_departures_by_route, tr.HOURLY_DEPARTURES_BY_ROUTE_SQL),
    ("clock_format_census", tr.clock_format_census, tr.CLOCK_FORMAT_CENSUS_SQL),
    ("calendar_parts", tr.calendar_parts, tr.CALENDAR_PARTS_SQL),
    ("delay_category", tr.delay_category_rows, tr.DELAY_CATEGORY_SQL_QUERY),
    ("mean_passengers", tr.mean_passengers, tr.MEAN_PASSENGERS_SQL),
    ("peak_label", tr.peak_label, tr.PEAK_LABEL_SQL),
    ("peak_flag", tr.peak_flag, tr.PEAK_FLAG_SQL),
    ("enrich_trips", tr.enrich_trips, tr.ENRICH_TRIPS_SQL),
    ("null_profile", tr.null_profile, tr.NULL_PROFILE_SQL),
    ("null_profile_by_file", tr.null_profile_by_file, tr.NULL_PROFILE_BY_FILE_SQL),
    ("duplicate_trip_rows", tr.duplicate_trip_rows, tr.DUPLICATE_TRIP_ROWS_SQL),
    ("file_quality_summary", tr.file_quality_summary, tr.FILE_QUALITY_SUMMARY_SQL),
    ("route_name_variants", tr.route_name_variants, tr.ROUTE_NAME_VARIANTS_SQL),
    ("late_trip_rows", tr.late_trip_rows, tr.LATE_TRIP_ROWS_SQL),
]


@pytest.mark.parametrize("label,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, label, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, label)
