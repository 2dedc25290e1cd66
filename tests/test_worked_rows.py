"""Enrichment, clock audit and route report on nine trips whose results were worked out by hand."""

import datetime as dt

import pytest

from transitlake.operators import enrich, files, quality, reports
from transitlake.schema import TRIP_SCHEMA

# id (as the departure station), date, route, departure, arrival, passengers, delay. The mean load is 50.
TRIPS = [
    ("1", "2024-01-07", "A", "08:00", "08:45", 10, -3),
    ("2", "2024-01-08", "A", "23:50", "00:10", 20, 0),
    ("3", "2024-02-29", "A", "23:50", "24:10", 30, 1),
    ("4", "2023-12-31", "B", "12:00", "12:00", 50, 10),
    ("5", "2024-01-06", "B", "2024-01-06T09:15:59.000+0000", "2024-01-06T10:05:00.000+0000", 70, 11),
    ("6", "2024-01-09", "B", "23:00", "23:59", 80, 20),
    ("7", None, "C", "n/a", "09:00", 90, 21),
    ("8", "2024-01-10", "C", "7:05", None, None, None),
    ("9", "2024-01-11", None, None, "12:60", 50, 5),
]
# id, departure, arrival, weekday (Sunday = 1), duration, delay category, peak label
ENRICHED = [
    ("1", "08:00", "08:45", 1, "00:45", "No Delay", "off-peak"),
    ("2", "23:50", "00:10", 2, "00:20", "No Delay", "off-peak"),
    ("3", "23:50", "00:00", 5, "00:10", "Short Delay", "off-peak"),
    ("4", "12:00", "12:00", 1, "00:00", "Short Delay", "off-peak"),
    ("5", "09:15", "10:05", 7, "00:50", "Medium Delay", "peak"),
    ("6", "23:00", "23:59", 3, "00:59", "Medium Delay", "peak"),
    ("7", None, "09:00", None, None, "Long Delay", "peak"),
    ("8", "07:05", None, 4, None, "Long Delay", "off-peak"),
    ("9", None, "00:00", 5, None, "Short Delay", "off-peak"),
]
ROUTES = {"A": (-2 / 3, 20.0, 3), "B": (41 / 3, 200 / 3, 3), "C": (21.0, 90.0, 2), None: (5.0, 50.0, 1)}


@pytest.fixture(scope="module")
def trips(spark):
    return spark.createDataFrame(
        [("a.csv", day and dt.date.fromisoformat(day), "Bus", route, dep, arr, load, key, "Z", delay)
         for key, day, route, dep, arr, load, delay in TRIPS], TRIP_SCHEMA)


def _enriched(df):
    return sorted((r.DepartureStation, r.DepartureTime, r.ArrivalTime, r.day_of_week, r.Duration, r.DelayCategory,
                   r.HeureDePointe) for r in df.collect())


def _routes(df):
    return {r.Route: (pytest.approx(r.RetardMoyen), pytest.approx(r.NombrePassagersMoyen), r.NombreTotalVoyages)
            for r in df.collect()}


def test_enrichment(trips):
    assert _enriched(enrich.enrich_trips(trips)) == ENRICHED
    days = {r.DepartureStation: (r.year, r.month, r.day) for r in enrich.enrich_trips(trips).collect()}
    assert days["3"] == (2024, 2, 29) and days["4"] == (2023, 12, 31) and days["7"] == (None, None, None)


def test_enrichment_without_repair_leaves_unreadable_arrivals_empty(trips):
    expected = [r[:2] + (None, r[3], None) + r[5:] if r[0] in ("3", "9") else r for r in ENRICHED]
    assert _enriched(enrich.enrich_trips(trips, repair=False)) == expected


def test_clock_audit(trips):
    audit = quality.invalid_clock_rows(trips)
    assert sorted(r.DepartureStation for r in audit.collect()) == ["3", "7", "9"]
    assert quality.invalid_clock_rows(enrich.normalize_clocks(trips, keep_unparsed=False)).count() == 0
    valid = {r.DepartureStation: (r.departure_valid, r.arrival_valid) for r in enrich.with_clock_validity(trips).collect()}
    assert valid["1"] == (True, True) and valid["5"] == (False, False) and valid["8"] == (False, None)


def test_route_report(trips):
    assert _routes(reports.route_stats(trips)) == ROUTES


def test_file_quality_line(trips):
    line = quality.file_quality_summary(trips.union(trips.where("DepartureStation = '1'"))).first()
    # The row of 7 January stands twice and is thus the usual date; two rows are older.
    assert line.asDict() == {
        "source_file": "a.csv", "rows": 10, "bad_departures": 1, "bad_arrivals": 2, "null_passengers": 1, "null_delay": 1,
        "late_rows": 2, "repeated_rows": 1, "mean_passengers": pytest.approx(410 / 9)}


def test_ages_at_the_bounds_of_both_retention_rules(spark):
    as_of = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    day, hour = 86_400_000, 3_600_000
    ages = {"after": -hour, "before": hour, "almost": 31 * day - 1000, "expired": 31 * day}
    now = files.as_of_millis(as_of)
    listing = spark.createDataFrame([(f"/z/raw/{n}", n, 1, now - age) for n, age in ages.items()],
                                    "path string, name string, size long, modification_time long")
    aged = files.with_age(files.file_inventory(listing, files.Zones("/z")), as_of)
    assert {r.source_file: r.age_days for r in aged.collect()} == {"after": -1, "before": 0, "almost": 30, "expired": 31}
