"""Reports over all deliveries: reference SQL on stored tables, worked results on small made-up trips."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from transitlake.operators import deliveries, timetable
from transitlake.plans import delivery_reports as dr
from transitlake.schema import TRIP_SCHEMA

CASES = [
    ("resent_deliveries", dr.resent_deliveries, dr.RESENT_DELIVERIES_SQL),
    ("route_headways", dr.route_headways, dr.ROUTE_HEADWAYS_SQL),
    ("connection_waits", dr.connection_waits, dr.CONNECTION_WAITS_SQL),
]
DAY = dt.date(2024, 3, 5)


@pytest.mark.parametrize("label,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, label, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, label)


def _trip(name, route="B1", departure="08:00", arrival="08:30", passengers=10, start="A", end="B", day=DAY, kind="Bus"):
    return (name, day, kind, route, departure, arrival, passengers, start, end, 3)


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_resent_deliveries_prefer_the_smaller_file_then_the_smaller_name(spark):
    one, two, three = (dict(passengers=n) for n in (1, 2, 3))
    rows = [_trip("a", **one), _trip("a", **one), _trip("a", **two),
            _trip("b", **two), _trip("b", **one), _trip("b", **one),
            _trip("c", **two), _trip("c", **one), _trip("c", **one),
            _trip("part", **one), _trip("part", **three), _trip("part", **three), _trip("part", **three),
            _trip("small", **one), _trip("alone", passengers=None), _trip("alone", passengers=None)]
    got = {r[0]: tuple(r[1:]) for r in deliveries.resent_deliveries(_trips(spark, rows)).collect()}
    assert got == {
        "a": (3, "b", 3, True), "b": (3, "a", 3, True), "c": (3, "a", 3, True),
        "part": (4, "small", 1, False), "small": (1, "a", 1, False), "alone": (2, None, 0, False),
    }


def test_connections_cross_midnight_and_need_another_route(spark):
    late = _trip("f", "b1 ", "23:30", "23:50", start="X", end="S")
    after_midnight = _trip("f", "B1", "23:40", "00:10", start="X", end="S")
    own = _trip("f", "B1", "23:55", "23:59", start="S", end="Y")
    other = _trip("f", "T4", "00:40", "00:50", start="S", end="Y", day=DAY + dt.timedelta(days=1))
    no_departure = _trip("f", "B1", None, "00:10", start="X", end="S")
    got = timetable.connection_waits(_trips(spark, [late, late, after_midnight, own, other, no_departure]))
    by_key = {(r[0], r[1]): tuple(r[2:]) for r in got.collect()}
    assert by_key == {("S", "B1"): (3, 3, pytest.approx((50 + 50 + 30) / 3)), ("Y", "B1"): (1, 0, None), ("Y", "T4"): (1, 0, None)}
    short = timetable.connection_waits(_trips(spark, [late, after_midnight, other]), max_wait=30)
    assert {(r[0], r[1]): tuple(r[2:]) for r in short.collect()}[("S", "B1")] == (2, 1, 30.0)


def test_coverage_names_usual_routes_without_trips(spark):
    names = spark.createDataFrame([(f"f_trips_2024030{d}.csv",) for d in (1, 2, 3, 4)] + [("other.csv",)], "source_file string")
    trips = [_trip("f_trips_20240301.csv", r) for r in ("b1", "T4", "", None)] + [
        _trip("f_trips_20240302.csv", "B1 "), _trip("f_trips_20240302.csv", "T4"), _trip("f_trips_20240303.csv", "N7")]
    got = {r.service_day.day: (r.trips, r.usual_routes, r.missing_routes)
           for r in deliveries.route_coverage(names, _trips(spark, trips)).collect()}
    assert got == {1: (4, 2, []), 2: (2, 2, []), 3: (1, 2, ["B1", "T4"]), 4: (0, 2, ["B1", "T4"])}


def test_analyst_table_keeps_resent_trips_once_and_means_over_all(spark, tmp_path):
    rows = [_trip("a.csv", " b1", passengers=10, kind="bUS "), _trip("a.csv", passengers=30),
            _trip("b.csv", passengers=30), _trip("b.csv", passengers=30), _trip("b.csv", passengers=20),
            _trip("b.csv", passengers=1, day=None)]
    table = dr.build_analyst_table(_trips(spark, rows), str(tmp_path / "t"))
    got = sorted((r.source_file, r.Date, r.TransportType, r.Route, r.Passengers, r.HeureDePointe) for r in table.collect() if r.Date)
    assert got == [("a.csv", DAY, "Bus", "B1", 10, False), ("b.csv", DAY, "Bus", "B1", 20, False),
                   ("b.csv", DAY, "Bus", "B1", 30, True), ("b.csv", DAY, "Bus", "B1", 30, True)]
    assert table.where("Date is null").count() == 1
    again = dr.build_analyst_table(_trips(spark, rows + [("z.csv", *r[1:]) for r in rows if r[0] == "b.csv"]), str(tmp_path / "u"))
    assert sorted(map(str, again.collect())) == sorted(map(str, table.collect()))


def test_rows_repeated_beyond_one_block_stay_complete(spark):
    one = _trips(spark, [_trip("a.csv")])
    many = one.crossJoin(spark.range(10_001)).drop("id").select(one.columns)
    assert deliveries.without_resent(many).count() == 10_001


def test_row_digests_are_short(spark):
    rows = _trips(spark, [_trip("a"), _trip("a", passengers=None), _trip("a", route=None), _trip("b")])
    digests = [r[0] for r in rows.select(deliveries._row_key(rows.columns[1:])).collect()]
    assert [len(d) for d in digests] == [16] * 4 and len({bytes(d) for d in digests}) == 3


def test_only_rows_of_several_files_are_compared_whole(spark, monkeypatch):
    compared, compare = [], deliveries._from_one_file
    monkeypatch.setattr(deliveries, "_from_one_file", lambda rows: compared.append(rows) or compare(rows))
    rows = [_trip("a"), _trip("b"), _trip("b"), *[_trip("a", passengers=n) for n in range(20, 30)], _trip("a", passengers=20)]
    kept = deliveries.without_resent(_trips(spark, rows))
    assert sorted((r.source_file, r.Passengers) for r in kept.collect()) == sorted(
        [("a", 20), *[("a", n) for n in range(20, 30)], ("b", 10), ("b", 10)])
    assert compared[0].count() == 3
