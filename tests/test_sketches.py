"""Approximate reports checked against exact ranks and counts computed in DuckDB."""

import math
from collections import defaultdict

import duckdb
import pytest

from transitlake.plans import trip_reports as tr


def _values(root, key, value):
    out = defaultdict(list)
    for k, v in duckdb.sql(f"SELECT {key}, {value} FROM '{root}/trip_log.parquet' WHERE {value} IS NOT NULL").fetchall():
        out[k].append(v)
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(sorted_vals, got, q):
    n = len(sorted_vals)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_vals) if v == got]
    return bool(positions) and min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_delay_quantiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _values(root, "Route", "Delay")
    rows = tr.approx_delay_quantiles_by_route(spark, root).collect()
    assert {r.Route for r in rows} == set(exact)
    for r in rows:
        vals = exact[r.Route]
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, got, q), (r.Route, q, got)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_median_passengers_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    exact = _values(root, "source_file", "Passengers")
    files = {f for (f,) in duckdb.sql(f"SELECT DISTINCT source_file FROM '{root}/trip_log.parquet'").fetchall()}
    rows = tr.approx_median_passengers_by_file(spark, root).collect()
    assert {r.source_file for r in rows} == files
    for r in rows:
        vals = exact.get(r.source_file, [])
        assert r.n == len(vals)
        if not vals:
            assert r.median is None
        else:
            assert _rank_ok(vals, r.median, 0.5)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_stations_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    exact = dict(((r, (t, s)) for r, t, s in duckdb.sql(
        f"SELECT Route, count(*), count(DISTINCT DepartureStation) FROM '{root}/trip_log.parquet' GROUP BY Route"
    ).fetchall()))
    rows = tr.approx_distinct_stations_by_route(spark, root).collect()
    assert {r.Route for r in rows} == set(exact)
    close = 0
    for r in rows:
        trips, stations = exact[r.Route]
        assert r.trips == trips and r.stations <= r.trips
        close += abs(r.stations - stations) <= round(0.05 * stations)
    assert close >= 0.95 * len(rows)
