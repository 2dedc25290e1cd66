"""Reports on the network: reference SQL on stored tables, plain searches on small made-up trips."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from transitlake.operators import arrival_repair, forecast, journeys, occupancy, patterns, segments
from transitlake.schema import TRIP_SCHEMA
DAY = dt.date(2024, 3, 5)


def _clock(minute):
    return f"{minute // 60 % 24:02d}:{minute % 60:02d}"


def _trip(departure, arrival, day=DAY, route="B1", start="A", end="B", passengers=10, delay=3, name="f_trips_20240305.csv", kind="Bus"):
    return name, day, kind, route, departure, arrival, passengers, start, end, delay


def _trips(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def test_repairs_by_hand(spark):
    rows = [
        _trip("08:00", "08:30"), _trip("09:00", "09:50"), _trip("09:20", "09:40"),
        _trip("08:10", "n/a"), _trip("09:10", "--:--"), _trip("23:50", " 24:10 "), _trip("23:50", "47:00"), _trip("12:00", "24:10:00", route="b1 "),
        _trip("08:10", "n/a", end="C"), _trip("bad", "n/a"), _trip("08:00", None), _trip("08:10", "", day=None), _trip("7:05", "07:15:59", route=None),
    ]
    found = {(r.DepartureTime, r.ArrivalTime, r.repair) for r in arrival_repair.repair_arrivals(_trips(spark, rows)).collect()}
    assert found == {
        ("08:00", "08:30", "none"), ("09:00", "09:50", "none"), ("09:20", "09:40", "none"), ("7:05", "07:15", "none"), ("08:00", None, "none"),
        ("08:10", "08:40", "timetable"), ("09:10", "09:30", "timetable"),  # both neighbours are 10 minutes away: the faster one
        ("23:50", "00:10", "unwrapped"), ("23:50", "00:10", "timetable"), ("12:00", "12:20", "timetable"),
        ("08:10", "00:00", "default"), ("bad", "00:00", "default"),
    }


def test_hidden_clocks_are_repaired_far_better_than_by_midnight(spark):
    rng = random.Random(3)
    rows, hidden = [], {}
    for i in range(2000):
        line, a = rng.randrange(6), rng.randrange(300, 1430)
        # Each line takes its own time, longer in the morning.
        true = a + 15 + 12 * line + 10 * (420 < a < 540) + rng.randrange(4)
        if rng.random() < 0.05:
            hidden[i] = true % 1440
        rows.append(_trip(_clock(a), "?" if i in hidden else _clock(true), day=DAY + dt.timedelta(rng.randrange(20)), route=f"L{line}", passengers=i))
    off = {"timetable": [], "midnight": []}
    for r in arrival_repair.repair_arrivals(_trips(spark, rows)).where("repair <> 'none'").collect():
        assert r.repair == "timetable"
        for kind, minute in (("timetable", int(r.ArrivalTime[:2]) * 60 + int(r.ArrivalTime[3:])), ("midnight", 0)):
            off[kind].append(min((minute - hidden[r.Passengers]) % 1440, (hidden[r.Passengers] - minute) % 1440))
    assert len(off["midnight"]) == len(hidden) > 50
    assert sum(off["timetable"]) < sum(off["midnight"]) / 50


def test_passenger_minutes_add_up(spark):
    rng = random.Random(2)
    rows = [_trip(_clock(a := rng.randrange(1440)), _clock(a + rng.choice([0, 1, 30, 700, 1439])), passengers=rng.choice([0, 5, 40, -1, 9999, None]),
                  kind=rng.choice(["Bus", "bus ", None, "TRAM"])) for _ in range(300)]
    wanted = {}
    for _, day, kind, _, dep, arr, load, *_ in rows:
        if load is not None and 0 <= load <= 2000:
            a, b = (int(t[:2]) * 60 + int(t[3:]) for t in (dep, arr))
            for minute in range(a, b + 1440 * (b < a)):
                key = kind and kind.strip().capitalize(), day + dt.timedelta(minute // 1440), _clock(minute)
                n, total = wanted.get(key, (0, 0))
                wanted[key] = n + 1, total + load
    found = occupancy.passengers_on_board(_trips(spark, rows)).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == wanted and len(found) == len(wanted)


def test_journeys_equal_a_plain_search(spark):
    rng = random.Random(8)
    stations = "ABCDEFGH"
    rows = [_trip(_clock(a := rng.randrange(1440)), _clock(a + rng.choice([0, 5, 60, 400])), day=DAY + dt.timedelta(rng.randrange(4)),
                  start=rng.choice(stations), end=rng.choice(stations)) for _ in range(160)]
    wanted = {}
    for day in {r[1] for r in rows}:
        best, changed = {"A": 0}, True
        while changed:
            changed = False
            for _, own, _, _, dep, arr, _, start, end, _ in rows:
                a, b = (int(t[:2]) * 60 + int(t[3:]) for t in (dep, arr))
                leaves = (own - day).days * 1440 + a - 480
                arrives = leaves + (b - a) % 1440
                if 0 <= leaves < 1440 and leaves >= best.get(start, 9999) and arrives < best.get(end, 9999):
                    best[end], changed = arrives, True
        wanted |= {(day, s): m for s, m in best.items() if s != "A"}
    found = journeys.earliest_arrivals(_trips(spark, rows), "A").collect()
    assert {(r.Date, r.station): r.minutes for r in found} == wanted and len(found) == len(wanted)
    assert journeys.earliest_arrivals(_trips(spark, [])).count() == 0


def _cost(values):
    flat = np.concatenate(values).astype(float)
    return ((flat - flat.mean()) ** 2).sum()


def test_periods_equal_the_best_of_all_cuts():
    rng = random.Random(5)
    for _ in range(30):
        n_days, level = rng.randrange(1, 11), rng.choice([0, 8])
        days = [[rng.randrange(4) + (level if d > 4 else 0) for _ in range(rng.randrange(1, 4))] for d in range(n_days)]
        step = 1.5 * np.concatenate(days).astype(float).var()
        cuts = []
        for k in range(n_days):
            for inner in itertools.combinations(range(1, n_days), k):
                starts = [0, *inner]
                ends = [*inner, n_days]
                if k == 0 or min(b - a for a, b in zip(starts, ends)) >= 3:
                    cuts.append((round(sum(_cost(days[a:b]) for a, b in zip(starts, ends)) + k * step, 7), k, ends, starts))
        n, total, squares = (np.array([f(d) for d in days]) for f in (len, sum, lambda d: sum(x * x for x in d)))
        assert segments.best_periods(n, total, squares, 1.5, 3) == min(cuts)[3]
        assert segments.best_periods(n, total + 500 * n, squares + 1000 * total + 250000 * n, 1.5, 3) == min(cuts)[3]


def test_a_planted_shift_is_found(spark):
    rng = random.Random(1)
    rows = [_trip("08:00", "08:30", day=DAY + dt.timedelta(d), delay=rng.randrange(5) + (12 if 20 <= d < 45 else 0), route=rng.choice(["b1", "B1 "]))
            for d in range(60) for _ in range(20)]
    found = segments.delay_shifts(_trips(spark, rows)).orderBy("first_day").collect()
    assert [(r.Route, (r.first_day - DAY).days, (r.last_day - DAY).days, r.trips) for r in found] == [("B1", 0, 19, 400), ("B1", 20, 44, 500), ("B1", 45, 59, 300)]
    assert found[0].change is None and 11 < found[1].change < 13 and -13 < found[2].change < -11


def test_classes_equal_the_best_of_all_bounds():
    rng = random.Random(6)
    for _ in range(40):
        values = sorted(rng.sample(range(-5, 60), rng.randrange(1, 10)))
        weights = [rng.randrange(1, 5) for _ in values]
        spread = lambda a, b: min(sum(w * abs(v - m) for v, w in zip(values[a:b], weights[a:b])) for m in values[a:b])
        k = min(4, len(values))
        cuts = [[0, *inner] for inner in itertools.combinations(range(1, len(values)), k - 1)]
        best = min(cuts, key=lambda s: (sum(spread(a, b) for a, b in zip(s, [*s[1:], len(values)])), s))
        assert segments.best_classes(np.array(values), np.array(weights), 4) == best


def test_delay_classes_by_hand(spark):
    rows = [_trip("08:00", "08:30", delay=d, kind=k) for k, ds in (("Bus", [0, 1, 0, 20, 21, 50, 300]), ("tram ", [5, 5, 9]), ("TRAM", [None])) for d in ds]
    found = {tuple(r) for r in segments.delay_classes(_trips(spark, rows)).collect()}
    assert found == {("Bus", "No Delay", 0, 1, 3), ("Bus", "Short Delay", 20, 21, 2), ("Bus", "Medium Delay", 50, 50, 1), ("Bus", "Long Delay", 300, 300, 1),
                     ("Tram", "No Delay", 5, 5, 2), ("Tram", "Short Delay", 9, 9, 1)}


def test_patterns_without_bad_rows_are_empty(spark):
    assert patterns.bad_clock_patterns(_trips(spark, [_trip("08:00", "08:30")])).count() == 0
    assert patterns.bad_clock_patterns(_trips(spark, [])).count() == 0


def _brute_rules(trips, max_share=0.1):
    """Every rule of one or two columns, counted one by one."""
    trips, found = {t[1:] for t in trips}, {}
    for size in (1, 2):
        for fixed_by in itertools.combinations(range(9), size):
            for fixed in set(range(9)) - set(fixed_by):
                if any(((c,), fixed) in found for c in fixed_by if size == 2):
                    continue
                groups = defaultdict(Counter)
                for t in trips:
                    if None not in (key := tuple(t[c] for c in fixed_by)) and t[fixed] is not None:
                        groups[key][t[fixed]] += 1
                groups = [g for g in groups.values() if g.total() > 1]
                values = sum(groups, Counter())
                broken, chance = sum(g.total() - max(g.values()) for g in groups), values.total() - max(values.values(), default=0)
                if chance > 0 and broken <= max_share * chance:
                    found[fixed_by, fixed] = values.total(), broken, chance
    name = TRIP_SCHEMA.names[1:].__getitem__
    return {(tuple(map(name, a)), name(b), *counts) for (a, b), counts in found.items()}


def test_forecasts_by_hand(spark):
    early, late = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    past = [_trip("08:00", "", day=early, passengers=60), _trip("8:59", "", day=early, passengers=20, route=" b1"), _trip("08:10", "", day=early, passengers=9999)]
    ahead = [_trip("08:30", "", day=late, passengers=p) for p in (10, 30)] + [_trip("09:00", "", day=late, passengers=7, route="new"), _trip("n/a", "", day=late)]
    read = lambda rows: {tuple(r) for r in forecast.load_forecast(_trips(spark, rows), late).collect()}
    assert read(past + ahead) == {("B1", late, 8, 2, 20.0, 40.0), ("NEW", late, 9, 1, 7.0, 40.0)}
    assert read(ahead) == {("B1", late, 8, 2, 20.0, 0.0), ("NEW", late, 9, 1, 7.0, 0.0)}
    assert read([]) == set()
