"""Reading a clock is the costliest step of most trip reports, so each of them must do it once for every row it reads."""

import datetime as dt

import pytest

from transitlake.functions.clock import PLAIN_CLOCK
from transitlake.operators import arrival_repair, journeys, timetable
from transitlake.schema import TRIP_SCHEMA

ROW = ("f.csv", dt.date(2024, 3, 5), "Bus", "B1", "08:00", "08:30", 10, "A", "B", 3)


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job,clocks", [
    (timetable.route_headways, 1),
    # Departures need one clock, arrivals both.
    (timetable.connection_waits, 3),
    (lambda trips: journeys.timed_connections(trips, 480), 2),
    # Trips are read three times: those that keep their clocks, those that need one, and those that give one.
    (arrival_repair.repair_arrivals, 6),
], ids=["headways", "waits", "journeys", "repair"])
def test_each_clock_is_read_once(spark, job, clocks):
    trips = spark.createDataFrame([ROW], TRIP_SCHEMA).repartition(2)
    assert 0 < _plan(job(trips)).count(PLAIN_CLOCK) <= clocks
