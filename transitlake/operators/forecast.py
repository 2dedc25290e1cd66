"""How full each route will be, by day and hour, from past trips.

A route's load is its own level times the usual rise and fall over the day.
Where a route has past trips in an hour, their mean counts the more, the more
there are. All of this rests on one row per route and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import clock_minutes
from transitlake.operators.joins import materialize
from transitlake.operators.occupancy import MAX_LOAD

# A general expectation weighs as much as so many trips of one's own.
PRIOR_TRIPS = 20


def load_forecast(trips: DataFrame, cutoff: dt.date, max_load: int = MAX_LOAD, prior_trips: float = PRIOR_TRIPS) -> DataFrame:
    """``forecast`` and true ``mean_load`` per route, date and departure hour, for days from ``cutoff`` on.

    Forecasts use trips before ``cutoff`` only. Routes are compared without
    surrounding spaces and case. Trips without a date, route or readable
    departure, or with a load that is missing, negative or above ``max_load``,
    are left out. A route without past trips gets the usual load of the hour,
    and without any past trips all forecasts are 0.
    """
    hourly = materialize(trips.select(
        F.upper(F.trim("Route")).alias("Route"), "Date", F.floor(clock_minutes("DepartureTime") / 60).cast("int").alias("hour"),
        F.col("Passengers").cast("long").alias("_load"),
    ).where(F.col("Route").isNotNull() & F.col("Date").isNotNull() & F.col("hour").isNotNull() & F.col("_load").between(0, max_load))
        .groupBy("Route", "Date", "hour").agg(F.count(F.lit(1)).alias("trips"), F.sum("_load").alias("_load")))
    past = hourly.where(F.col("Date") < F.lit(cutoff)).groupBy("Route", "hour").agg(F.sum("trips").alias("_n"), F.sum("_load").alias("_sum"))
    total = past.agg(F.sum("_n").alias("n"), F.sum("_sum").alias("load")).first()
    usual = (total.load or 0) / (total.n or 1)

    # How the load of an hour compares with the whole day's: at most 24 rows.
    swing = F.broadcast(past.groupBy("hour").agg(((F.sum("_sum") + prior_trips * usual) / (F.sum("_n") + prior_trips)).alias("_hour_load"))
                        .select("hour", (F.col("_hour_load") / (usual or 1)).alias("_swing")))
    levels = past.join(swing, "hour").groupBy("Route").agg(
        ((F.sum("_sum") + prior_trips * usual) / (F.sum(F.col("_n") * F.col("_swing")) + prior_trips)).alias("_level"))
    ahead = hourly.where(F.col("Date") >= F.lit(cutoff)).join(swing, "hour", "left").join(levels, "Route", "left").join(past, ["Route", "hour"], "left")
    expected = F.coalesce("_level", F.lit(float(usual))) * F.coalesce("_swing", F.lit(1.0))
    own, n = F.coalesce("_sum", F.lit(0)), F.coalesce("_n", F.lit(0))
    return ahead.select("Route", "Date", "hour", "trips", (F.col("_load") / F.col("trips")).alias("mean_load"),
                        ((own + prior_trips * expected) / (n + prior_trips)).alias("forecast"))
