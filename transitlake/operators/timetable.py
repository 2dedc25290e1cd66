"""How trips follow each other at a station: gaps within a route and waits between routes.

Both work on distinct departure minutes, of which a station has a bounded
number per day however many trip rows there are. Rows are therefore
aggregated before they are shuffled, and no task sorts a whole station.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import MINUTES_PER_DAY, with_minutes


def _route_name() -> Column:
    return F.upper(F.trim("Route"))


def route_headways(trips: DataFrame) -> DataFrame:
    """Mean and longest gap in minutes between departures of a route from a station within a day.

    Trips in the same minute are one departure. Rows without a date, route,
    departure station or readable departure clock are left out.
    """
    departures = with_minutes(trips, _minute="DepartureTime").select(
        _route_name().alias("Route"), "DepartureStation", "Date", "_minute"
    ).na.drop()
    days = departures.groupBy("Route", "DepartureStation", "Date").agg(
        F.array_sort(F.collect_set("_minute")).alias("_minutes"))
    gaps = F.zip_with(F.slice("_minutes", F.lit(2), F.size("_minutes")),
                      F.slice("_minutes", F.lit(1), F.size("_minutes") - 1), lambda later, earlier: later - earlier)
    per_day = days.select(
        "Route", "DepartureStation", F.size("_minutes").alias("_n"), F.array_max(gaps).alias("_longest"),
        (F.array_max("_minutes") - F.array_min("_minutes")).alias("_span"),
    )
    n_gaps = F.sum("_n") - F.count(F.lit(1))
    return per_day.groupBy("Route", "DepartureStation").agg(
        F.count(F.lit(1)).alias("service_days"),
        F.sum("_n").alias("departures"),
        F.when(n_gaps > 0, F.sum("_span") / F.nullif(n_gaps, F.lit(0))).alias("mean_gap"),
        F.max("_longest").alias("longest_gap"),
    )


def connection_waits(trips: DataFrame, max_wait: int = 60) -> DataFrame:
    """Per station and arriving route: arrivals, those with a connection, and their mean wait.

    A connection is a departure of another route from the same station, at
    most ``max_wait`` minutes after the arrival, across midnight too. Time is
    cut into stretches a little longer than that, so an arrival needs to look
    only at its own stretch and the next.
    """
    minute_of_day = F.unix_date("Date").cast("long") * MINUTES_PER_DAY
    width = max_wait + 1
    stretch = F.floor(F.col("_minute") / width)

    # The first and last route name of a minute tell whether any other route leaves then.
    departures = (
        with_minutes(trips, _dep="DepartureTime")
        .select(F.col("DepartureStation").alias("ArrivalStation"), _route_name().alias("Route"), (minute_of_day + F.col("_dep")).alias("_minute"))
        .na.drop().groupBy("ArrivalStation", "_minute").agg(F.min("Route").alias("first"), F.max("Route").alias("last"))
        .withColumn("_stretch", F.explode(F.array(stretch, stretch - 1)))
        .groupBy("ArrivalStation", "_stretch")
        .agg(F.collect_list(F.struct(F.col("_minute").alias("minute"), "first", "last")).alias("_departures"))
    )
    next_day = F.when(F.col("_arr") < F.col("_dep"), MINUTES_PER_DAY).otherwise(0)
    arrivals = (
        with_minutes(trips, _dep="DepartureTime", _arr="ArrivalTime").where("_dep is not null")
        .select("ArrivalStation", _route_name().alias("Route"), (minute_of_day + F.col("_arr") + next_day).alias("_minute"))
        .na.drop().groupBy("ArrivalStation", "Route", "_minute").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_stretch", stretch)
    )
    other = lambda d: (d["minute"] >= F.col("_minute")) & ((d["first"] != F.col("Route")) | (d["last"] != F.col("Route")))
    wait = F.array_min(F.transform(F.filter("_departures", other), lambda d: d["minute"])) - F.col("_minute")
    waits = arrivals.join(departures, ["ArrivalStation", "_stretch"], "left").withColumn("_wait", wait)
    connected = F.when(F.col("_wait") <= max_wait, F.col("_n"))
    return waits.groupBy("ArrivalStation", "Route").agg(
        F.sum("_n").alias("arrivals"),
        F.coalesce(F.sum(connected), F.lit(0)).alias("connected"),
        (F.sum(connected * F.col("_wait")) / F.sum(connected)).alias("mean_wait"),
    )
