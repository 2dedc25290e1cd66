"""Earliest arrivals over timed connections, with changes on the way.

The search goes in rounds: stations reached earlier than known so far pass
that on over all trips that leave from them afterwards. A round handles all
days at once. It sends the few stations that got better to the connections,
which stay where they are, and gets the best new time of each station back.
There are as many rounds as the longest best journey has trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import MINUTES_PER_DAY, duration_minutes, with_minutes
from transitlake.operators.joins import BROADCAST_ROW_LIMIT, join_lookup, materialize


def busiest_station(trips: DataFrame) -> str | None:
    """The departure station with most trips; of equally busy ones the first by name."""
    counts = trips.where("DepartureStation is not null").groupBy("DepartureStation").count()
    first = counts.orderBy(F.desc("count"), "DepartureStation").first()
    return first and first.DepartureStation


def timed_connections(trips: DataFrame, start: int) -> DataFrame:
    """Fastest connection per day, pair of stations and departure minute.

    Minutes count from ``start`` on ``Date``; what leaves earlier belongs to
    the day before, if that has trips too.
    """
    usable = with_minutes(trips, _dep="DepartureTime", _arr="ArrivalTime").select(
        "Date", "DepartureStation", "ArrivalStation", "_dep", "_arr").na.drop()
    travel = duration_minutes(F.col("_dep"), F.col("_arr"))
    leaves = F.pmod(F.col("_dep") - start, F.lit(MINUTES_PER_DAY))
    fastest = usable.groupBy(
        F.when(F.col("_dep") >= start, F.col("Date")).otherwise(F.date_sub("Date", 1)).alias("day"),
        F.col("DepartureStation").alias("station"), F.col("ArrivalStation").alias("to"), leaves.alias("leaves"),
    ).agg(F.min(leaves + travel).cast("int").alias("arrives"))
    days = usable.select(F.col("Date").alias("day")).distinct()
    return join_lookup(fastest, days, "day", "left_semi")


def earliest_arrivals(trips: DataFrame, origin: str | None = None, start: int = 480) -> DataFrame:
    """Per date and station, minutes from ``start`` until somebody who then is at ``origin`` can be there.

    ``start`` is a minute of the day; ``origin`` is the busiest station unless
    given. Trips can be taken that leave less than 24 hours after ``start``, in
    the minute of getting to their station or later. Stations out of reach, and
    the origin itself, have no row.
    """
    origin = busiest_station(trips) if origin is None else origin
    connections = materialize(timed_connections(trips, start))
    best = connections.select("day").distinct().select("day", F.lit(origin).cast("string").alias("station"), F.lit(0).alias("minutes"))
    best = better = materialize(best)
    while n := better.count():
        # At most one row per day and station.
        sent = F.broadcast(better) if n <= BROADCAST_ROW_LIMIT else better
        reached = (connections.join(sent, ["day", "station"]).where("leaves >= minutes")
                   .groupBy("day", F.col("to").alias("station")).agg(F.min("arrives").alias("minutes")))
        both = reached.withColumn("_new", F.lit(True)).union(best.withColumn("_new", F.lit(False)))
        earlier = F.min(F.when(~F.col("_new"), F.col("minutes")))
        best = materialize(both.groupBy("day", "station").agg(
            F.min("minutes").alias("minutes"), (earlier.isNull() | (F.min("minutes") < earlier)).alias("_better")))
        better, best = best.where("_better").drop("_better"), best.drop("_better")
    return best.where(~F.col("station").eqNullSafe(F.lit(origin))).select(F.col("day").alias("Date"), "station", "minutes")
