"""Repairing unreadable arrival clocks from what comparable trips needed.

A trip with a readable departure gets the travel time of the nearest trip, in
time, of its route between the same stations. Reference trips are first
reduced to one row per minute, so the search, one window over each route and
pair of stations, meets at most the minutes of the period however many trips
there are. Only trips that need a reference are joined with what it finds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import MINUTES_PER_DAY, duration_minutes, format_minutes, with_minutes

# A clock that runs on after midnight, such as 24:10 or 25:03:00.
UNWRAPPED_CLOCK = r"^(2[4-9]|3[0-9]|4[0-7]):[0-5][0-9](:[0-5][0-9])?\z"
# The longest trip for which an unwrapped clock is believed.
MAX_UNWRAPPED_MINUTES = 240

_LINE = ["_route", "DepartureStation", "ArrivalStation"]


def _nearest_travel_times(parsed: DataFrame) -> DataFrame:
    """Travel time of the nearest reference trip for each line and minute at which one is wanted."""
    usable = parsed.where(F.col("_moment").isNotNull() & F.greatest(*[F.col(c).isNull() for c in _LINE]).eqNullSafe(False))
    travel = duration_minutes(F.col("_dep"), F.col("_arr"))
    minutes = usable.where(F.col("_arr").isNotNull() | F.col("_wanted")).groupBy(*_LINE, "_moment").agg(
        F.min(travel).alias("_travel"), F.max("_wanted").alias("_wanted"))
    known = F.when(F.col("_travel").isNotNull(), F.struct(F.col("_moment").alias("at"), F.col("_travel").alias("travel")))
    order = Window.partitionBy(*_LINE).orderBy("_moment")
    around = minutes.withColumns({
        "_before": F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_after": F.last(known, ignorenulls=True).over(
            Window.partitionBy(*_LINE).orderBy(F.desc("_moment")).rowsBetween(Window.unboundedPreceding, 0)),
    }).where("_wanted")
    candidate = lambda c: F.when(F.col(c).isNotNull(), F.struct(F.abs(F.col(c)["at"] - F.col("_moment")), F.col(c)["travel"].alias("travel")))
    nearest = F.least(candidate("_before"), candidate("_after"))
    return around.select(*_LINE, "_moment", nearest["travel"].alias("_found"))


def repair_arrivals(trips: DataFrame) -> DataFrame:
    """All trips with ``ArrivalTime`` as ``HH:mm`` and ``repair``, the way in which it was found.

    ``none``: it was readable, or null and stays so. ``unwrapped``: it ran on
    after midnight. ``timetable``: from the nearest trip of the route between
    the same stations; of equally near ones the fastest counts. ``default``:
    ``00:00``, as nothing better is known. Other columns don't change.
    """
    text = F.trim("ArrivalTime")
    running_on = F.when(text.rlike(UNWRAPPED_CLOCK), F.substring(text, 1, 2).try_cast("int") * 60 + F.substring(text, 4, 2).try_cast("int"))
    # Arrivals are read first, so the search for unreadable ones reads no other trip's departure.
    parsed = with_minutes(with_minutes(trips, _arr="ArrivalTime"), _dep="DepartureTime").withColumns({
        "_route": F.upper(F.trim("Route")), "_late": running_on,
    }).withColumn("_moment", F.unix_date("Date").cast("long") * MINUTES_PER_DAY + F.col("_dep"))
    unwrapped = F.coalesce((F.col("_late") - F.col("_dep")).between(0, MAX_UNWRAPPED_MINUTES), F.lit(False))
    parsed = parsed.withColumn("_wanted", F.col("ArrivalTime").isNotNull() & F.col("_arr").isNull() & ~unwrapped)

    def result(rows: DataFrame, minutes: Column, repair: Column) -> DataFrame:
        return rows.withColumns({"ArrivalTime": format_minutes(minutes), "repair": repair}).select(*trips.columns, "repair")

    settled = result(parsed.where("not _wanted"), F.coalesce("_arr", F.col("_late") - MINUTES_PER_DAY),
                     F.when(F.col("_arr").isNull() & F.col("ArrivalTime").isNotNull(), "unwrapped").otherwise("none"))
    searched = parsed.where("_wanted").join(_nearest_travel_times(parsed), [*_LINE, "_moment"], "left")
    arrival = (F.col("_dep") + F.col("_found")) % MINUTES_PER_DAY
    return settled.union(result(searched, F.coalesce(arrival, F.lit(0)), F.when(arrival.isNull(), "default").otherwise("timetable")))
