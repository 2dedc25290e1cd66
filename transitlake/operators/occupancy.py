"""How many people travel in each minute.

A trip adds its passengers when it departs and takes them away when it
arrives. Trips that run past midnight are cut there, so every day can be
summed by itself. Changes are added up per minute before they are shuffled: a
task that builds a day's running sum has at most one row for each minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.clock import MINUTES_PER_DAY, clock_minutes, format_minutes

# More passengers than this is a typing error: no vehicle holds them.
MAX_LOAD = 2000


def unified_mode(mode: Column | str) -> Column:
    """A transport mode without surrounding spaces, in lower case but for its first letter."""
    name = F.trim(mode)
    return F.concat(F.upper(F.substring(name, 1, 1)), F.lower(F.substring(name, 2, 2**31 - 1)))


def passengers_on_board(trips: DataFrame, max_load: int = MAX_LOAD) -> DataFrame:
    """Trips and passengers on board per mode, date and minute (``HH:mm``), for minutes with any trip.

    A trip counts from its departure minute up to the one before its arrival.
    Trips without a date, with an unreadable clock, or with a load that is
    missing, negative or above ``max_load`` are left out.
    """
    usable = trips.select(
        unified_mode("TransportType").alias("TransportType"), "Date", clock_minutes("DepartureTime").alias("_dep"),
        clock_minutes("ArrivalTime").alias("_arr"), F.col("Passengers").cast("long").alias("_load"),
    ).where(F.col("Date").isNotNull() & F.col("_dep").isNotNull() & F.col("_arr").isNotNull() & F.col("_load").between(0, max_load))
    change = lambda date, minute, sign: F.struct(
        date.alias("Date"), minute.cast("int").alias("_from"), F.lit(sign).alias("_trips"), (F.col("_load") * sign).alias("_load"))
    today, tomorrow = F.col("Date"), F.date_add("Date", 1)
    changes = F.when(F.col("_arr") >= F.col("_dep"), F.array(change(today, F.col("_dep"), 1), change(today, F.col("_arr"), -1))).otherwise(
        F.array(change(today, F.col("_dep"), 1), change(tomorrow, F.lit(0), 1), change(tomorrow, F.col("_arr"), -1)))
    minutes = (usable.select("TransportType", F.explode(changes).alias("_c")).select("TransportType", "_c.*")
               .groupBy("TransportType", "Date", "_from").agg(F.sum("_trips").alias("_trips"), F.sum("_load").alias("_load")))
    day = Window.partitionBy("TransportType", "Date").orderBy("_from")
    running = minutes.select(
        "TransportType", "Date", "_from", F.sum("_trips").over(day).alias("trips"), F.sum("_load").over(day).alias("passengers"),
        (F.coalesce(F.lead("_from").over(day), F.lit(MINUTES_PER_DAY)) - 1).alias("_to"),
    ).where("trips > 0")
    return running.select("TransportType", "Date", F.explode(F.sequence("_from", "_to")).alias("_minute"), "trips", "passengers").select(
        "TransportType", "Date", format_minutes("_minute").alias("minute"), "trips", "passengers")
