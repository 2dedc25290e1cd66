"""What trips with unreadable clocks have in common.

A combination can only hold a given share of the bad rows if there are few
such combinations, at most one over that share for each choice of properties.
They are found among the bad rows alone, which are few, and sent to all rows,
which are counted once per combination of all properties before that.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.clock import is_unreadable
from transitlake.operators.files import feed_and_day
from transitlake.operators.joins import materialize
from transitlake.operators.occupancy import unified_mode

PROPERTIES = ["feed", "TransportType", "Route", "DepartureStation"]


def _patterns(properties: list[str]) -> Column:
    """All choices of one or more properties of a row, null for those not chosen; missing properties are never chosen."""
    choices = [chosen for size in range(1, len(properties) + 1) for chosen in combinations(properties, size)]
    whole = lambda chosen: F.struct(*[(F.col(p) if p in chosen else F.lit(None).cast("string")).alias(p) for p in properties])
    known = lambda chosen: F.greatest(F.lit(False), *[F.col(p).isNull() for p in chosen])
    return F.explode(F.array_compact(F.array(*[F.when(~known(c), whole(c)) for c in choices])))


def bad_clock_patterns(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Feeds, modes, routes, stations and their combinations that at least ``min_share`` of all bad rows fit.

    A row is bad if one of its clocks can't be read. ``trips`` and ``bad`` count
    the rows that fit a pattern, ``lift`` says how many times more often they
    are bad than all rows are. A property that is null in the result is open.
    """
    some = lambda c: F.nullif(c, F.lit(""))
    bad = is_unreadable("DepartureTime") | is_unreadable("ArrivalTime")
    kinds = materialize(trips.select(
        some(feed_and_day(F.col("source_file"))[0]).alias("feed"), some(unified_mode("TransportType")).alias("TransportType"),
        some(F.upper(F.trim("Route"))).alias("Route"), some(F.col("DepartureStation")).alias("DepartureStation"), bad.cast("long").alias("_bad"),
    ).groupBy(*PROPERTIES).agg(F.count(F.lit(1)).alias("trips"), F.sum("_bad").alias("bad")))
    total = kinds.agg(F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")).first()
    spread = lambda rows: rows.select(_patterns(PROPERTIES).alias("_p"), "trips", "bad")
    common = (spread(kinds.where("bad > 0")).groupBy("_p").agg(F.sum("bad").alias("_n"))
              .where((F.col("_n") > 0) & (F.col("_n") >= min_share * total.bad)).select("_p"))
    # At most 15 / min_share rows.
    fitting = spread(kinds).join(F.broadcast(common), "_p") if min_share > 0 else spread(kinds).join(common, "_p")
    counts = fitting.groupBy("_p").agg(F.sum("trips").alias("trips"), F.sum("bad").alias("bad"))
    lift = F.col("bad") / F.col("trips") / F.lit(total.bad / max(total.trips, 1))
    return counts.select("_p.*", "trips", "bad", lift.alias("lift"))
