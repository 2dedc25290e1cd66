"""Best cuts of ordered values: days on which delays move, and delay classes fitted to each mode.

Both first reduce trips to one row per day or per distinct delay, so a group
has as many rows as the calendar has days, or as delays take values, whatever
the number of trips. The best cuts of such a short series follow from those of
its ends, which numpy works out group by group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions.labels import DELAY_LABELS
from transitlake.operators.occupancy import unified_mode

PENALTY = 10.0
MIN_DAYS = 7


def best_periods(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float, min_days: int) -> list[int]:
    """First days (by place) of the cheapest periods of a daily series.

    ``n``, ``total`` and ``squares`` are each day's number of values, their sum
    and the sum of their squares. Of equally cheap cuts the one with fewest
    periods is taken, then the one whose first differing period ends first.
    """
    days = len(n)
    # Values are taken from a whole number near their mean, which keeps sums of squares exact.
    centre = total.sum() // n.sum()
    squares = squares - 2 * centre * total + centre * centre * n
    total = total - centre * n
    cn, ct, cs = (np.concatenate([[0], np.cumsum(x)]) for x in (n, total, squares))
    variance = cs[-1] / cn[-1] - (ct[-1] / cn[-1]) ** 2
    step, even = penalty * variance, 1e-9 * (cs[-1] + 1.0)
    cost, periods, end = np.full(days + 1, np.inf), np.zeros(days + 1, np.int64), np.full(days + 1, days)
    cost[days] = 0
    for first in range(days - 1, -1, -1):
        ends = np.arange(first + min_days, days + 1)
        if first == 0:
            ends = np.union1d(ends, [days])
        if not len(ends):
            continue
        own = (cs[ends] - cs[first]) - (ct[ends] - ct[first]) ** 2 / (cn[ends] - cn[first])
        whole = own + cost[ends] + np.where(ends < days, step, 0)
        cheap = np.flatnonzero(whole <= whole.min() + even)
        fewest = cheap[periods[ends[cheap]] == periods[ends[cheap]].min()][0] if np.isfinite(whole.min()) else 0
        cost[first], end[first], periods[first] = whole[fewest], ends[fewest], periods[ends[fewest]] + 1
    starts = [0]
    while end[starts[-1]] < days:
        starts.append(int(end[starts[-1]]))
    return starts


def delay_shifts(trips: DataFrame, penalty: float = PENALTY, min_days: int = MIN_DAYS) -> DataFrame:
    """Periods of each route within which its delays keep one level.

    Periods cost the squared differences of their trips' delays from their
    mean, and every further one ``penalty`` times the variance of all the
    route's delays; the cheapest cut is taken. ``change`` is the step from the
    period before. A period has ``min_days`` days with trips at least, unless
    it is the only one.
    """
    delay = F.col("Delay").cast("long")
    daily = (trips.select(F.upper(F.trim("Route")).alias("Route"), "Date", delay.alias("_d")).na.drop()
             .groupBy("Route", "Date").agg(F.count(F.lit(1)).alias("n"), F.sum("_d").alias("total"), F.sum(F.col("_d") * F.col("_d")).alias("squares")))

    def cut(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("Date", ignore_index=True)
        starts = best_periods(*(days[c].to_numpy(np.int64) for c in ("n", "total", "squares")), penalty, min_days)
        last = [*starts[1:], len(days)]
        n, total = (np.add.reduceat(days[c].to_numpy(np.int64), starts) for c in ("n", "total"))
        mean = total / n
        return pd.DataFrame({
            "Route": days["Route"].iloc[0], "first_day": days["Date"].iloc[starts].to_numpy(), "last_day": days["Date"].iloc[[i - 1 for i in last]].to_numpy(),
            "trips": n, "mean_delay": mean, "change": [None, *np.diff(mean)]})

    return daily.groupBy("Route").applyInPandas(
        cut, "Route string, first_day date, last_day date, trips long, mean_delay double, change double")


def best_classes(values: np.ndarray, weights: np.ndarray, classes: int) -> list[int]:
    """First places of the classes that lie closest around their medians, for sorted distinct values.

    Of equally good splits, the one whose first class ends lowest is taken, then the second, and so on.
    """
    size = len(values)
    classes = min(classes, size)
    cw, cv = (np.concatenate([[0], np.cumsum(x)]) for x in (weights, weights * values))

    def spread(first: int, ends: np.ndarray) -> np.ndarray:
        middle = np.searchsorted(cw, cw[first] + (cw[ends] - cw[first] + 1) // 2, "left") - 1
        median = values[middle]
        below = median * (cw[middle + 1] - cw[first]) - (cv[middle + 1] - cv[first])
        return below + (cv[ends] - cv[middle + 1]) - median * (cw[ends] - cw[middle + 1])

    most = np.iinfo(np.int64).max // 4
    cost = np.full((classes + 1, size + 1), most)
    end = np.zeros((classes + 1, size + 1), np.int64)
    cost[0, size] = 0
    for k in range(1, classes + 1):
        for first in range(size - k, -1, -1):
            ends = np.arange(first + 1, size - k + 2)
            whole = spread(first, ends) + cost[k - 1, ends]
            cost[k, first], end[k, first] = whole.min(), ends[whole.argmin()]
    starts = [0]
    for k in range(classes, 1, -1):
        starts.append(int(end[k, starts[-1]]))
    return starts


def delay_classes(trips: DataFrame) -> DataFrame:
    """The delay categories with bounds that fit each transport mode's own delays."""
    counts = (trips.select(unified_mode("TransportType").alias("TransportType"), F.col("Delay").cast("long").alias("_d")).na.drop()
              .groupBy("TransportType", "_d").agg(F.count(F.lit(1)).alias("n")))

    def split(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_d", ignore_index=True)
        values, n = group["_d"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
        starts = best_classes(values, n, len(DELAY_LABELS))
        last = [i - 1 for i in [*starts[1:], len(values)]]
        return pd.DataFrame({"TransportType": group["TransportType"].iloc[0], "DelayCategory": DELAY_LABELS[:len(starts)],
                             "lowest": values[starts], "highest": values[last], "trips": np.add.reduceat(n, starts)})

    return counts.groupBy("TransportType").applyInPandas(
        split, "TransportType string, DelayCategory string, lowest int, highest int, trips long")
