"""Grouped reports over trip rows.

All reports are hash aggregations with partial (map-side) aggregation, so a
route or file holding a large share of the rows is reduced on every input
partition before the shuffle. Exact percentiles are computed from a
(group, value) histogram, never by collecting a group's values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import clock
from transitlake.functions.calendar import calendar_columns
from transitlake.functions.labels import delay_category
from transitlake.operators.enrich import peak_flag


def _keys(by: str | Sequence[str]) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def route_stats(df: DataFrame, by: str | Sequence[str] = "Route") -> DataFrame:
    """Mean delay, mean load and trip count per group (nulls form their own group).

    Means skip null values; the count includes every row.
    """
    keys = _keys(by)
    return df.groupBy(*keys).agg(
        F.avg("Delay").alias("RetardMoyen"),
        F.avg("Passengers").alias("NombrePassagersMoyen"),
        F.count(F.lit(1)).alias("NombreTotalVoyages"),
    )


def delay_stats(df: DataFrame, by: str | Sequence[str]) -> DataFrame:
    """mean_delay, mean_passengers and trips per group."""
    keys = _keys(by)
    return df.groupBy(*keys).agg(
        F.avg("Delay").alias("mean_delay"),
        F.avg("Passengers").alias("mean_passengers"),
        F.count(F.lit(1)).alias("trips"),
    )


def weekday_profile(df: DataFrame) -> DataFrame:
    """Delay, load and trips per weekday (Sunday = 1); a null date is its own group."""
    return delay_stats(df.withColumn("day_of_week", calendar_columns("Date")["day_of_week"]), "day_of_week")


def monthly_route_trend(df: DataFrame) -> DataFrame:
    """Delay, load and trips per year, month and route."""
    parts = calendar_columns("Date")
    out = delay_stats(df.withColumns({"year": parts["year"], "month": parts["month"]}), ["year", "month", "Route"])
    return out.select("year", "month", "Route", "mean_delay", "mean_passengers", "trips")


def delay_category_counts(df: DataFrame, by: str = "Route") -> DataFrame:
    """Trips per group and delay category (a null delay is 'Long Delay')."""
    return (
        df.withColumn("DelayCategory", delay_category("Delay"))
        .groupBy(by, "DelayCategory")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def peak_share(df: DataFrame, by: str = "Route") -> DataFrame:
    """Share of each group's trips whose load is above their own file's mean."""
    flagged = peak_flag(df.select(by, "source_file", "Passengers"))
    return (
        flagged.groupBy(by)
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if("HeureDePointe").alias("peak_trips"))
        .withColumn("peak_share", F.col("peak_trips") / F.col("trips"))
    )


def exact_percentiles(df: DataFrame, value: str, by: str | Sequence[str],
                      quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                      names: Sequence[str] = ("p50", "p90", "p99")) -> DataFrame:
    """Exact q-percentiles of non-null ``value`` per group.

    The q-percentile is the smallest value v with at least ceil(q * n) values
    <= v. Rows are first counted per (group, value); the running counts over
    that histogram locate each percentile, so no group is ever gathered whole.
    """
    keys = _keys(by)
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w_run = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    w_all = Window.partitionBy(*keys)
    ranked = hist.withColumns({"_cum": F.sum("_c").over(w_run), "n": F.sum("_c").over(w_all)})
    aggs = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.col("n") * F.lit(q)), F.col(value))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return ranked.groupBy(*keys).agg(F.first("n").alias("n"), *aggs)


def approx_percentiles(df: DataFrame, value: str, by: str | Sequence[str],
                       quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                       names: Sequence[str] = ("p50", "p90", "p99"), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of non-null ``value`` per group in one pass.

    Each returned value is an input value whose rank is within n / accuracy
    of the requested rank; ``n`` is exact.
    """
    keys = _keys(by)
    pct = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), pct.alias("_p")
    )
    return out.select(*keys, "n", *[F.col("_p")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct(df: DataFrame, value: str, by: str | Sequence[str], name: str = "distinct",
                    rsd: float = 0.01) -> DataFrame:
    """Trips and an estimate of distinct non-null ``value`` per group (never above the trips)."""
    keys = _keys(by)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(value, rsd).alias("_est")
    ).select(*keys, "trips", F.least(F.col("_est"), F.col("trips")).alias(name))


def approx_median(df: DataFrame, value: str, by: str | Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate median of non-null ``value`` per group (null when none)."""
    keys = _keys(by)
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, 0.5, accuracy).alias("median"),
    )


def with_clock_minutes_cols(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "_dep": clock.clock_minutes("DepartureTime"),
        "_arr": clock.clock_minutes("ArrivalTime"),
    })


def duration_stats(df: DataFrame, by: str | Sequence[str] = "Route") -> DataFrame:
    """Timed trips and min / max / mean travel minutes per group (untimed rows left out)."""
    keys = _keys(by)
    timed = with_clock_minutes_cols(df).withColumn("_d", clock.duration_minutes(F.col("_dep"), F.col("_arr")))
    return timed.where(F.col("_d").isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("timed_trips"),
        F.min("_d").cast("int").alias("min_minutes"),
        F.max("_d").cast("int").alias("max_minutes"),
        F.avg("_d").alias("mean_minutes"),
    )


def station_pair_stats(df: DataFrame) -> DataFrame:
    """Trips, timed trips, mean travel minutes and mean delay per station pair."""
    timed = with_clock_minutes_cols(df).withColumn("_d", clock.duration_minutes(F.col("_dep"), F.col("_arr")))
    return timed.groupBy("DepartureStation", "ArrivalStation").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("_d").alias("timed_trips"),
        F.avg("_d").alias("mean_minutes"),
        F.avg("Delay").alias("mean_delay"),
    )


def departure_station_load(df: DataFrame) -> DataFrame:
    """Trips, total and mean passengers per departure station."""
    return df.groupBy("DepartureStation").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("Passengers").cast("long")).alias("passengers"),
        F.avg("Passengers").alias("mean_passengers"),
    )


def hourly_departures(df: DataFrame, by: str = "Route") -> DataFrame:
    """Trips and mean load per group and departure hour (unreadable departures left out)."""
    hours = df.withColumn("hour", (clock.clock_minutes("DepartureTime") / 60).cast("int"))
    return hours.where(F.col("hour").isNotNull()).groupBy(by, "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("Passengers").alias("mean_passengers")
    )


def midnight_crossings(df: DataFrame) -> DataFrame:
    """Rows whose parsed arrival minute is earlier than their departure minute, with Duration."""
    cols = df.columns
    timed = with_clock_minutes_cols(df)
    return timed.where(F.col("_arr") < F.col("_dep")).select(
        *cols, clock.duration(F.col("_dep"), F.col("_arr")).alias("Duration")
    )


def cumulative_daily(df: DataFrame) -> DataFrame:
    """Trips and passengers per service day, with the running passenger total.

    The running total is a window over the daily rows only (one per date), so
    its single-partition sort handles a few hundred rows, not trips.
    """
    daily = df.where(F.col("Date").isNotNull()).groupBy("Date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum(F.col("Passengers").cast("long")), F.lit(0)).cast("long").alias("passengers"),
    )
    w = Window.orderBy("Date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_passengers", F.sum("passengers").over(w).cast("long"))


def top_by_count(df: DataFrame, key: str, n: int = 10, count_name: str = "trips") -> DataFrame:
    """The ``n`` non-null keys with the most rows, ties by key; ``position`` 1..n."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.col(count_name).desc(), F.col(key).asc()).limit(n)
    # The window runs over at most n rows.
    w = Window.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return top.withColumn("position", F.row_number().over(w).cast("int"))


def rank_within(df: DataFrame, group: Sequence[str], partition: str, metric: Column, metric_name: str,
                rank_name: str) -> DataFrame:
    """Aggregate ``metric`` per group and rank groups within ``partition``, highest first."""
    stats = df.groupBy(*group).agg(metric.alias(metric_name), F.count(F.lit(1)).alias("trips"))
    stats = stats.where(F.col(metric_name).isNotNull())
    # The window runs over one row per group, not over trips.
    w = Window.partitionBy(partition).orderBy(F.col(metric_name).desc())
    return stats.withColumn(rank_name, F.rank().over(w).cast("int"))
