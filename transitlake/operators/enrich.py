"""Row-preserving enrichment of trip rows.

The chain is: normalise both clocks, repair unreadable arrivals, split the
service date into calendar parts, compute the travel time, categorise the
delay and compare each trip's load with the mean load of its own delivered
file. Every step but the last is a projection; the last joins a per-file
aggregate back (broadcast when small enough), so trip rows are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.functions import clock
from transitlake.functions.calendar import calendar_columns
from transitlake.functions.labels import DELAY_BOUNDS, DELAY_LABELS, above, bucket, peak_label
from transitlake.operators.joins import BROADCAST_ROW_LIMIT, join_lookup
from transitlake.schema import DERIVED_COLUMNS

_DEP_MIN = "_dep_minutes"
_ARR_MIN = "_arr_minutes"


def with_clock_minutes(df: DataFrame, departure: str = "DepartureTime", arrival: str = "ArrivalTime") -> DataFrame:
    """Add hidden minute columns for both clocks, computed once."""
    return clock.with_minutes(df, **{_DEP_MIN: departure, _ARR_MIN: arrival})


def normalize_clocks(df: DataFrame, columns: Sequence[str] = ("DepartureTime", "ArrivalTime"),
                     keep_unparsed: bool = True) -> DataFrame:
    """Rewrite clock columns as ``HH:mm``; unparsed text is kept (or nulled)."""
    hidden = {f"_m_{c}": clock.clock_minutes(c) for c in columns}
    out = df.withColumns(hidden).withColumns(
        {c: clock.normalize(c, F.col(f"_m_{c}"), keep_unparsed=keep_unparsed) for c in columns}
    )
    return out.drop(*hidden)


def repair_clock(df: DataFrame, column: str = "ArrivalTime", fallback: str = "00:00") -> DataFrame:
    """Normalise one clock and replace unreadable text with ``fallback``."""
    out = df.withColumn("_m_repair", clock.clock_minutes(column))
    return out.withColumn(column, clock.repair(column, F.col("_m_repair"), fallback)).drop("_m_repair")


def with_clock_validity(df: DataFrame) -> DataFrame:
    """Add ``departure_valid`` and ``arrival_valid``: strict ``HH:mm`` as stored."""
    return df.withColumns({
        "departure_valid": clock.is_valid("DepartureTime"),
        "arrival_valid": clock.is_valid("ArrivalTime"),
    })


def with_duration(df: DataFrame, name: str = "Duration") -> DataFrame:
    """Add travel time ``HH:mm`` from the parsed clocks, without repair."""
    return (
        with_clock_minutes(df)
        .withColumn(name, clock.duration(F.col(_DEP_MIN), F.col(_ARR_MIN)))
        .drop(_DEP_MIN, _ARR_MIN)
    )


def calendar_parts(df: DataFrame, column: str = "Date", drop: bool = True) -> DataFrame:
    """Add year, month, day and day_of_week from a date column, then drop it (exact name)."""
    out = df.withColumns(calendar_columns(column))
    if drop:
        out = out.drop(F.col(f"`{column}`")) if column in df.columns else out
    return out


def with_delay_category(df: DataFrame, column: str = "Delay", name: str = "DelayCategory",
                        bounds: Sequence[float] = DELAY_BOUNDS, labels: Sequence[str] = DELAY_LABELS,
                        null_label: str | None = None) -> DataFrame:
    """Add a delay category label (a null delay falls in the last category by default)."""
    return df.withColumn(name, bucket(column, bounds, labels, null_label))


def group_mean(df: DataFrame, column: str = "Passengers", by: str | Sequence[str] = "source_file",
               name: str = "mean_passengers") -> DataFrame:
    """Mean of non-null ``column`` per group (null when a group has none)."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*keys).agg(F.avg(column).alias(name))


def with_group_mean(df: DataFrame, column: str = "Passengers", by: str | Sequence[str] = "source_file",
                    name: str = "_group_mean", row_limit: int = BROADCAST_ROW_LIMIT,
                    mean_of: DataFrame | None = None) -> DataFrame:
    """Attach each row's group mean of ``column``; groups with a null key get a null mean.

    Means are taken over ``mean_of`` if it is given, else over ``df`` itself.
    """
    keys = [by] if isinstance(by, str) else list(by)
    means = group_mean((df if mean_of is None else mean_of).select(*keys, column), column, keys, name)
    return join_lookup(df, means, keys, "left", row_limit)


def peak_flag(df: DataFrame, column: str = "Passengers", by: str | Sequence[str] = "source_file",
              name: str = "HeureDePointe", row_limit: int = BROADCAST_ROW_LIMIT,
              mean_of: DataFrame | None = None) -> DataFrame:
    """Add a non-null boolean: load strictly above the mean load of its own file."""
    out = with_group_mean(df, column, by, "_group_mean", row_limit, mean_of)
    return out.withColumn(name, above(F.col(column), F.col("_group_mean"))).drop("_group_mean")


def peak_labels(df: DataFrame, column: str = "Passengers", by: str | Sequence[str] = "source_file",
                name: str = "HeureDePointe", row_limit: int = BROADCAST_ROW_LIMIT,
                mean_of: DataFrame | None = None) -> DataFrame:
    """Add 'peak' / 'off-peak': load strictly above the mean load of its own file."""
    out = with_group_mean(df, column, by, "_group_mean", row_limit, mean_of)
    return out.withColumn(name, peak_label(F.col(column), F.col("_group_mean"))).drop("_group_mean")


def enrich_trips(df: DataFrame, by: str | Sequence[str] = "source_file", repair: bool = True,
                 peak: str = "label", row_limit: int = BROADCAST_ROW_LIMIT,
                 mean_of: DataFrame | None = None, gather_by: str | None = None) -> DataFrame:
    """Clean and enrich trip rows; one output row per input row.

    ``repair`` turns unreadable arrivals into 00:00 (otherwise they become
    null). ``peak`` is ``"label"`` for 'peak' / 'off-peak' text or ``"flag"``
    for a boolean; ``mean_of`` holds the rows behind a file's mean load if these
    are more than ``df``. With ``gather_by``, rows are gathered by that column
    when they are smallest: with clocks as numbers and no derived columns.
    Columns other than the clocks and ``Date`` pass through, so extra delivered
    columns survive.
    """
    if peak not in ("label", "flag"):
        raise ValueError("peak must be 'label' or 'flag'")
    arrival_minutes = (
        clock.repaired_minutes("ArrivalTime", F.col(_ARR_MIN)) if repair else F.col(_ARR_MIN)
    )
    base = with_clock_minutes(df).withColumns({"DepartureTime": F.col(_DEP_MIN), "ArrivalTime": arrival_minutes}).drop(_DEP_MIN, _ARR_MIN)
    if gather_by is not None:
        base = base.hint("rebalance", gather_by)
    derived = base.withColumns({
        "DepartureTime": clock.format_minutes("DepartureTime"),
        "ArrivalTime": clock.format_minutes("ArrivalTime"),
        **calendar_columns("Date"),
        "Duration": clock.duration(F.col("DepartureTime"), F.col("ArrivalTime")),
        "DelayCategory": bucket("Delay"),
    })
    if "Date" in df.columns:
        derived = derived.drop(F.col("`Date`"))
    marked = (peak_flag if peak == "flag" else peak_labels)(derived, "Passengers", by, "HeureDePointe", row_limit, mean_of)
    others = [c for c in marked.columns if c not in DERIVED_COLUMNS]
    return marked.select(*others, *DERIVED_COLUMNS)
