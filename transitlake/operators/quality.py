"""Data-quality reports over raw trip rows: nulls, bad clocks, repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import clock
from transitlake.operators.files import service_day


def null_counts(columns: Sequence[str]) -> list:
    return [F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(c) for c in columns]


def null_profile(df: DataFrame) -> DataFrame:
    """One row: for every column, how many rows hold null (zeros for an empty table)."""
    return df.agg(*null_counts(df.columns))


def null_profile_by(df: DataFrame, by: str = "source_file") -> DataFrame:
    """Per group: its row count and, for every other column, how many rows hold null."""
    others = [c for c in df.columns if c != by]
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), *null_counts(others))


def invalid_clock_rows(df: DataFrame, columns: Sequence[str] = ("DepartureTime", "ArrivalTime")) -> DataFrame:
    """Rows where any clock is present but unreadable, clocks shown normalised where they parse.

    A report only: the trip table itself is not filtered. A null clock alone
    never selects a row.
    """
    minutes = {c: clock.clock_minutes(c) for c in columns}
    hidden = {f"_m_{c}": m for c, m in minutes.items()}
    marked = df.withColumns(hidden)
    bad = None
    for c in columns:
        cond = clock.is_unreadable(c, F.col(f"_m_{c}"))
        bad = cond if bad is None else (bad | cond)
    shown = {c: clock.normalize(c, F.col(f"_m_{c}"), keep_unparsed=True) for c in columns}
    return marked.where(bad).withColumns(shown).drop(*hidden)


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Each distinct row content occurring more than once, with its number of copies.

    Nulls compare equal. Partial aggregation collapses repeats before the
    shuffle, so a heavily repeated row does not skew one task.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def clock_format_census(df: DataFrame, columns: Sequence[str] = ("DepartureTime", "ArrivalTime")) -> DataFrame:
    """Count stored clock values by text shape per clock column."""
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), clock.clock_format(c).alias("format")) for c in columns
    ])
    return (
        df.select(F.inline(pairs))
        .groupBy("column_name", "format")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def file_quality_summary(df: DataFrame, by: str = "source_file") -> DataFrame:
    """One quality line per delivered file.

    rows; bad_departures / bad_arrivals (present but unreadable clocks);
    null_passengers; null_delay; late_rows (a non-null Date earlier than the
    file's most frequent Date, ties going to the later date); repeated_rows
    (rows minus distinct rows); mean_passengers. Rows are read and shuffled
    once, as distinct rows with their number of copies; the rest runs over one
    row per file and date.
    """
    n = F.col("_copies")
    total = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    distinct = df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_copies"))
    per_day = distinct.groupBy(by, "Date").agg(
        F.sum(n).alias("rows"),
        total(clock.is_unreadable("DepartureTime")).alias("bad_departures"),
        total(clock.is_unreadable("ArrivalTime")).alias("bad_arrivals"),
        total(F.col("Passengers").isNull()).alias("null_passengers"),
        total(F.col("Delay").isNull()).alias("null_delay"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(F.col("Passengers") * n).alias("_passengers"),
    )
    # The largest (count, date) pair is the most frequent date, ties to the later one.
    dated = F.when(F.col("Date").isNotNull(), F.struct("rows", "Date"))
    days = per_day.withColumn("_mode", F.max(dated).over(Window.partitionBy(by))["Date"])
    counts = ("bad_departures", "bad_arrivals", "null_passengers", "null_delay")
    return days.groupBy(by).agg(
        F.sum("rows").alias("rows"),
        *[F.sum(c).alias(c) for c in counts],
        F.sum(F.when(F.col("Date") < F.col("_mode"), F.col("rows")).otherwise(0)).alias("late_rows"),
        F.sum("repeated_rows").alias("repeated_rows"),
        (F.sum("_passengers") / F.nullif(F.sum(F.col("rows") - F.col("null_passengers")), F.lit(0))).alias("mean_passengers"),
    )


def name_variants(df: DataFrame, column: str = "Route") -> DataFrame:
    """Values that differ only by case or surrounding spaces, with their trips.

    Counts are taken per exact value first; the grouping by the folded key
    then runs over one row per distinct value, never over trips.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("trips"))
    keyed = counts.withColumn("name_key", F.lower(F.trim(F.col(column))))
    w = Window.partitionBy("name_key")
    return (
        keyed.withColumn("variants", F.count(F.lit(1)).over(w))
        .where(F.col("variants") > 1)
        .select("name_key", column, "trips", "variants")
    )


def late_rows_by_file(df: DataFrame) -> DataFrame:
    """Trips whose Date lies before their file's service day (from the file name), per days late."""
    days = df.withColumn("file_day", service_day(F.col("source_file")))
    late = days.where(F.col("Date") < F.col("file_day"))
    return late.groupBy("source_file", "file_day", F.datediff("file_day", "Date").cast("int").alias("days_late")).agg(
        F.count(F.lit(1)).alias("trips")
    )
