"""Trips that were delivered twice, and routes that a delivery lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.operators.files import with_feed_day
from transitlake.operators.joins import join_lookup, materialize
from transitlake.schema import TRIP_COLUMNS, TRIP_FIELDS

# Copies of one row that are written out from one row at a time.
_COPIES_AT_ONCE = 10_000
# Most row digests that are broadcast; they are much shorter than the rows of other lookups.
_DIGEST_LIMIT = 2_000_000


def _row_key(fields: list[str]) -> Column:
    """A digest of a row's content, 16 bytes long: nulls are equal to each other, text counts exactly."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256)), 1, 16)


def resent_deliveries(trips: DataFrame) -> DataFrame:
    """Per file: its rows, the other file that shares most rows with it, how many, and if both are equal.

    Row order plays no part. Files with equal contents are found by a digest
    of the whole file, so a delivery that is sent many times costs one row per
    file; only one of them is compared with files of other contents, row by row.
    """
    content = trips.groupBy("source_file", _row_key(TRIP_FIELDS).alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    content = materialize(content)
    digest = [F.bit_xor(F.xxhash64("_row", "_n")).alias("_a"), F.bit_xor(F.xxhash64("_n", "_row")).alias("_b")]
    files = content.groupBy("source_file").agg(F.sum("_n").alias("rows"), *digest)
    alike = Window.partitionBy("rows", "_a", "_b").orderBy("source_file")
    files = materialize(files.select(
        "source_file", "rows", F.row_number().over(alike).alias("_place"),
        F.first("source_file").over(alike).alias("_first"), F.lead("source_file").over(alike).alias("_next"),
    ))
    copies = files.where("_place > 1 or _next is not null").select(
        "source_file", "rows", F.when(F.col("_place") > 1, F.col("_first")).otherwise(F.col("_next")).alias("closest_file"),
        F.col("rows").alias("shared_rows"), F.lit(True).alias("full_copy"),
    )

    # One file stands for all of equal contents: it has the smallest name, which also wins ties.
    firsts = join_lookup(content, files.where("_place = 1").select(
        "source_file", "rows", F.col("_next").isNull().alias("_single")), "source_file", "inner")
    several = firsts.groupBy("_row").agg(F.count(F.lit(1)).alias("_files")).where("_files > 1").select("_row")
    shared = materialize(firsts.join(several, "_row", "left_semi"))
    mine = shared.where("_single").select("_row", "source_file", F.col("_n").alias("_mine"))
    theirs = shared.select("_row", F.col("source_file").alias("_other"), F.col("_n").alias("_theirs"), F.col("rows").alias("_rows"))
    pairs = mine.join(theirs, "_row").where("source_file <> _other").groupBy("source_file", "_other", "_rows").agg(
        F.sum(F.least("_mine", "_theirs")).alias("_shared"))
    best = pairs.groupBy("source_file").agg(
        F.min(F.struct((-F.col("_shared")).alias("less"), F.col("_rows"), F.col("_other"))).alias("_best"))
    singles = files.where("_place = 1 and _next is null").join(best, "source_file", "left").select(
        "source_file", "rows", F.col("_best._other").alias("closest_file"),
        F.coalesce(-F.col("_best.less"), F.lit(0)).alias("shared_rows"), F.lit(False).alias("full_copy"),
    )
    return copies.unionByName(singles)


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, which is dropped.

    Very high counts are split first, so that no row turns into one huge array.
    """
    n, start = F.col(times), F.col("_start")
    blocks = rows.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), n - 1, F.lit(_COPIES_AT_ONCE).cast("long"))))
    size = F.least(n - start, F.lit(_COPIES_AT_ONCE)).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size))).drop("_start", "_copy", times)


def without_resent(trips: DataFrame) -> DataFrame:
    """Trips of which several files hold equal rows, kept from one file only.

    That is the file with most copies of the row, then the one with the
    smallest name; all copies in it stay. Short digests tell which rows may
    be held by several files; only these are compared and moved whole. Their
    copies are counted first and written out again at the end, so a row that
    is repeated without end is shuffled as one.
    """
    trips = trips.select(*TRIP_COLUMNS, F.xxhash64(*TRIP_FIELDS).alias("_row"))
    file = F.xxhash64("source_file")
    several = trips.groupBy("_row").agg(F.min(file).alias("_least"), F.max(file).alias("_most")).where("_least <> _most")
    marked = join_lookup(trips, several.select("_row", F.lit(True).alias("_several")), "_row", row_limit=_DIGEST_LIMIT)
    alone = marked.where("_several is null").select(*TRIP_COLUMNS)
    return alone.union(_from_one_file(marked.where("_several").select(*TRIP_COLUMNS)))


def _from_one_file(trips: DataFrame) -> DataFrame:
    """The comparison of whole rows behind :func:`without_resent`."""
    counts = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    kept = counts.groupBy(*TRIP_FIELDS).agg(F.min(F.struct((-F.col("_n")).alias("less"), F.col("source_file"))).alias("_kept"))
    return _repeated(kept.select(F.col("_kept.source_file"), *TRIP_FIELDS, (-F.col("_kept.less")).alias("_n")), "_n").select(
        *TRIP_COLUMNS)


def route_coverage(names: DataFrame, trips: DataFrame) -> DataFrame:
    """Per feed and service day: trips, the feed's usual routes, and those of them without a trip.

    ``names`` lists all deliveries, also empty ones; ``trips`` holds
    ``source_file`` and ``Route``. A route is usual for a feed if it has trips
    on at least half of the feed's days with a delivery.
    """
    route = F.nullif(F.upper(F.trim("Route")), F.lit(""))
    per_file = trips.groupBy("source_file", route.alias("route")).agg(F.count(F.lit(1)).alias("_n"))
    per_day = materialize(with_feed_day(per_file).groupBy("feed", "service_day", "route").agg(F.sum("_n").alias("_n")))
    listed = with_feed_day(names.select("source_file")).select("feed", "service_day")
    days = listed.union(per_day.select("feed", "service_day")).distinct()

    n_days = days.groupBy("feed").agg(F.count(F.lit(1)).alias("_days"))
    served = per_day.where("route is not null").groupBy("feed", "route").agg(F.count(F.lit(1)).alias("_served"))
    usual = served.join(n_days, "feed").where("2 * _served >= _days").groupBy("feed").agg(F.collect_set("route").alias("_usual"))
    present = per_day.groupBy("feed", "service_day").agg(F.sum("_n").alias("trips"), F.collect_set("route").alias("_present"))
    none = F.array().cast("array<string>")
    both = days.join(present, ["feed", "service_day"], "left").join(usual, "feed", "left").withColumns(
        {"_usual": F.coalesce("_usual", none), "_present": F.coalesce("_present", none)})
    return both.select(
        "feed", "service_day", F.coalesce("trips", F.lit(0)).cast("long").alias("trips"), F.size("_usual").alias("usual_routes"),
        F.array_sort(F.array_except("_usual", "_present")).alias("missing_routes"),
    )
