"""Alarms for deliveries that are overdue, raised while the storage listing keeps growing.

The stream's state is the first arrival for each feed and service day. After
every batch the days that are due by now and still without a file in time are
worked out anew, and those that no earlier batch has reported are written
under the batch's own number. A batch that is repeated after a crash replaces
what it wrote, so no alarm is lost and none is raised twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from transitlake.operators.files import Zones, feed_and_day, file_inventory
from transitlake.sources.trip_files import path_exists

# Files are due at this hour (UTC) on the day after their service day.
DUE_HOUR = 6
ALARM_SCHEMA = "feed string, service_day date, due_at timestamp"


def first_arrivals(listing: DataFrame, zones: Zones) -> DataFrame:
    """The first moment at which a raw file was there, per ``feed`` and ``service_day``, and the last one known of."""
    feed, day = feed_and_day(F.col("source_file"))
    files = file_inventory(listing, zones).select(feed.alias("feed"), day.alias("service_day"), "modified_at").where("service_day is not null")
    return files.groupBy("feed", "service_day").agg(F.min("modified_at").alias("arrived_at"), F.max("modified_at").alias("seen_at"))


def overdue(arrivals: DataFrame, due_hour: int = DUE_HOUR, as_of: dt.datetime | None = None) -> DataFrame:
    """Days of each feed without a file in time, of those that were due at the last arrival or at ``as_of``.

    A feed owes a file for every day from its own first one to the last one of any feed.
    """
    ends = arrivals.agg(F.max("service_day").alias("day"), F.max("seen_at").alias("now")).first()
    owed = arrivals.groupBy("feed").agg(F.min("service_day").alias("_first")).select(
        "feed", F.explode(F.sequence("_first", F.lit(ends.day).cast("date"))).alias("service_day"))
    due = F.timestamp_seconds((F.unix_date("service_day").cast("long") + 1) * 86400 + due_hour * 3600)
    late = owed.withColumn("due_at", due).join(arrivals, ["feed", "service_day"], "left").where("arrived_at is null or arrived_at > due_at")
    by_now = (F.col("due_at") <= F.lit(ends.now)) if as_of is None else (F.col("due_at") <= F.greatest(F.lit(ends.now), F.lit(as_of)))
    return late.where(by_now).select("feed", "service_day", "due_at")


def overdue_alarms_stream(listing: DataFrame, zones: Zones, alarm_dir: str, checkpoint: str, due_hour: int = DUE_HOUR,
                          as_of: dt.datetime | None = None, available_now: bool = True) -> StreamingQuery:
    """Write an alarm to ``alarm_dir`` for each feed and day whose file isn't there when it is due.

    ``listing`` is a stream of listing rows in the order of their modification
    times. Time goes by as files arrive; ``as_of`` tells a run that has all
    that arrived until then what time it is.
    """
    def raise_alarms(arrivals: DataFrame, batch_id: int) -> None:
        arrivals = arrivals.persist()
        if not arrivals.isEmpty():
            alarms = overdue(arrivals, due_hour, as_of)
            if path_exists(arrivals.sparkSession, alarm_dir):
                raised = arrivals.sparkSession.read.schema(f"{ALARM_SCHEMA}, batch long").parquet(alarm_dir).where(F.col("batch") < batch_id)
                alarms = alarms.join(raised, ["feed", "service_day"], "left_anti")
            alarms.write.mode("overwrite").parquet(f"{alarm_dir}/batch={batch_id}")
        arrivals.unpersist()

    writer = first_arrivals(listing, zones).writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(raise_alarms)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
