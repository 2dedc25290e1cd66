"""Streams over small made-up deliveries: final results equal the batch jobs, across restarts."""

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import rows_of
from transitlake.operators import quality, reports
from transitlake.operators.files import Zones
from transitlake.schema import TRIP_COLUMNS, TRIP_SCHEMA
from transitlake.streaming import delivery_alarms, trip_stream

ROWS = [
    ("f1.csv", None, "Bus", "B1", "08:00", "08:30", 10, "A", "B", 3),
    ("f1.csv", None, "Bus", "B1", "08:00", "08:30", 10, "A", "B", 3),
    ("f1.csv", None, "Bus", None, "23:50", "24:10", 30, "A", "B", None),
    ("f2 +%é.csv", None, "Tram", "T4", " 7:05 ", "n/a", 100, "C", None, 25),
    ("f2 +%é.csv", None, "Tram", "T4", "2024-01-06T09:15:59.000+0000", "10:05", 300, "C", "D", -2),
    ("f3.csv", None, "Metro", "M1", None, None, None, None, None, 12),
]


def _land(spark, tmp_path, rows):
    df = spark.createDataFrame(rows, TRIP_SCHEMA)
    landing = str(tmp_path / "landing")
    df.repartition("source_file").write.mode("overwrite").partitionBy("source_file").parquet(landing)
    return df, landing


def _run_twice(start):
    for _ in range(2):
        start().awaitTermination()


def test_route_stats_stream_equals_batch_after_restart(spark, tmp_path):
    df, landing = _land(spark, tmp_path, ROWS)
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    _run_twice(lambda: trip_stream.route_stats_stream(
        trip_stream.file_stream(spark, landing, TRIP_SCHEMA, max_files_per_trigger=1), result, ckpt))
    got = spark.read.parquet(result).select("Route", "RetardMoyen", "NombrePassagersMoyen", "NombreTotalVoyages")
    assert rows_of(got.collect()) == rows_of(reports.route_stats(df).collect())


def test_small_files_share_a_micro_batch(spark, tmp_path):
    rows = [(f"f{i}.csv", None, "Bus", f"B{i % 3}", "08:00", "08:30", i, "A", "B", i) for i in range(40)]
    df, landing = _land(spark, tmp_path, rows)
    result = str(tmp_path / "result")
    query = trip_stream.route_stats_stream(trip_stream.file_stream(spark, landing, TRIP_SCHEMA), result, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.lastProgress.batchId == 0
    assert rows_of(spark.read.parquet(result).collect()) == rows_of(reports.route_stats(df).collect())


def test_a_task_lists_many_folders(spark, tmp_path):
    folders = 60
    landing = str(tmp_path / "landing")
    spark.range(folders).select(F.col("id").alias("Delay"), F.format_string("f%d.csv", "id").alias("source_file")).coalesce(1).write.partitionBy("source_file").parquet(landing)
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        trip_stream.file_stream(spark, landing, TRIP_SCHEMA)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(stage).numTasks for stage in stages]
    assert tasks and max(tasks) < folders / 2


def test_batches_are_cut_by_volume(spark, tmp_path, monkeypatch):
    df, landing = _land(spark, tmp_path, ROWS)
    result = str(tmp_path / "result")
    monkeypatch.setattr(trip_stream, "MAX_BATCH_BYTES", 1)
    query = trip_stream.route_stats_stream(trip_stream.file_stream(spark, landing, TRIP_SCHEMA), result, str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert query.lastProgress.batchId == 2
    assert rows_of(spark.read.parquet(result).collect()) == rows_of(reports.route_stats(df).collect())


def test_null_profile_and_delay_stream_equal_batch(spark, tmp_path):
    df, landing = _land(spark, tmp_path, ROWS)
    for runner, batch in (
        (trip_stream.null_profile_stream, quality.null_profile(df.select(*TRIP_COLUMNS))),
        (trip_stream.delay_category_stream, reports.delay_category_counts(df)),
    ):
        name = runner.__name__
        result, ckpt = str(tmp_path / f"{name}-r"), str(tmp_path / f"{name}-c")
        _run_twice(lambda: runner(trip_stream.file_stream(spark, landing, TRIP_SCHEMA, max_files_per_trigger=2),
                                  result, ckpt))
        got = spark.read.parquet(result).select(*batch.columns)
        assert rows_of(got.collect()) == rows_of(batch.collect())


def test_delivered_csv_stream_names_files_like_the_listing(spark, tmp_path):
    raw = tmp_path / "raw"
    raw.mkdir()
    header = "Date,TransportType,Route,DepartureTime,ArrivalTime,Passengers,DepartureStation,ArrivalStation,Delay\n"
    (raw / "feed a+b%c é.csv").write_text(header + "2024-01-05,Bus,B1,08:00,08:30,12,X,Y,3\n", encoding="utf-8")
    (raw / "plain.csv").write_text(header, encoding="utf-8")
    stream = trip_stream.delivered_csv_stream(spark, str(raw))
    q = stream.writeStream.format("memory").queryName("landed").trigger(availableNow=True).start()
    q.awaitTermination()
    names = [r.source_file for r in spark.sql("SELECT source_file FROM landed").collect()]
    assert names == ["feed a+b%c é.csv"]
    assert spark.sql("SELECT Passengers FROM landed").first()[0] == 12
    assert F is not None


def test_one_alarm_for_each_file_that_is_not_there_when_due(spark, tmp_path):
    moment = lambda day, hour, minute=0: int(dt.datetime(2024, 1, day, hour, minute, tzinfo=dt.timezone.utc).timestamp() * 1000)
    landing, alarms, ckpt = str(tmp_path / "landing"), str(tmp_path / "alarms"), str(tmp_path / "ckpt")
    schema = "path string, name string, size long, modification_time long"

    def arrive(*files, as_of=None):
        rows = [(f"/z/raw/{name}", name, 5, at) for name, at in files]
        if rows:
            spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(landing)
        stream = trip_stream.file_stream(spark, landing, delivery_schema, max_files_per_trigger=1)
        delivery_alarms.overdue_alarms_stream(stream, Zones("/z"), alarms, ckpt, as_of=as_of).awaitTermination()
        found = spark.read.schema(delivery_alarms.ALARM_SCHEMA).parquet(alarms).collect()
        return sorted((r.feed, r.service_day.day) for r in found)

    delivery_schema = spark.createDataFrame([], schema).schema
    assert arrive(("a_trips_20240101.csv", moment(2, 6)), ("b_trips_20240101.csv", moment(2, 1)), ("_a_trips_20240102.csv", moment(2, 1))) == []
    # b's second day is late by a minute, a's is missing altogether; the third day isn't due yet.
    second = arrive(("b_trips_20240102.csv", moment(3, 6, 1)), ("a_trips_20240103.csv", moment(4, 1)), ("other.csv", moment(4, 2)))
    assert second == [("a", 2), ("b", 2)]
    assert arrive() == second
    assert arrive(("a_trips_20240102 (1).csv", moment(4, 5)), as_of=dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)) == [("a", 2), ("b", 2), ("b", 3)]
