"""Zone-listing and ledger jobs against their reference SQL."""

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from transitlake.operators import files
from transitlake.plans import zone_reports as zr

CASES = [
    ("file_inventory", zr.file_inventory, zr.FILE_INVENTORY_SQL),
    ("file_age_days", zr.file_age_days, zr.FILE_AGE_DAYS_SQL),
    ("retention_same_day", zr.retention_same_day, zr.RETENTION_SAME_DAY_SQL),
    ("retention_expired", zr.retention_expired, zr.RETENTION_EXPIRED_SQL),
    ("pending_files", zr.pending_files, zr.PENDING_FILES_SQL),
    ("first_file", zr.first_file, zr.FIRST_FILE_SQL),
    ("next_pending_file", zr.next_pending_file, zr.NEXT_PENDING_FILE_SQL),
    ("ledger_latest", zr.ledger_latest, zr.LEDGER_LATEST_SQL),
    ("orphan_outputs", zr.orphan_outputs, zr.ORPHAN_OUTPUTS_SQL),
    ("changed_since_commit", zr.changed_since_commit, zr.CHANGED_SINCE_COMMIT_SQL),
    ("archive_gaps", zr.archive_gaps, zr.ARCHIVE_GAPS_SQL),
    ("zone_storage_summary", zr.zone_storage_summary, zr.ZONE_STORAGE_SUMMARY_SQL),
    ("ingest_run_summary", zr.ingest_run_summary, zr.INGEST_RUN_SUMMARY_SQL),
    ("delivery_lateness", zr.delivery_lateness, zr.DELIVERY_LATENESS_SQL),
    ("feed_delivery_gaps", zr.feed_delivery_gaps, zr.FEED_DELIVERY_GAPS_SQL),
]


@pytest.mark.parametrize("label,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, label, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, label)


def test_listing_from_storage_reads_metadata_only(spark, tmp_path):
    from transitlake.operators import files

    raw = tmp_path / "zone" / "raw"
    (raw / "sub").mkdir(parents=True)
    (raw / "feed a+b%c é_20240105.csv").write_bytes(b"x" * 10)
    (raw / "sub" / "inner_20240106.csv").write_bytes(b"y" * 3)
    (raw / "empty.csv").write_bytes(b"")
    listing = files.listing_from_storage(spark, str(tmp_path / "zone"))
    got = sorted((r.name, r.size) for r in listing.collect())
    assert got == [("feed a+b%c é_20240105.csv", 10), ("inner_20240106.csv", 3)]
    assert "content" not in listing.columns


def test_changed_since_commit_reads_commits_as_utc_in_any_session_zone(spark):
    import datetime as dt

    from transitlake.operators import files

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

    def ms(*parts):
        return int((dt.datetime(*parts, tzinfo=dt.timezone.utc) - epoch).total_seconds() * 1000)

    listing = spark.createDataFrame(
        [("/z/raw/late.csv", "late.csv", 5, ms(2024, 1, 2, 0, 30)),
         ("/z/raw/early.csv", "early.csv", 5, ms(2024, 1, 1, 23, 30))],
        "path string, name string, size long, modification_time long")
    ledger = spark.createDataFrame(
        [("late.csv", 1, dt.datetime(2024, 1, 2, 0, 0)), ("early.csv", 1, dt.datetime(2024, 1, 2, 0, 0))],
        "source_file string, run_id long, committed_at timestamp_ntz")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = files.changed_since_commit(listing, ledger, files.Zones("/z")).select("source_file").collect()
            assert [r.source_file for r in got] == ["late.csv"], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_gaps_end_with_the_last_day_of_any_feed(spark):
    names = ["a_trips_20240228.csv", "a_trips_20240302.csv", "a_trips_20240302 (1).csv", "b_trips_20240304.csv", "a_trips_20240230.csv",
             "c_trips_x_trips_20240101.csv", "notes.csv"]
    found = files.delivery_gaps(spark.createDataFrame([(n,) for n in names], "source_file string")).collect()
    day = dt.date
    assert sorted(map(tuple, found)) == [("a", day(2024, 2, 29), day(2024, 3, 1), 2), ("a", day(2024, 3, 3), day(2024, 3, 4), 2)]
