"""Spark-native cleaning and analysis of public-transport trip deliveries.

Feeds deliver one CSV file of trips per service day into a raw zone. This
package types and validates those files, repairs clock times, derives
calendar, duration, delay and load columns, reports per route, day, file and
station, keeps the processed zone and its ingest ledger in step (as a batch
job or a Structured Streaming query) and archives raw files by age.

Every operator is a lazy ``Column -> Column`` or ``DataFrame -> DataFrame``
function, so a job is one Catalyst plan and runs unchanged from a laptop to a
large cluster.
"""

from transitlake.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
