"""Side-effecting cleaning jobs: outputs read back against reference SQL, plus file-level behaviour."""

import os
import random

import pytest
from pyspark.sql import functions as F
from transitlake.schema import ENRICHED_COLUMNS, TRIP_COLUMNS


def _trips(spark, rows):
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(TRIP_COLUMNS, ["string", "date", "string", "string", "string", "string", "int",
                                                  "string", "string", "int"])))


def _row(name, passengers, route="R1"):
    return (name, None, "Bus", route, "08:00", "08:30", passengers, "A", "B", 3)


def test_peak_mean_is_per_file_whatever_is_batched(spark):
    trips = _trips(spark, [_row("f1", 10), _row("f1", 30), _row("f2", 100), _row("f2", 300)])
    from transitlake.operators import enrich
    flags = {(r.source_file, r.Passengers): r.HeureDePointe for r in enrich.peak_flag(trips).collect()}
    assert flags == {("f1", 10): False, ("f1", 30): True, ("f2", 100): False, ("f2", 300): True}
