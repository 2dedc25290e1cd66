"""Column names and types of trip data, as the feeds name them."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine trip columns of a delivered file, in the standard header order.
TRIP_FIELDS = [
    "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime",
    "Passengers", "DepartureStation", "ArrivalStation", "Delay",
]

# Typed trip rows: one per data line, with the delivered file's name first.
TRIP_COLUMNS = ["source_file"] + TRIP_FIELDS

TRIP_TYPES = {
    "source_file": T.StringType(),
    "Date": T.DateType(),
    "TransportType": T.StringType(),
    "Route": T.StringType(),
    "DepartureTime": T.StringType(),
    "ArrivalTime": T.StringType(),
    "Passengers": T.IntegerType(),
    "DepartureStation": T.StringType(),
    "ArrivalStation": T.StringType(),
    "Delay": T.IntegerType(),
}

TRIP_SCHEMA = T.StructType([T.StructField(c, TRIP_TYPES[c], True) for c in TRIP_COLUMNS])

# Schema of the trip fields inside one delivered CSV file (no file name).
TRIP_FILE_SCHEMA = T.StructType([T.StructField(c, TRIP_TYPES[c], True) for c in TRIP_FIELDS])

# Derived columns appended by enrichment, in output order.
DERIVED_COLUMNS = ["year", "month", "day", "day_of_week", "Duration", "DelayCategory", "HeureDePointe"]

# Enriched trips: trip columns without Date, then the derived columns.
ENRICHED_COLUMNS = [c for c in TRIP_COLUMNS if c != "Date"] + DERIVED_COLUMNS

ENRICHED_SCHEMA = T.StructType(
    [T.StructField(c, TRIP_TYPES[c], True) for c in TRIP_COLUMNS if c != "Date"]
    + [
        T.StructField("year", T.IntegerType(), True),
        T.StructField("month", T.IntegerType(), True),
        T.StructField("day", T.IntegerType(), True),
        T.StructField("day_of_week", T.IntegerType(), True),
        T.StructField("Duration", T.StringType(), True),
        T.StructField("DelayCategory", T.StringType(), True),
        T.StructField("HeureDePointe", T.BooleanType(), True),
    ]
)

# Enriched trips as written by the unattended jobs, without the file name,
# which is carried by the output directory.
ENRICHED_FILE_SCHEMA = T.StructType([f for f in ENRICHED_SCHEMA.fields if f.name != "source_file"])
