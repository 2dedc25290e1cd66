"""DuckDB SQL fragments shared by the reference queries of the jobs.

The reference SQL states each job's result independently of the Spark code,
in DuckDB's dialect, over the stored tables registered as views under their
own names. Its clock parsing is written separately from the Spark
expressions: fixed-position substrings instead of splits, RE2 patterns, and
explicit sign handling for the modulo.
"""

from __future__ import annotations

_PLAIN = r"([01]?[0-9]|2[0-3]):[0-5][0-9]|([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_STAMP = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r"(\.[0-9]+)?(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])?"
)


def clock_minutes_sql(x: str) -> str:
    """Minutes since midnight (UTC) of clock text ``x``, NULL when it does not parse."""
    t = f"trim({x})"
    off_sign = f"regexp_extract({t}, '([+-])[0-9]{{2}}:?[0-9]{{2}}$', 1)"
    off_h = f"regexp_extract({t}, '[+-]([0-9]{{2}}):?[0-9]{{2}}$', 1)"
    off_m = f"regexp_extract({t}, '[+-][0-9]{{2}}:?([0-9]{{2}})$', 1)"
    offset = (
        f"(CASE WHEN {off_sign} = '' THEN 0 ELSE (CASE WHEN {off_sign} = '-' THEN -1 ELSE 1 END)"
        f" * (CAST({off_h} AS INTEGER) * 60 + CAST({off_m} AS INTEGER)) END)"
    )
    stamp = f"(CAST(substr({t}, 12, 2) AS INTEGER) * 60 + CAST(substr({t}, 15, 2) AS INTEGER) - {offset})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_PLAIN}') "
        f"THEN CAST(split_part({t}, ':', 1) AS INTEGER) * 60 + CAST(split_part({t}, ':', 2) AS INTEGER) "
        f"WHEN regexp_full_match({t}, '{_STAMP}') AND TRY_CAST(substr({t}, 1, 10) AS DATE) IS NOT NULL "
        f"THEN (({stamp} % 1440) + 1440) % 1440 END)"
    )


def hhmm_sql(m: str) -> str:
    """Minutes ``m`` as zero-padded HH:mm text (NULL stays NULL)."""
    return (
        f"(lpad(CAST(({m}) // 60 AS VARCHAR), 2, '0') || ':' || "
        f"lpad(CAST(({m}) % 60 AS VARCHAR), 2, '0'))"
    )


def duration_sql(dep: str, arr: str) -> str:
    """(arr - dep) modulo 1440 in minutes, never negative."""
    return f"(((({arr}) - ({dep})) % 1440 + 1440) % 1440)"


STRICT_CLOCK_RE = "([01][0-9]|2[0-3]):[0-5][0-9]"

DELAY_CATEGORY_SQL = (
    "CASE WHEN Delay <= 0 THEN 'No Delay' WHEN Delay <= 10 THEN 'Short Delay' "
    "WHEN Delay <= 20 THEN 'Medium Delay' ELSE 'Long Delay' END"
)

TRIP_COLS_SQL = (
    "source_file, Date, TransportType, Route, DepartureTime, ArrivalTime, Passengers, "
    "DepartureStation, ArrivalStation, Delay"
)

# trip_log with both clocks parsed to minutes (dep_m, arr_m).
TRIPS_WITH_MINUTES_SQL = (
    f"SELECT *, {clock_minutes_sql('DepartureTime')} AS dep_m, "
    f"{clock_minutes_sql('ArrivalTime')} AS arr_m FROM trip_log"
)
