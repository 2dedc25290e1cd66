"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from transitlake.sources.tables import TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(canon(v) for v in r) for r in records)


def assert_same(spark_df, con, sql: str, label: str = "") -> None:
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert spark_df.columns == duck_cols, f"{label}: columns {spark_df.columns} != {duck_cols}"
    got = rows_of(spark_df.collect())
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(
            f"{label}: {sum(got.values())} rows vs {sum(expected.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )
