"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLE_NAMES = ("cities", "city_seed", "weather_hourly", "air_quality_hourly", "weather_alerts", "api_requests")


def duckdb_rows(tables_dir: str, sql: str, hourly_risk: str | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    if hourly_risk:
        con.execute(f"CREATE VIEW hourly_risk AS SELECT * FROM read_parquet('{hourly_risk}/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0 if digits is None else round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return v if digits is None else round(float(v), digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v



def normalised(rows, digits=None):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, tables_dir, sql, digits=None, check_columns=True, hourly_risk=None):
    """Same columns and the same multiset of rows; exact unless ``digits`` rounds floats.

    ``hourly_risk`` is the folder of a written hourly-risk mart, for SQL that reads it.
    """
    cols, expected = duckdb_rows(tables_dir, sql, hourly_risk)
    got = [tuple(r) for r in spark_df.collect()]
    if check_columns:
        assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = normalised(got, digits), normalised(expected, digits)
    for a, b in zip(g, e):
        assert a == b, (a, b)
