"""Compare a Spark DataFrame with the rows of a DuckDB query, as bags."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("patients", "observations", "codes_lut", "immunisation_schedule", "registrations")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_bag(spark_df, sql: str, folder: str, ordered_by: list[str] | None = None):
    cols, expected = duckdb_rows(sql, folder)
    got_rows = spark_df.collect()
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got, exp = bag(got_rows), bag(expected)
    if got != exp:
        gs, es = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} rows vs {len(exp)} expected; "
            f"only in Spark: {sorted(gs - es, key=_key)[:5]}; only in SQL: {sorted(es - gs, key=_key)[:5]}"
        )
    if ordered_by:
        idx = [cols.index(c) for c in ordered_by]
        keys = [tuple(r[i] for i in idx) for r in got_rows]
        assert keys == sorted(keys, key=_key), "rows are not in the required order"
