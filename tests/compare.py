"""Comparing a Spark result with a DuckDB reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "yellow_tripdata",
    "yellow_tripdata_late",
    "yellow_tripdata_history",
    "green_tripdata",
    "green_tripdata_history",
    "vehicle_emissions",
    "taxi_zones",
)


def _connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(folder).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, str)):
        return float(f"{float(v):.{digits}g}")
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _key(row: tuple) -> tuple:
    return tuple((0, "") if v is None else (1, str(_norm(v, 6))) for v in row)


def assert_same(spark_df, folder: str, sql: str) -> None:
    """Same column names and the same rows, order ignored; floats equal to 1e-9 relative."""
    con, names = _connect(folder), [f"c{i}" for i in range(len(spark_df.columns))]
    rows = spark_df.toArrow()
    con.register("rows_found", rows.rename_columns(names))
    wanted = con.execute(f"CREATE TEMP TABLE rows_wanted AS {sql}").execute("SELECT * FROM rows_wanted LIMIT 0")
    cols = [d[0] for d in wanted.description]
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    # Only rows that aren't exactly equal are compared one by one.
    without = lambda a, b: con.execute(f"SELECT * FROM {a} EXCEPT ALL SELECT * FROM {b}").fetchall()
    got = [tuple(_norm(v, 17) for v in r) for r in without("rows_found", "rows_wanted")]
    want = [tuple(_norm(v, 17) for v in r) for r in without("rows_wanted", "rows_found")]
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected, beside equal ones"
    got.sort(key=_key)
    want.sort(key=_key)
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
