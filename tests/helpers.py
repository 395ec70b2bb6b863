"""Comparison helpers: Spark results against DuckDB reference SQL or plain rows."""

from __future__ import annotations

import datetime
import glob
import math
import os
import shutil
import tempfile

import duckdb

TABLES = ("feed_pages", "status_groups", "timing_sessions", "session_results", "lap_times",
          "car_samples")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (datetime.datetime,)):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalise(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    """Equal as multisets of rows; floats compared with a small tolerance.

    Rows are ordered by their values rounded to ``digits - 2`` places, so a
    last-digit difference cannot change the order, then compared pairwise.
    """
    exact_a = [tuple(_norm(v, 12) for v in r) for r in actual]
    exact_e = [tuple(_norm(v, 12) for v in r) for r in expected]
    def order(r):
        return _key(tuple(_norm(v, digits - 2) for v in r))

    a, e = sorted(exact_a, key=order), sorted(exact_e, key=order)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert _close(x, y), f"{x} != {y}"


def assert_matches_sql(df, root: str, sql: str, digits: int = 6) -> None:
    cols, expected = duck_rows(root, sql)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    assert_same_rows([tuple(r) for r in df.collect()], expected, digits)


def write_table(df, root: str, name: str, files: int = 1) -> None:
    """Store ``df`` as a table of the folder ``root``: one file, or a folder of several."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") if files == 1 else root
    df.repartition(files).write.parquet(f"{folder}/{name}.parquet")
    if files == 1:
        part, = glob.glob(f"{folder}/{name}.parquet/*.parquet")
        shutil.copyfile(part, f"{root}/{name}.parquet")
