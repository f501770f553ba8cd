"""Comparison helpers: run a job's DuckDB SQL and compare its rows with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("films", "film_ratings", "rating_lines", "film_lines", "dataset_archives")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    return a == b


def assert_rows_match(spark_df, sql: str, folder: str, key: list[str] | None = None,
                      tol: float = 1e-9) -> None:
    """Spark result and DuckDB result have the same columns and rows (floats within tol)."""
    s_names = spark_df.columns
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_names, d_raw = duck_rows(sql, folder)
    assert [n.lower() for n in d_names] == [n.lower() for n in s_names], (d_names, s_names)
    d_rows = [tuple(_norm(v) for v in r) for r in d_raw]
    assert len(s_rows) == len(d_rows), f"{len(s_rows)} spark rows vs {len(d_rows)} duckdb"
    idx = [s_names.index(k) for k in key] if key else None

    def keyed(rows):
        if idx is None:
            rounded = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
                       for r in rows]
            order = sorted(range(len(rows)), key=lambda i: _sort_key(rounded[i]))
        else:
            order = sorted(range(len(rows)), key=lambda i: _sort_key([rows[i][j] for j in idx]))
        return [rows[i] for i in order]

    for a, b in zip(keyed(s_rows), keyed(d_rows)):
        assert len(a) == len(b)
        for x, y, name in zip(a, b, s_names):
            assert _close(x, y, tol), f"column {name}: spark {x!r} vs duckdb {y!r}\n{a}\n{b}"
