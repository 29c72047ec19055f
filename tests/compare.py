"""Compare a Spark result with the rows of a DuckDB query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "trade_log", "markets", "offset_commits", "clock_ticks", "fetched_pages", "schema_columns",
    "train_requests", "query_runs", "query_history", "agent_messages", "embeddings", "conversations",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("d", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _split(v, floats):
    """The row with every float replaced by a marker; the floats go to `floats` in order."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f" and isinstance(v[1], float):
        floats.append(v[1])
        return ("f",)
    if isinstance(v, tuple):
        return tuple(_split(x, floats) for x in v)
    return v


def _grouped(rows):
    """Rows grouped by everything but their floats; each group holds the sorted float vectors."""
    groups: dict = {}
    for r in rows:
        floats: list = []
        groups.setdefault(_split(r, floats), []).append(tuple(floats))
    return {k: sorted(v) for k, v in groups.items()}


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b))


def assert_same(df, con, sql: str, max_show: int = 5):
    """Equal as multisets; floats may differ by summation order (relative 1e-9)."""
    a = _grouped(rows_of_spark(df))
    b = _grouped(rows_of_duck(con, sql))
    only_a = [(k, v) for k, v in a.items() if k not in b or len(b[k]) != len(v)
              or not all(_close(x, y) for x, y in zip(v, b[k]))]
    only_b = [(k, v) for k, v in b.items() if k not in a or len(a[k]) != len(v)
              or not all(_close(x, y) for x, y in zip(v, a[k]))]
    if only_a or only_b:
        na = sum(len(v) for v in a.values())
        nb = sum(len(v) for v in b.values())
        raise AssertionError(
            f"spark {na} rows, duckdb {nb} rows\nonly spark: {only_a[:max_show]}\n"
            f"only duckdb: {only_b[:max_show]}"
        )
