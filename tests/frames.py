"""Comparing query results as multisets of rows, with float and time normalisation."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pandas as pd

TABLES = ["camera_reads", "camera_feed", "camera_registry", "registry_changes", "speed_log",
          "tx_messages", "mempool_log"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _key(r: tuple) -> tuple:
    return tuple((x is None, f"{x:.5g}" if isinstance(x, float) else str(x)) for x in r)


def rows(records: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    return a == b


def same(a: list[tuple], b: list[tuple]) -> bool:
    """Equal multisets of rows, floats equal to a relative 1e-7."""
    return len(a) == len(b) and all(len(x) == len(y) and all(map(_close, x, y)) for x, y in zip(a, b))


def spark_rows(df) -> list[tuple]:
    return rows([tuple(r) for r in df.collect()])


def duck_rows(sql: str, data_dir: str, frames: dict | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over views of the tables in ``data_dir``; ``frames`` replaces tables by pandas frames."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frames = frames or {}
    for t in TABLES:
        if t in frames:
            con.register(f"{t}_frame", frames[t])
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM {t}_frame")
        else:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rows(rel.fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter
    ca = Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in a)
    cb = Counter(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(a)} vs {len(b)} rows; only in query: {only_a}; only in SQL: {only_b}"
