"""Multiset comparison of Spark results with the results of DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["flow_messages", "graph_messages", "flow_responses", "traffic_features"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df, columns: list[str], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql: str, columns: list[str], digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for r in rel.fetchall():
        d = dict(zip(names, r))
        out[tuple(_norm(d[c], digits) for c in columns)] += 1
    return out


def diff(a: Counter, b: Counter, n: int = 3) -> str:
    only_a = list((a - b).items())[:n]
    only_b = list((b - a).items())[:n]
    return f"only in spark: {only_a}\nonly in sql: {only_b}"


def murmur3_bytewise_tail(data: bytes, seed: int = 42) -> int:
    """Brute-force 32-bit Murmur3 where each trailing byte is mixed as its own
    sign-extended block before finalising with the length."""
    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed
    n = len(data) - len(data) % 4
    for i in range(0, n, 4):
        h = mix_h(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[n:]:
        h = mix_h(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h
