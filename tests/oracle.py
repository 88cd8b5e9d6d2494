"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime, timezone

TABLES = ["post_feed", "post_messages", "handles", "stopwords", "count_records",
          "alert_records", "metric_samples", "stage_timings", "documents"]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return float(f"{v:.10g}")
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def duck_rows(sql: str, folder: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_matches(df, sql: str, folder: str, min_rows: int = 1):
    """The Spark frame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duck_rows(sql, folder)
    got = df.collect()
    assert list(df.columns) == list(cols), (df.columns, cols)
    a, b = multiset(got), multiset(expected)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; "
                             f"extra in Spark {extra}; missing in Spark {missing}")
    assert len(got) >= min_rows
