"""Order-insensitive comparison of a Spark result with a DuckDB check query."""

from __future__ import annotations

import math

import duckdb
import numpy as np

TABLES = ("video_files", "video_probes", "raw_clips", "frame_features", "patch_store",
          "collection_fields", "worker_log", "search_requests", "video_labels")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    return a == b


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) for x in row)


def rows(values):
    return sorted((tuple(_norm(x) for x in r) for r in values), key=_key)


def assert_same(spark_df, con, sql):
    got = rows(spark_df.collect())
    res = con.execute(sql)
    names = [c[0] for c in res.description]
    want = rows(res.fetchall())
    assert spark_df.columns == names
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
