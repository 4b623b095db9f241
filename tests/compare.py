"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["devices", "session_lists", "session_details", "measurements", "keyed_log",
          "sync_cursor", "slot_maps", "station_readings", "export_lines"]


def duck(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.ndarray):
        if v.ndim == 0:
            return _norm_value(v.item())
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, np.generic) and not isinstance(v, np.datetime64):
        return _norm_value(v.item())
    if v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.datetime64):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    return v


def _norm_frame(df: pd.DataFrame) -> list[dict]:
    rows = []
    for rec in df.to_dict("records"):
        rows.append({k: _norm_value(v) for k, v in rec.items()})
    return rows


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same(spark_df, sql: str, base_dir: str, key: list[str], rel: float = 1e-9,
                max_report: int = 5) -> int:
    """Assert equal row sets, matched on ``key``; returns the row count."""
    got = _norm_frame(spark_df.toPandas())
    want = _norm_frame(duck(sql, base_dir))
    cols = list(spark_df.columns)
    assert len(got) == len(want), f"row count {len(got)} != oracle {len(want)}"

    def k(r):
        return tuple((x is None, str(x)) for x in (r[c] for c in key))

    gi = {k(r): r for r in got}
    wi = {k(r): r for r in want}
    assert len(gi) == len(got), "duplicate keys in result"
    missing = [x for x in wi if x not in gi]
    assert not missing, f"keys missing from result: {missing[:max_report]}"
    bad = []
    for kk, w in wi.items():
        g = gi[kk]
        for c in cols:
            if not _close(g[c], w.get(c), rel):
                bad.append((kk, c, g[c], w.get(c)))
    assert not bad, f"{len(bad)} differing values, e.g. {bad[:max_report]}"
    return len(got)
