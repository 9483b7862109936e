"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["waveform_files", "traces", "feature_windows", "quake_catalog", "feed_features", "risk_zones",
          "saved_searches", "buyers", "products", "purchases"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, ndigits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, ndigits)
    if isinstance(v, (np.floating,)):
        return _norm(float(v), ndigits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, ndigits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, ndigits)) for k, x in v.asDict().items())
    return v


def rows_of_spark(df, ndigits=6):
    return [tuple(_norm(v, ndigits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql, ndigits=6):
    cur = con.execute(sql)
    return [tuple(_norm(v, ndigits) for v in r) for r in cur.fetchall()], [d[0] for d in cur.description]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def assert_same_rows(spark_df, con, sql, ndigits=6, rel=1e-9, abs_tol=1e-9):
    """Same column names and the same multiset of rows (floats compared with a tolerance).

    ``abs_tol`` can be widened to one rounding unit where values are rounded at
    ties whose decimal text differs between engines.
    """
    got = rows_of_spark(spark_df, 12)
    want, names = rows_of_duck(con, sql, 12)
    assert list(spark_df.columns) == names, f"columns differ: {spark_df.columns} vs {names}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for a, b in zip(got, want):
        assert _close(a, b, rel, abs_tol), f"rows differ:\n spark {a}\n duckdb {b}"


def _close(a, b, rel, abs_tol=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b
