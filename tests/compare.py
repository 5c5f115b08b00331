"""Bag comparison of a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

FEED_TABLES = ["event_lines", "mention_lines", "gkg_lines", "update_notices",
               "file_listing", "code_labels", "file_arrivals"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (2, value + 0.0)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return (3, value.isoformat())
    if hasattr(value, "isoformat"):
        return (3, pd.Timestamp(value).isoformat())
    if isinstance(value, (bool,)):
        return (4, int(value))
    if isinstance(value, int):
        return (2, float(value))
    return (5, str(value))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    pdf = pdf.astype(object).map(lambda v: v.tolist() if isinstance(v, np.ndarray) else v)
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(None if (v is pd.NaT or (not isinstance(v, (list, dict)) and pd.isna(v) and not isinstance(v, float))) else v) for v in rec))
    return sorted(out)


def _close(r1: tuple, r2: tuple) -> bool:
    for (k1, v1), (k2, v2) in zip(r1, r2):
        if k1 != k2:
            return False
        if k1 == 2:
            if not math.isclose(v1, v2, rel_tol=1e-6, abs_tol=1e-9):
                return False
        elif v1 != v2:
            return False
    return True


def compare(spark_df, con, sql: str, columns: list[str] | None = None) -> tuple[int, int, list]:
    """Return (spark rows, reference rows, first differing pairs) after bag sorting."""
    got = spark_df.toPandas()
    want = con.execute(sql).df()
    if columns is not None:
        got, want = got[columns], want[columns]
    else:
        want = want[list(got.columns)]
    a, b = rows_of(got), rows_of(want)
    diffs = []
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return len(a), len(b), diffs
    if a != b:
        sa, sb = set(a), set(b)
        diffs = [("spark_only", r) for r in a if r not in sb][:3] + \
                [("ref_only", r) for r in b if r not in sa][:3]
        if not diffs:
            diffs = [("multiplicity", len(a), len(b))]
    return len(a), len(b), diffs
