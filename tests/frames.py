"""Helpers to compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["sdf_texts", "grid_specs", "predictor_lines", "pvalues", "fold_margins", "assay_texts"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NA or x is pd.NaT) else _norm(x) for x in rec))
    return out


def _key(t):
    return tuple((0, "") if v is None else (1, str(v)) if not isinstance(v, (int, float)) else (2, float(v))
                 for v in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, abs_tol: float = 0.0) -> None:
    """Same columns and the same multiset of rows; floats compared with tolerance."""
    got_pd = spark_df.toPandas()
    cols = list(got_pd.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in expected.columns], (cols, list(expected.columns))
    expected = expected.copy()
    expected.columns = cols
    got = sorted(rows(got_pd, cols), key=_round_key)
    exp = sorted(rows(expected, cols), key=_round_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    bad = 0
    first = None
    for g, e in zip(got, exp):
        if not _row_eq(g, e, tol, abs_tol):
            bad += 1
            first = first or (g, e)
    assert bad == 0, f"{bad} rows differ, first: {first}"


def _round_key(t):
    return tuple((0, "") if v is None else (2, round(float(v), 4)) if isinstance(v, float) else
                 (2, float(v)) if isinstance(v, (int,)) and not isinstance(v, bool) else (1, str(v)) for v in t)


def _row_eq(g, e, tol, abs_tol):
    for a, b in zip(g, e):
        if a is None or b is None:
            if a is not b and not (a is None and b is None):
                return False
            continue
        if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
            if not math.isclose(float(a), float(b), rel_tol=tol, abs_tol=abs_tol):
                return False
        elif str(a) != str(b):
            return False
    return True
