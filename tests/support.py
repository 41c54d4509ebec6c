"""Shared test helpers: table folders and result comparison."""

import math
import os

import duckdb
import pandas as pd

DATA_DIR = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_DIR, "sf0.01")
ODD = os.path.join(DATA_DIR, "odd")
TABLES = ["card_txns", "csv_lines", "landed_archives", "feed_deliveries"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6) + 0.0
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def _keyed(pdf: pd.DataFrame, keys: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]
    idx = [list(pdf.columns).index(k) for k in keys]
    return sorted(out, key=lambda r: tuple((r[i] is None, r[i] if r[i] is not None else 0) for i in idx))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9):
    """Same columns and the same multiset of rows; floats equal to a relative tolerance.

    With ``keys`` rows are matched by those columns, otherwise by their whole content.
    """
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    if keys:
        a, b = _keyed(actual, keys), _keyed(expected, keys)
    else:
        a, b = rows_of(actual), rows_of(expected)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
