"""Scans, filters, projections and limits over the transaction table.

Predicates are written on the stored columns (``Amount >= lo``, ``Class = 1``) so that
they reach the Parquet scan as pushed filters; NaN is turned into null only in the
final projection. Limits keep the rows with the smallest row id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.labels import class_label
from cardlens.functions.missing import nan_to_null, present_sql
from cardlens.operators.quantiles import exact_quantile_values
from cardlens.operators.ranking import smallest_rows
from cardlens.schema import DEFAULT_ROLES, FEED_COLUMNS, Roles, feature_columns, is_floating, numeric_columns, text_columns


def _present_sql(c: str) -> str:
    return f'{present_sql(c)} AS "{c}"'


# Columns of the card table with NaN read as null (reference SQL for tests, DuckDB dialect).
CARD_COLUMNS_SQL = ", ".join(
    ["txn_id", "src_file"] + [_present_sql(c) for c in FEED_COLUMNS if c != "Class"] + ["Class"]
)

TABLE_SCAN_SQL = f"SELECT {CARD_COLUMNS_SQL} FROM card_txns"
FRAUD_TRANSACTIONS_SQL = f"SELECT {CARD_COLUMNS_SQL} FROM card_txns WHERE Class = 1"
LEGITIMATE_TRANSACTIONS_SQL = f"SELECT {CARD_COLUMNS_SQL} FROM card_txns WHERE Class = 0"
AMOUNT_RANGE_SQL = (
    f"SELECT {CARD_COLUMNS_SQL} FROM card_txns WHERE {present_sql('Amount')} BETWEEN 100 AND 1000"
)
TIME_RANGE_SQL = f"SELECT {CARD_COLUMNS_SQL} FROM card_txns WHERE {present_sql('Time')} BETWEEN 0 AND 86400"
QUANTILE_TRIM_SQL = f"""
SELECT {CARD_COLUMNS_SQL} FROM card_txns
WHERE {present_sql('Amount')} <= (SELECT quantile_cont({present_sql('Amount')}, 0.99) FROM card_txns)
"""
NUMERIC_PROJECTION_SQL = "SELECT " + ", ".join(_present_sql(c) for c in FEED_COLUMNS if c != "Class") + ", Class FROM card_txns"
CATEGORICAL_PROJECTION_SQL = "SELECT src_file FROM card_txns"
FEATURE_PROJECTION_SQL = "SELECT " + ", ".join(_present_sql(c) for c in FEED_COLUMNS if c.startswith("V")) + " FROM card_txns"
CLASS_LABEL_SQL = (
    "SELECT txn_id, CASE WHEN Class = 0 THEN 'Legitimate' ELSE 'Fraudulent' END AS class_name FROM card_txns"
)
LIMIT_ROWS_SQL = f"SELECT {CARD_COLUMNS_SQL} FROM card_txns ORDER BY txn_id LIMIT 100"


def table_scan(df: DataFrame) -> DataFrame:
    """Every row and column, NaN read as null."""
    return nan_to_null(df)


def limit_rows(df: DataFrame, n: int | None = 100, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """At most ``n`` rows: those with the smallest row id. ``None`` or 0 keeps every row. NaN is
    read as null."""
    if n is not None and n < 0:
        raise ValueError("limit must not be negative")
    return nan_to_null(smallest_rows(df, n, roles.id) if n else df)


def _filtered(df: DataFrame, pred, limit: int | None, roles: Roles) -> DataFrame:
    return limit_rows(df.where(pred), limit, roles)


def by_class(df: DataFrame, value: int, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows whose label equals ``value``; a null label never matches."""
    return _filtered(df, F.col(roles.label) == F.lit(value), limit, roles)


def fraud_transactions(df: DataFrame, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return by_class(df, 1, limit, roles)


def legitimate_transactions(df: DataFrame, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return by_class(df, 0, limit, roles)


def value_range(df: DataFrame, column: str, lo: float, hi: float, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows with ``lo <= column <= hi``, both ends inclusive; missing values never match."""
    c = F.col(column)
    pred = (c >= F.lit(lo)) & (c <= F.lit(hi))
    if is_floating(df.schema[column].dataType):
        pred = pred & ~F.isnan(c)
    return _filtered(df, pred, limit, roles)


def amount_range(df: DataFrame, lo: float = 100.0, hi: float = 1000.0, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return value_range(df, roles.amount, lo, hi, limit, roles)


def time_range(df: DataFrame, lo: float = 0.0, hi: float = 86400.0, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return value_range(df, roles.time, lo, hi, limit, roles)


def quantile_trim(df: DataFrame, p: float = 0.99, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows whose amount is at most the exact p-quantile of all present amounts.

    The threshold is computed first and then applied as a literal, so the filter is
    pushed into the scan.
    """
    thr = exact_quantile_values(df, roles.amount, [p])[float(p)]
    if thr is None:
        return nan_to_null(df.limit(0))
    c = F.col(roles.amount)
    return _filtered(df, (c <= F.lit(thr)) & ~F.isnan(c), limit, roles)


def numeric_projection(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Integer and floating columns in table order, without the row id."""
    return nan_to_null(df.select(*numeric_columns(df, exclude=(roles.id,))))


def categorical_projection(df: DataFrame) -> DataFrame:
    """String, binary and nested columns in table order, values unchanged."""
    return df.select(*text_columns(df))


def feature_projection(df: DataFrame, k: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Columns whose name starts with the feature prefix, in table order, optionally the first k."""
    return nan_to_null(df.select(*feature_columns(df, roles.feature_prefix, k)))


def class_labels(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Row id and class name of every row."""
    return df.select(roles.id, class_label(roles.label).alias("class_name"))


def assign_row_id(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Prefix every row with a unique, never-null id; equal rows get different ids.

    ``monotonically_increasing_id`` packs the partition index and the row's position in
    its partition, so it needs no shuffle and no coordination. Ids are fixed once the
    result is written; reading the stored table gives the same ids again, and a table that
    already has the column keeps its ids.
    """
    if id_col in df.columns:
        return nan_to_null(df.select(id_col, *(c for c in df.columns if c != id_col)))
    return nan_to_null(df.select(F.monotonically_increasing_id().alias(id_col), *df.columns))
