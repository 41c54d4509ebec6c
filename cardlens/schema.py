"""Column roles and schema helpers.

The transaction table has a row id, a time in seconds, anonymised features ``V1 ... Vn``,
an amount in dollars and a 0/1 label. Operators find columns from the schema at run time;
nothing assumes 28 features.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Roles:
    """Names of the columns that play a fixed role in the transaction table."""

    id: str = "txn_id"
    label: str = "Class"
    amount: str = "Amount"
    time: str = "Time"
    feature_prefix: str = "V"


DEFAULT_ROLES = Roles()

# The column set of one card-feed CSV record, in the feed's usual order.
FEED_COLUMNS = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"]

_NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
)
_TEXT_TYPES = (T.StringType, T.BinaryType, T.StructType, T.ArrayType, T.MapType)


def is_numeric(dt: T.DataType) -> bool:
    """Integer or floating type (decimals, booleans and timestamps are neither)."""
    return isinstance(dt, _NUMERIC_TYPES)


def is_floating(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_text_like(dt: T.DataType) -> bool:
    """String, binary or nested: the columns a profile calls categorical."""
    return isinstance(dt, _TEXT_TYPES)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("txn_id",)) -> list[str]:
    """Integer and floating columns in table order, without the excluded ones."""
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in exclude]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_text_like(f.dataType)]


def feature_columns(df: DataFrame, prefix: str = "V", k: int | None = None) -> list[str]:
    """Columns whose name starts with ``prefix`` (case-sensitive), in table order.

    Never sorted by name, so ``V9`` stays before ``V10``. ``k`` keeps only the first k.
    """
    cols = [c for c in df.columns if c.startswith(prefix)]
    return cols if k is None else cols[:k]


def numbered_feature_columns(df: DataFrame, prefix: str = "V") -> list[str]:
    """Columns named ``prefix`` followed by digits only (``V1``, ``V28``), in table order."""
    pat = re.compile(re.escape(prefix) + r"[0-9]+")
    return [c for c in df.columns if pat.fullmatch(c)]


def dtype_name(dt: T.DataType) -> str:
    """Spark's SQL name for a type: bigint, double, string, ..."""
    return dt.simpleString()
