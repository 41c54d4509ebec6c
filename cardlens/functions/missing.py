"""Missing values: a cell is missing when it is null, or NaN in a floating column.

Spark treats NaN as a number that sorts above every other value and spreads into sums
and maxima, so every statistic starts from :func:`present`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.schema import is_floating


def present(c: str | Column) -> Column:
    """The value, or null where it is NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def is_missing(df: DataFrame, name: str) -> Column:
    """True where ``name`` is null, or NaN for a floating column."""
    dt = df.schema[name].dataType
    col = F.col(name)
    if is_floating(dt):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_to_null(df: DataFrame) -> DataFrame:
    """Every floating column with NaN replaced by null; other columns unchanged."""
    cols = []
    for f in df.schema.fields:
        if is_floating(f.dataType):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def present_sql(c: str) -> str:
    """DuckDB SQL for column ``c`` with NaN read as null (used by reference-SQL tests).

    The test compares the value as text: DuckDB folds ``isnan()`` to false when a Parquet
    file's statistics record no NaN, even where NaN values are stored.
    """
    return f"(CASE WHEN lower(CAST(\"{c}\" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE \"{c}\" END)"
