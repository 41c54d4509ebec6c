"""Class names and shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def class_label(c: str | Column) -> Column:
    """'Legitimate' for class 0 and 'Fraudulent' for any other value, null included."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNotNull() & (col == 0), F.lit("Legitimate")).otherwise(F.lit("Fraudulent"))


def percent_of(n: str | Column, total: str | Column) -> Column:
    """``n / total * 100``; null instead of an error when ``total`` is 0."""
    n = F.col(n) if isinstance(n, str) else n
    total = F.col(total) if isinstance(total, str) else total
    return F.try_divide(n.cast("double"), total.cast("double")) * F.lit(100.0)
