"""Display strings for reports.

``format_number`` rounds the double's exact binary value half-even, which is what
Python's ``format(x, '.2f')`` does, so 2.675 shows as 2.67 and 0.125 as 0.12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_count(c: str | Column) -> Column:
    """A whole count with comma thousands separators: 1,234,567."""
    return F.format_number(_col(c).cast("bigint"), 0)


def format_pct(c: str | Column) -> Column:
    """Two decimals, for percentages: 12.35."""
    return F.format_number(_col(c), 2)


def format_money(c: str | Column) -> Column:
    """'$' and two decimals without separators: $1234.50."""
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(_col(c), 2), ",", ""))


def format_money_grouped(c: str | Column) -> Column:
    """'$' and two decimals with comma separators: $1,234.50."""
    return F.concat(F.lit("$"), F.format_number(_col(c), 2))
