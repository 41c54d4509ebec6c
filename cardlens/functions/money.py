"""Exact money sums.

Amounts are dollars with two decimals stored as doubles. Summing doubles drifts away
from the cent over millions of rows, so totals are summed as decimals and only the
final figure is turned back into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlens.functions.missing import present

# Up to 10^16 dollars per value; the sum widens to decimal(28, 2).
MONEY_TYPE = "decimal(18,2)"


def money_decimal(c: str | Column) -> Column:
    """The present amount as a two-decimal number (null for null or NaN)."""
    return present(c).cast(MONEY_TYPE)


def exact_money_sum(c: str | Column) -> Column:
    """Sum of present amounts, exact to the cent, as a double; null when none is present."""
    return F.sum(money_decimal(c)).cast("double")
