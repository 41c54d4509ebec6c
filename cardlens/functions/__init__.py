"""Column expressions shared by the operators."""

from cardlens.functions.missing import present, is_missing, nan_to_null
from cardlens.functions.labels import class_label, percent_of
from cardlens.functions.money import exact_money_sum, money_decimal
from cardlens.functions.formatting import format_count, format_money, format_money_grouped, format_pct

__all__ = [
    "present",
    "is_missing",
    "nan_to_null",
    "class_label",
    "percent_of",
    "exact_money_sum",
    "money_decimal",
    "format_count",
    "format_money",
    "format_money_grouped",
    "format_pct",
]
