"""Exact positions of rows in a global order, without sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_ranks(df: DataFrame, order: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``rank`` (from 0, ascending by the columns of ``order``, nulls first) and
    ``group_rows``, the number of rows in the group.

    Rows are sorted in ranges; a range adds the rows of its group in the ranges before it. A
    group of any size spreads over as many ranges as it needs, so only rows that are equal in
    all of ``groups`` and ``order`` stay together; their order among themselves is any.
    """
    keys = [*groups, *order]
    # Kept in the shared folder: a range must hold the same rows whenever it is read.
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    # The upper bits of a place name the range, the lower 33 bits count its rows.
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    counts = placed.groupBy(*groups, "_range").agg(F.min("_place").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        *(F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)),
        F.col("_range").alias("_of"),
        (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_n").over(group).alias("group_rows"),
    )
    same = F.col("_range") == F.col("_of")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    return placed.join(starts, same).select(*df.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "group_rows")
