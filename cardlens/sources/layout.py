"""A table layout that lets a filter on any of several columns skip data.

Sorting by one column helps filters on that column alone. Here rows are ordered along a
space-filling curve: each value is replaced by its rank in a few steps, and the bits of all
ranks are interleaved (Z-order). Rows that lie close together on the curve are close in every
column, so each file covers a narrow part of each, and its Parquet statistics say which.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.frames import local_frame
from cardlens.functions.missing import nan_to_null, present
from cardlens.sources.store import WriteResult, current_version, write_version

#: The columns that transactions are usually searched by.
SEARCHED = ("Class", "Amount", "Time", "V1", "V2", "V3", "V4", "V5")

#: Bits of a rank. Eight columns of four bits make up to 2^32 places on the curve.
RANK_BITS = 4

#: Each cut of the curve in two narrows one column, so this many files narrow all of them once.
LEAST_FILES = 256
FILE_ROWS = 1_000_000


@dataclass
class LayoutResult(WriteResult):
    bounds: dict[str, list[float]]


def rank_bounds(
    df: DataFrame, columns: Sequence[str], with_rows: bool = False
) -> dict[str, list[float]] | tuple[dict[str, list[float]], int]:
    """Values that split each column into 16 parts of about equal size, from one pass. They
    only shape the layout, so a sketch is exact enough. The last one is the largest value.
    ``with_rows`` adds the number of rows, counted in the same pass."""
    steps = [i / (1 << RANK_BITS) for i in range(1, (1 << RANK_BITS) + 1)]
    sketches = (F.percentile_approx(present(F.col(c).cast("double")), steps, 1000) for c in columns)
    rows, *found = df.agg(F.count(F.lit(1)), *sketches).first()
    bounds = {c: values or [] for c, values in zip(columns, found)}
    return (bounds, rows) if with_rows else bounds


def curve_position(bounds: dict[str, list[float]]) -> Column:
    """A row's place on the curve. Missing values have rank 0."""
    place = F.lit(0).cast("long")
    ranks = []
    for column, values in bounds.items():
        x, rank = present(F.col(column).cast("double")), F.lit(0)
        for bound in values:
            rank = rank + F.when(x > bound, 1).otherwise(0)
        ranks.append(rank.cast("long"))
    for bit in reversed(range(RANK_BITS)):
        for rank in ranks:
            place = F.shiftleft(place, 1).bitwiseOR(F.shiftright(rank, bit).bitwiseAND(1))
    return place


def multi_column_write(df: DataFrame, root: str, columns: Sequence[str] = SEARCHED, tiebreak: str = "txn_id") -> LayoutResult:
    """Write ``df`` as the next version of the table at ``root``, laid out for filters on any of
    ``columns``. NaN is stored as null. ``tiebreak`` spreads rows that are equal in all columns.
    The result holds the ``rank_bounds`` of ``columns``."""
    bounds, rows = rank_bounds(df, columns, with_rows=True)
    files = max(LEAST_FILES, rows // FILE_ROWS)
    placed = nan_to_null(df).withColumn("_place", curve_position(bounds))
    placed = placed.repartitionByRange(files, "_place", tiebreak).sortWithinPartitions("_place")
    written = write_version(placed.drop("_place"), root, expected_rows=rows)
    return LayoutResult(**vars(written), bounds=bounds)


def skipped_by_filters(
    spark: SparkSession, root: str, columns: Sequence[str] = SEARCHED, bounds: dict[str, list[float]] | None = None
) -> DataFrame:
    """How much a filter for one value skips, per column of the table at ``root``: ``column_name``,
    ``n_files``, ``mean_files_read`` and ``pct_rows_skipped``, averaged over values that split the
    column into equal parts. A file is skipped if the value lies outside its range. ``bounds``, the
    ``rank_bounds`` of the table's rows, saves a pass over the table if they are known."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    table = spark.read.parquet(version)
    bounds = bounds or rank_bounds(table, columns)
    probes = [(c, float(v)) for c, values in bounds.items() for v in sorted({*values})]
    ranges = [F.struct(F.lit(c).alias("column_name"), F.min(c).cast("double").alias("low"), F.max(c).cast("double").alias("high")) for c in columns]
    files = table.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("rows"), F.array(*ranges).alias("ranges"))
    files = files.select("rows", F.inline("ranges"))
    read = (F.col("value") >= F.col("low")) & (F.col("value") <= F.col("high"))
    by_value = (
        files.join(local_frame(spark, probes, "column_name string, value double"), "column_name")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(read).alias("read"),
            F.sum("rows").alias("rows"),
            F.sum(F.when(read, F.col("rows"))).alias("rows_read"),
        )
    )
    skipped = 100 * (1 - F.coalesce("rows_read", F.lit(0)) / F.col("rows"))
    return by_value.groupBy("column_name").agg(
        F.max("n_files").alias("n_files"), F.avg("read").alias("mean_files_read"), F.avg(skipped).alias("pct_rows_skipped")
    )
