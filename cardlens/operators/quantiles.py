"""Exact and approximate quantiles with linear interpolation.

The exact quantile at probability p over n sorted values x_0..x_{n-1} is the order
statistic at position p * (n - 1), interpolated linearly between its two neighbours
(pandas' and NumPy's default).

Spark's ``percentile`` keeps every distinct value of a group in one buffer, which cannot
hold billions of distinct doubles. Here equal values are counted first, so a value that
fills a third of the table is one row. The counted values are sorted into ranges, each range
adds the rows of its group in the ranges before it, and only the ranges that hold a wanted
rank are looked into. The plan is the same at every size, for any number of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.frames import local_frame
from cardlens.functions.missing import present


def exact_quantiles(values: DataFrame, group_cols: list[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value_col`` per group, one row per (group, p).

    Null values are skipped (callers turn NaN into null first), and a group without any value
    has no row; without ``group_cols`` an empty table gives n = 0 and null values. Output:
    group columns, ``p``, ``n``, ``value``.
    """
    x = values.select(*group_cols, F.col(value_col).cast("double").alias("x")).where("x IS NOT NULL")
    return quantiles_of_counts(x.groupBy(*group_cols, "x").agg(F.count("*").alias("n")), group_cols, ["x"], probs)


def quantiles_of_counts(counts: DataFrame, group_cols: list[str], order: list[str], probs: Sequence[float]) -> DataFrame:
    """Exact quantiles from counted values: ``x`` stands for ``n`` rows, ascending by ``order``.

    Rows whose ``x`` no wanted rank falls on may leave it null, if ``order`` places them.
    """
    probs = [float(p) for p in probs]
    if not all(0.0 <= p <= 1.0 for p in probs):
        raise ValueError("probabilities must lie in [0, 1]")
    # Kept in the shared folder: a range must hold the same values whenever it is read.
    ranged = counts.repartitionByRange(*group_cols, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    totals = ranged.groupBy(*group_cols, "_range").agg(F.sum("n").alias("_rows"))
    group = Window.partitionBy(*group_cols)
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("*", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_below"), F.sum("_rows").over(group).alias("_all"))
    position = F.col("p") * (F.col("_all") - 1)
    wanted = totals.select("*", F.explode(F.array(*map(F.lit, probs))).alias("p")).withColumns(
        {"_low": F.floor(position), "_high": F.ceil(position), "_t": position - F.floor(position)}
    )
    wanted = wanted.where("_high >= _below AND _low < _below + _rows")
    wanted = wanted.groupBy(*group_cols, "_range", "_below", "_all").agg(F.collect_list(F.struct("p", "_low", "_high", "_t")).alias("_wanted"))

    names = [f"_group{i}" for i in range(len(group_cols))]
    wanted = wanted.withColumnsRenamed(dict(zip(group_cols, names))).withColumnRenamed("_range", "_of")
    same = F.col("_range") == F.col("_of")
    for g, name in zip(group_cols, names):
        same &= F.col(g).eqNullSafe(F.col(name))
    upto = Window.partitionBy(*group_cols, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = ranged.join(wanted, same).withColumn("_upto", F.col("_below") + F.sum("n").over(upto))
    found = placed.select(*group_cols, "x", "n", "_upto", "_all", F.inline("_wanted"))

    def at(rank: str):
        return F.max(F.when((F.col(rank) < F.col("_upto")) & (F.col(rank) >= F.col("_upto") - F.col("n")), F.col("x")))

    ends = found.groupBy(*group_cols, "p", F.col("_all").alias("n"), "_t").agg(at("_low").alias("a"), at("_high").alias("b"))
    # Linear interpolation from the nearer end, as NumPy computes it.
    a, b, t = F.col("a"), F.col("b"), F.col("_t")
    value = F.when(t == 0, a).when(t < 0.5, a + (b - a) * t).otherwise(b - (b - a) * (1 - t))
    out = ends.select(*group_cols, "p", "n", value.alias("value"))
    if group_cols:
        return out
    asked = local_frame(counts.sparkSession, [(p,) for p in dict.fromkeys(probs)], "p double")
    return asked.join(out, "p", "left").select("p", F.coalesce("n", F.lit(0)).alias("n"), "value")


def exact_quantile_values(df: DataFrame, column: str, probs: list[float]) -> dict[float, float | None]:
    """Exact quantiles of one column over the whole table, as driver-side numbers."""
    rows = exact_quantiles(df.select(present(column).alias("x")), [], "x", probs).collect()
    return {r["p"]: r["value"] for r in rows}


def approx_quantiles(long_df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], accuracy: int) -> DataFrame:
    """Approximate quantiles from a mergeable sketch: each value is a present value whose
    rank is within ``n / accuracy`` of the exact rank. One pass, no shuffle of rows."""
    x = F.col(value_col)
    agg = long_df.where(x.isNotNull()).groupBy(*group_cols).agg(
        F.count(x).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("_q")
    )
    return agg.select(
        *group_cols,
        "n",
        F.posexplode(F.col("_q")).alias("_i", "value"),
    ).select(*group_cols, F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("_i") + 1).alias("p"), "n", "value")
