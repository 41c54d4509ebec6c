"""How much the distribution of each model input changed over time."""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.missing import present, present_sql
from cardlens.schema import DEFAULT_ROLES, Roles, numbered_feature_columns

#: Values in one bin differ by about a thousandth of their size.
BINS_PER_E_FOLD = 1000


def _bin(x: Column) -> Column:
    """Number of the bin that a present value falls into; larger values are never in a lower bin."""
    size = F.floor(BINS_PER_E_FOLD * F.log(F.least(F.abs(x), F.lit(sys.float_info.max))))
    # Logarithms of doubles lie between -745 and 710; zero has none.
    return F.coalesce(F.signum(x) * (size + 750 * BINS_PER_E_FOLD), F.lit(0)).cast("long")


def _share(count: Column, total: str) -> Column:
    return count / F.nullif(F.col(total), F.lit(0))


def _counts_that_matter(cells: DataFrame) -> DataFrame:
    """Counts ``before`` and ``after`` by ``feature`` and value ``x`` that lead to the same greatest
    difference as those of all values.

    The counts of whole bins give the exact difference at the end of each bin, and a bound for
    what it can reach inside. Only bins that can exceed the greatest difference at an end are
    counted value by value; any other bin stands as its largest value.
    """
    sides = F.count_if("early").alias("before"), F.count_if(~F.col("early")).alias("after")
    cells = cells.withColumn("bin", _bin(F.col("x")))
    feature = Window.partitionBy("feature")
    upto = feature.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = cells.groupBy("feature", "bin").agg(F.max("x").alias("x"), *sides)
    bins = bins.select(
        "*",
        *(F.sum(c).over(upto).alias(f"{c}_upto") for c in ("before", "after")),
        *(F.sum(c).over(feature).alias(f"{c}_all") for c in ("before", "after")),
    )
    through = lambda side: _share(F.col(f"{side}_upto"), f"{side}_all")
    below = lambda side: _share(F.col(f"{side}_upto") - F.col(side), f"{side}_all")
    at_end = F.abs(through("before") - through("after"))
    # Inside a bin, the difference is greatest if all values of one side come first.
    inside = F.greatest(through("before") - below("after"), through("after") - below("before"))
    bins = bins.withColumn("open", F.coalesce(inside > F.max(at_end).over(feature), F.lit(False)))
    # Kept in the shared folder, so that the table is not counted again for each of the two uses.
    bins = bins.select("feature", "bin", "x", "before", "after", "open").checkpoint()
    # There are only so many bins, however large the table is.
    opened = F.broadcast(bins.where("open").select("feature", "bin"))
    values = cells.join(opened, ["feature", "bin"], "left_semi").groupBy("feature", "x").agg(*sides)
    return bins.where("NOT open").select("feature", "x", "before", "after").unionByName(values)


def feature_drift(df: DataFrame, split: float = 86_400, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per feature and the amount: present values before and from time ``split`` on, and the
    exact two-sample Kolmogorov-Smirnov statistic ``ks`` (null if a side is empty).

    Values are counted in bins first, and one by one only where the greatest difference may lie.
    The counts are sorted into ranges; each range sums up its own counts and adds those of the
    ranges below it, so no feature is sorted in one task.
    """
    names = [*numbered_feature_columns(df, roles.feature_prefix), roles.amount]
    time = present(roles.time)
    rows = df.filter(time.isNotNull()).select((time < split).alias("early"), *(present(F.col(c).cast("double")).alias(c) for c in names))
    cells = rows.unpivot(["early"], names, "feature", "x").filter("x IS NOT NULL")
    # Kept in the shared folder: a range must hold the same values whenever it is read.
    ranged = _counts_that_matter(cells).repartitionByRange("feature", "x").withColumn("part", F.spark_partition_id()).checkpoint()

    totals = ranged.groupBy("feature", "part").agg(F.sum("before").alias("b"), F.sum("after").alias("a"))
    feature = Window.partitionBy("feature")
    lower = feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    below = totals.select(
        "feature",
        "part",
        *(F.coalesce(F.sum(c).over(lower), F.lit(0)).alias(f"{c}_below") for c in ("b", "a")),
        *(F.sum(c).over(feature).alias(f"{c}_all") for c in ("b", "a")),
    )
    upto = Window.partitionBy("feature", "part").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    running = ranged.select("feature", "part", F.sum("before").over(upto).alias("b"), F.sum("after").over(upto).alias("a"))
    share = lambda c: _share(F.col(c) + F.col(f"{c}_below"), f"{c}_all")
    found = running.join(below, ["feature", "part"]).groupBy("feature").agg(
        F.max("b_all").alias("n_before"), F.max("a_all").alias("n_after"), F.max(F.abs(share("b") - share("a"))).alias("ks")
    )
    every = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, names))).alias("feature"))
    return every.join(found, "feature", "left").select(
        "feature", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_before", "n_after")), "ks"
    )


# Reference SQL for tests (DuckDB).
_NAMES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
_CELLS = " UNION ALL ".join(f"SELECT '{c}' AS feature, {present_sql('Time')} < 86400 AS early, {present_sql(c)} AS x FROM card_txns" for c in _NAMES)
FEATURE_DRIFT_SQL = f"""
WITH cells AS (SELECT * FROM ({_CELLS}) WHERE early IS NOT NULL AND x IS NOT NULL),
shares AS (
  SELECT feature,
         count(*) FILTER (WHERE early) OVER upto / nullif(count(*) FILTER (WHERE early) OVER every, 0)::DOUBLE AS b,
         count(*) FILTER (WHERE NOT early) OVER upto / nullif(count(*) FILTER (WHERE NOT early) OVER every, 0)::DOUBLE AS a
  FROM cells WINDOW upto AS (PARTITION BY feature ORDER BY x), every AS (PARTITION BY feature))
SELECT feature, count(*) FILTER (WHERE early)::BIGINT AS n_before, count(*) FILTER (WHERE NOT early)::BIGINT AS n_after,
       (SELECT max(abs(b - a)) FROM shares s WHERE s.feature = cells.feature) AS ks
FROM cells GROUP BY feature
"""
