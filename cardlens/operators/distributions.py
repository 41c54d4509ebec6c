"""The tables behind distribution charts: histograms, densities, box plots, violins.

Histogram edges are ``edge(i) = lo + i * (hi - lo) / B`` in double precision, with the last
edge exactly ``hi``; bins are half-open except the last. Edges are computed once from the
exact min and max and shipped as literals, so each histogram is two passes: min/max, then a
partial-aggregated count per bin. Empty bins come from ``sequence``, not from a join
against the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.frames import local_frame
from cardlens.functions.missing import present, present_sql
from cardlens.operators.columns import rows_by_label
from cardlens.operators.quantiles import quantiles_of_counts
from cardlens.operators.select import quantile_trim
from cardlens.schema import DEFAULT_ROLES, Roles, feature_columns


def bin_edges(lo: float, hi: float, bins: int) -> list[float]:
    """B + 1 edges from lo to hi; a constant column spans value +- 0.5."""
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    edges = [lo + i * (hi - lo) / bins for i in range(bins + 1)]
    edges[-1] = hi
    return edges


def bin_index(x: Column, edges: list[float]) -> Column:
    """0-based bin of ``x`` with ``edge(i) <= x < edge(i + 1)``; the last bin holds ``hi``."""
    bins = len(edges) - 1
    lo, hi = edges[0], edges[-1]
    arr = F.array(*[F.lit(float(e)) for e in edges])
    guess = F.least(F.floor((x - F.lit(lo)) / F.lit(hi - lo) * F.lit(float(bins))), F.lit(bins - 1)).cast("int")
    guess = F.greatest(guess, F.lit(0))
    # Correct the arithmetic guess against the exact edges.
    down = x < F.element_at(arr, guess + 1)
    up = (guess < bins - 1) & (x >= F.element_at(arr, guess + 2))
    return F.when(down, guess - 1).when(up, guess + 1).otherwise(guess)


def _edges_frame(spark: SparkSession, edges_by_key: dict, key_fields: list[T.StructField]) -> DataFrame:
    rows = []
    for key, edges in edges_by_key.items():
        for i in range(len(edges) - 1):
            rows.append((*key, i, float(edges[i]), float(edges[i + 1])))
    schema = T.StructType(
        key_fields
        + [T.StructField("bin", T.IntegerType()), T.StructField("bin_lo", T.DoubleType()), T.StructField("bin_hi", T.DoubleType())]
    )
    return local_frame(spark, rows, schema)


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Counts of present values of ``column`` in ``bins`` equal-width bins over [min, max].

    One row per bin (empty bins with n = 0); no rows when no value is present.
    """
    x = present(F.col(column).cast("double"))
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if st["lo"] is None:
        schema = "bin int, bin_lo double, bin_hi double, n bigint"
        return local_frame(df.sparkSession, [], schema)
    edges = bin_edges(st["lo"], st["hi"], bins)
    counts = (
        df.select(x.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy(bin_index(F.col("x"), edges).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_bins = _edges_frame(df.sparkSession, {(): edges}, [])
    return all_bins.join(counts, "bin", "left").select(
        "bin", "bin_lo", "bin_hi", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def amount_histogram(df: DataFrame, bins: int = 50, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return histogram(df, roles.amount, bins)


def time_histogram(df: DataFrame, bins: int = 50, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return histogram(df, roles.time, bins)


def feature_histogram(df: DataFrame, bins: int = 50, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Histogram of the first feature column in table order."""
    feats = feature_columns(df, roles.feature_prefix)
    if not feats:
        raise ValueError("no feature column")
    return histogram(df, feats[0], bins)


#: Parts in which the values of one class are compared with its fences.
CLASS_PARTS = 64


def _class_stats(df: DataFrame, label: str, x: Column, classes=None) -> list:
    src = df if classes is None else df.where(F.col(label).isin(list(classes)))
    rows = (
        src.select(F.col(label).alias("k"), x.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy("k")
        .agg(
            F.count("x").alias("n"),
            F.min("x").alias("lo"),
            F.max("x").alias("hi"),
            F.stddev_samp("x").alias("std"),
        )
        .collect()
    )
    return rows


def density_by_class(df: DataFrame, column: str, bins: int = 30, classes=(0, 1), roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per class, a density histogram with the class's own edges.

    density = n / (present values of the class * bin width), so densities times widths
    sum to 1. A class without present values gives no rows.
    """
    label = roles.label
    x = present(F.col(column).cast("double"))
    stats = _class_stats(df, label, x, classes)
    label_field = T.StructField(label, df.schema[label].dataType)
    spark = df.sparkSession
    if not stats:
        return local_frame(spark, [], T.StructType([label_field] + [
            T.StructField("bin", T.IntegerType()), T.StructField("bin_lo", T.DoubleType()), T.StructField("bin_hi", T.DoubleType()),
            T.StructField("n", T.LongType()), T.StructField("density", T.DoubleType())]))
    edges = {(r["k"],): bin_edges(r["lo"], r["hi"], bins) for r in stats}
    totals = {r["k"]: r["n"] for r in stats}
    idx = None
    for (k,), e in edges.items():
        branch = bin_index(F.col("x"), e)
        idx = F.when(F.col(label) == F.lit(k), branch) if idx is None else idx.when(F.col(label) == F.lit(k), branch)
    counts = (
        df.where(F.col(label).isin(list(totals)))
        .select(label, x.alias("x"))
        .where(F.col("x").isNotNull())
        .groupBy(label, idx.alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = _edges_frame(spark, edges, [label_field])
    total = F.create_map(*[v for k, n in totals.items() for v in (F.lit(k), F.lit(n))])
    joined = grid.join(counts, [label, "bin"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    density = F.col("n") / (total[F.col(label)].cast("double") * (F.col("bin_hi") - F.col("bin_lo")))
    return joined.select(label, "bin", "bin_lo", "bin_hi", "n", density.alias("density"))


def amount_density_by_class(df: DataFrame, bins: int = 30, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return density_by_class(df, roles.amount, bins, (0, 1), roles)


def histogram_by_class(df: DataFrame, column: str, bins: int = 50, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Common bins over all present values, counted per class (null its own group), with
    each count's percent of the class's present values."""
    label = roles.label
    x = present(F.col(column).cast("double"))
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    label_field = T.StructField(label, df.schema[label].dataType)
    if st["lo"] is None:
        return local_frame(spark, [], T.StructType([label_field] + [
            T.StructField("bin", T.IntegerType()), T.StructField("bin_lo", T.DoubleType()), T.StructField("bin_hi", T.DoubleType()),
            T.StructField("n", T.LongType()), T.StructField("pct_of_class", T.DoubleType())]))
    edges = bin_edges(st["lo"], st["hi"], bins)
    present_rows = df.select(label, x.alias("x")).where(F.col("x").isNotNull())
    counts = present_rows.groupBy(label, bin_index(F.col("x"), edges).alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    totals = present_rows.groupBy(label).agg(F.count(F.lit(1)).alias("_t"))
    arr_lo = F.array(*[F.lit(float(e)) for e in edges[:-1]])
    arr_hi = F.array(*[F.lit(float(e)) for e in edges[1:]])
    # Every (class, bin) pair: the classes present, each with the bins generated inline.
    grid = totals.select(label, "_t", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    cond = [grid[label].eqNullSafe(counts[label]), grid["bin"] == counts["bin"]]
    joined = grid.join(counts, cond, "left").select(grid[label], grid["bin"], grid["_t"], F.coalesce(counts["n"], F.lit(0)).cast("bigint").alias("n"))
    return joined.select(
        label,
        F.col("bin").cast("int").alias("bin"),
        F.element_at(arr_lo, F.col("bin") + 1).alias("bin_lo"),
        F.element_at(arr_hi, F.col("bin") + 1).alias("bin_hi"),
        "n",
        (F.col("n") / F.col("_t").cast("double") * 100.0).alias("pct_of_class"),
    )


def time_histogram_by_class(df: DataFrame, bins: int = 50, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return histogram_by_class(df, roles.time, bins, roles)


def box_by_class(df: DataFrame, column: str, whisker: float = 1.5, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per class (null label excluded): n, exact quartiles, whiskers and outlier count.

    Fences are ``q1 - whisker * IQR`` and ``q3 + whisker * IQR``; whiskers are the most
    extreme data values inside the fences. Equal values of a class are counted first, and
    both the quartiles and the figures at the fences come from those counts.
    """
    label = roles.label
    values = df.where(F.col(label).isNotNull()).select(label, present(F.col(column).cast("double")).alias("x")).where("x IS NOT NULL")
    counts = values.groupBy(label, "x").agg(F.count("*").alias("count"))
    quartiles = quantiles_of_counts(counts.withColumnRenamed("count", "n"), [label], ["x"], [0.25, 0.5, 0.75])
    box = quartiles.groupBy(label).agg(
        F.max("n").alias("rows"), *(F.max(F.when(F.col("p") == p, F.col("value"))).alias(name) for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")))
    )
    reach = whisker * (F.col("q3") - F.col("q1"))
    inside_low, inside_high = F.col("x") >= F.col("q1") - reach, F.col("x") <= F.col("q3") + reach
    # Each class is dealt out in parts, so one that has most rows does not fill a single task.
    part = F.pmod(F.hash("x"), F.lit(CLASS_PARTS)).alias("part")
    box = box.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(CLASS_PARTS - 1))))
    return (
        counts.select("*", part)
        .join(box, [label, "part"])
        .groupBy(label, F.col("rows").alias("n"), "q1", "median", "q3")
        .agg(
            F.min(F.when(inside_low, F.col("x"))).alias("whisker_lo"),
            F.max(F.when(inside_high, F.col("x"))).alias("whisker_hi"),
            F.coalesce(F.sum(F.when(~(inside_low & inside_high), F.col("count"))), F.lit(0)).alias("n_outliers"),
        )
    )


def amount_box_by_class(df: DataFrame, p: float = 0.99, whisker: float = 1.5, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Box figures of amounts per class after trimming above the overall p-quantile."""
    return box_by_class(quantile_trim(df, p, roles=roles), roles.amount, whisker, roles)


def time_box_by_class(df: DataFrame, whisker: float = 1.5, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return box_by_class(df, roles.time, whisker, roles)


def kde_by_class(df: DataFrame, column: str, points: int = 100, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Gaussian kernel density per class (null excluded) on ``points`` grid points.

    Bandwidth is Scott's rule ``h = std * n^(-1/5)``; the grid runs from ``min - 2h`` to
    ``max + 2h``. Every row adds its kernel to every grid point of its class (an exact
    evaluation). Each task adds them up in NumPy and passes on one sum per class and point.
    A class with n < 2 or zero variance gives no rows.
    """
    label = roles.label
    x = present(F.col(column).cast("double"))
    stats = _class_stats(df.where(F.col(label).isNotNull()), label, x)
    spark = df.sparkSession
    label_field = T.StructField(label, df.schema[label].dataType)
    params = []
    for r in stats:
        n, std = r["n"], r["std"]
        if n is None or n < 2 or std is None or std == 0:
            continue
        h = std * n ** (-1.0 / 5.0)
        lo, hi = r["lo"] - 2 * h, r["hi"] + 2 * h
        params.append((r["k"], float(h), float(lo), float(hi), float((hi - lo) / (points - 1)), int(n)))
    if not params:
        return local_frame(spark, [], T.StructType([label_field, T.StructField("point", T.IntegerType()),
                                                      T.StructField("x", T.DoubleType()), T.StructField("density", T.DoubleType())]))
    # Grid points ascend by equal steps; the last one is the upper end itself.
    curves = {k: (h, n, np.append(np.arange(points - 1) * step + lo, hi)) for k, h, lo, hi, step, n in params}
    kernels = df.select(label, x.alias("x")).where("x IS NOT NULL").mapInArrow(
        _kernel_sums({k: (h, grid) for k, (h, _, grid) in curves.items()}), T.StructType([label_field, T.StructField("sums", T.ArrayType(T.DoubleType()))])
    )
    sums = kernels.select(label, F.posexplode("sums").alias("point", "s")).groupBy(label, "point").agg(F.sum("s").alias("s"))
    grid = local_frame(
        spark,
        [(k, i, float(g), float(n * h * math.sqrt(2 * math.pi))) for k, (h, n, grid) in curves.items() for i, g in enumerate(grid)],
        T.StructType([label_field, T.StructField("point", T.IntegerType()), T.StructField("x", T.DoubleType()), T.StructField("norm", T.DoubleType())]),
    )
    return grid.join(sums, [label, "point"]).select(label, "point", "x", (F.col("s") / F.col("norm")).alias("density"))


def _kernel_sums(curves: dict):
    """Per class the Gaussian kernels of all its rows, summed at each grid point, once per task."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            kind, name = batch.schema.field(0).type, batch.schema.names[0]
            for value, x in rows_by_label(batch, True):
                if value in curves:
                    h, grid = curves[value]
                    z = (grid - x) / h
                    sums[value] = sums.get(value, 0) + np.exp(-0.5 * z * z).sum(axis=0)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array([*sums], kind), pa.array([*sums.values()], pa.list_(pa.float64()))], names=[name, "sums"])

    return summed


def feature_kde_by_class(df: DataFrame, points: int = 100, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Violin data: kernel density of the first feature column per class."""
    feats = feature_columns(df, roles.feature_prefix)
    if not feats:
        raise ValueError("no feature column")
    return kde_by_class(df, feats[0], points, roles)


# Reference SQL for tests (DuckDB). Edges are lo + i * (hi - lo) / B with the last edge exactly hi;
# a value falls in the bin whose edges hold it, the last bin closed on the right.
def _histogram_sql(column: str, bins: int) -> str:
    x = present_sql(column)
    return f"""
WITH v AS (SELECT {x} AS x FROM card_txns WHERE {x} IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v HAVING count(*) > 0),
b AS (SELECT i::INTEGER AS bin, lo + i * (hi - lo) / {bins} AS bin_lo,
             CASE WHEN i = {bins - 1} THEN hi ELSE lo + (i + 1) * (hi - lo) / {bins} END AS bin_hi
      FROM s, range({bins}) t(i))
SELECT bin, bin_lo, bin_hi,
       (SELECT count(*) FROM v WHERE x >= bin_lo AND (x < bin_hi OR (bin = {bins - 1} AND x <= bin_hi)))::BIGINT AS n
FROM b
"""


AMOUNT_HISTOGRAM_SQL = _histogram_sql("Amount", 50)
TIME_HISTOGRAM_SQL = _histogram_sql("Time", 50)
FEATURE_HISTOGRAM_SQL = _histogram_sql("V1", 50)

_T = present_sql("Time")
TIME_HISTOGRAM_BY_CLASS_SQL = f"""
WITH v AS (SELECT Class, {_T} AS x FROM card_txns WHERE {_T} IS NOT NULL),
s AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
b AS (SELECT i::INTEGER AS bin, lo + i * (hi - lo) / 50 AS bin_lo,
             CASE WHEN i = 49 THEN hi ELSE lo + (i + 1) * (hi - lo) / 50 END AS bin_hi FROM s, range(50) t(i)),
c AS (SELECT Class, count(*) AS total FROM v GROUP BY Class)
SELECT c.Class, b.bin, b.bin_lo, b.bin_hi,
       (SELECT count(*) FROM v WHERE v.Class IS NOT DISTINCT FROM c.Class AND x >= b.bin_lo
          AND (x < b.bin_hi OR (b.bin = 49 AND x <= b.bin_hi)))::BIGINT AS n,
       (SELECT count(*) FROM v WHERE v.Class IS NOT DISTINCT FROM c.Class AND x >= b.bin_lo
          AND (x < b.bin_hi OR (b.bin = 49 AND x <= b.bin_hi))) * 100.0 / c.total AS pct_of_class
FROM c, b
"""

_A = present_sql("Amount")
AMOUNT_DENSITY_BY_CLASS_SQL = f"""
WITH v AS (SELECT Class, {_A} AS x FROM card_txns WHERE {_A} IS NOT NULL AND Class IN (0, 1)),
s AS (SELECT Class, count(*) AS total,
             CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v GROUP BY Class),
b AS (SELECT Class, total, i::INTEGER AS bin, lo + i * (hi - lo) / 30 AS bin_lo,
             CASE WHEN i = 29 THEN hi ELSE lo + (i + 1) * (hi - lo) / 30 END AS bin_hi FROM s, range(30) t(i)),
n AS (SELECT b.*, (SELECT count(*) FROM v WHERE v.Class = b.Class AND x >= b.bin_lo
          AND (x < b.bin_hi OR (b.bin = 29 AND x <= b.bin_hi)))::BIGINT AS n FROM b)
SELECT Class, bin, bin_lo, bin_hi, n, n / (total * (bin_hi - bin_lo)) AS density FROM n
"""


def _box_sql(column: str, source: str) -> str:
    x = present_sql(column)
    return f"""
WITH v AS (SELECT Class, {x} AS x FROM ({source}) WHERE {x} IS NOT NULL AND Class IS NOT NULL),
q AS (SELECT Class, count(*)::BIGINT AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY Class),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.Class, f.n, f.q1, f.median, f.q3,
       (SELECT min(x) FROM v WHERE v.Class = f.Class AND x >= f.lf) AS whisker_lo,
       (SELECT max(x) FROM v WHERE v.Class = f.Class AND x <= f.uf) AS whisker_hi,
       (SELECT count(*) FROM v WHERE v.Class = f.Class AND (x < f.lf OR x > f.uf))::BIGINT AS n_outliers
FROM f
"""


AMOUNT_BOX_BY_CLASS_SQL = _box_sql(
    "Amount",
    f"SELECT * FROM card_txns WHERE {_A} <= (SELECT quantile_cont({_A}, 0.99) FROM card_txns)",
)
TIME_BOX_BY_CLASS_SQL = _box_sql("Time", "SELECT * FROM card_txns")

_V1 = present_sql("V1")
FEATURE_KDE_BY_CLASS_SQL = f"""
WITH v AS (SELECT Class, {_V1} AS x FROM card_txns WHERE {_V1} IS NOT NULL AND Class IS NOT NULL),
s AS (SELECT Class, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi
      FROM v GROUP BY Class HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT Class, n, h, i::INTEGER AS point,
             CASE WHEN i = 99 THEN hi + 2 * h ELSE i * (((hi + 2 * h) - (lo - 2 * h)) / 99) + (lo - 2 * h) END AS gx
      FROM s, range(100) t(i))
SELECT g.Class, g.point, g.gx AS x,
       sum(exp(-0.5 * ((g.gx - v.x) / g.h) * ((g.gx - v.x) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN v ON v.Class = g.Class
GROUP BY g.Class, g.point, g.gx, g.n, g.h
"""
