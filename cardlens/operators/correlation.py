"""Pearson correlation of every pair of numeric columns, missing values dropped pair by pair.

For k columns the pairwise-complete statistics are sums over rows where both values are
present: n_ij, sum x_i, sum x_j, sum x_i^2, sum x_j^2 and sum x_i x_j. Per Arrow batch
these are a handful of k x k matrix products (``M'M``, ``X'M``, ``(X*X)'M``, ``X'X`` with
X zero where missing and M the presence mask), so each task emits k*k partial rows and
Spark adds them up in a small aggregate. Values are shifted by each column's minimum
first, which keeps the sums well conditioned. The smallest and largest value of each column
over the rows it shares with another one travel along, so a column that is constant there is
told exactly and gives null, whatever the sums round to.

No row is ever exploded into pairs; the work per row is O(k^2) multiply-adds in BLAS.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.functions.missing import present, present_sql
from cardlens.schema import DEFAULT_ROLES, Roles, numeric_columns

_PARTIAL_SCHEMA = T.StructType(
    [T.StructField(c, T.IntegerType()) for c in ("i", "j")]
    + [T.StructField("n", T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in ("sx", "sy", "sxx", "syy", "sxy", "low_x", "high_x", "low_y", "high_y")]
)


def _partials(shift: np.ndarray):
    k = len(shift)
    ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((k, k))
        sx = np.zeros((k, k))
        sxx = np.zeros((k, k))
        sxy = np.zeros((k, k))
        low, high = np.full((k, k), np.inf), np.full((k, k), -np.inf)  # of x_i where x_j is present
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype(np.float64)
            x0 = np.where(m, x - shift, 0.0)
            n += mf.T @ mf
            sx += x0.T @ mf  # sx[i, j]: sum of x_i over rows where x_i and x_j are present
            sxx += (x0 * x0).T @ mf
            sxy += x0.T @ x0
            # Pairs seen to vary need no closer look; after the first batch few are left.
            open_ = ~(low < high)
            for j in np.flatnonzero(open_.any(axis=0)):
                i = np.flatnonzero(open_[:, j])
                shared = x[m[:, j]][:, i]
                low[i, j] = np.fmin(low[i, j], np.fmin.reduce(shared, axis=0, initial=np.inf))
                high[i, j] = np.fmax(high[i, j], np.fmax.reduce(shared, axis=0, initial=-np.inf))
        yield pd.DataFrame(
            {
                "i": ii.ravel().astype(np.int32),
                "j": jj.ravel().astype(np.int32),
                "n": n.ravel().round().astype(np.int64),
                "sx": sx.ravel(),
                "sy": sx.T.ravel(),
                "sxx": sxx.ravel(),
                "syy": sxx.T.ravel(),
                "sxy": sxy.ravel(),
                "low_x": low.ravel(),
                "high_x": high.ravel(),
                "low_y": low.T.ravel(),
                "high_y": high.T.ravel(),
            }
        )

    return run


def correlation_matrix(df: DataFrame, columns: list[str] | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row per ordered pair of numeric columns (diagonal included): feature_a,
    feature_b, corr. corr is null with fewer than 2 complete rows or zero variance."""
    cols = columns if columns is not None else numeric_columns(df, exclude=(roles.id,))
    k = len(cols)
    vals = df.select(*[present(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(cols)])
    mins = vals.agg(*[F.min(f"c{i}").alias(f"c{i}") for i in range(k)]).first()
    shift = np.array([0.0 if mins[f"c{i}"] is None else float(mins[f"c{i}"]) for i in range(k)])
    partial = vals.mapInPandas(_partials(shift), _PARTIAL_SCHEMA)
    s = partial.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        (F.min("low_x") < F.max("high_x")).alias("x_varies"),
        (F.min("low_y") < F.max("high_y")).alias("y_varies"),
    )
    nd = F.col("n").cast("double")
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / nd
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / nd
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / nd
    r = F.try_divide(cxy, F.sqrt(cxx * cyy))
    ok = (F.col("n") >= 2) & F.col("x_varies") & F.col("y_varies") & (cxx > 0) & (cyy > 0)
    corr = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
    names = F.array(*[F.lit(c) for c in cols])
    return s.select(
        F.element_at(names, F.col("i") + 1).alias("feature_a"),
        F.element_at(names, F.col("j") + 1).alias("feature_b"),
        corr.alias("corr"),
        F.col("i").alias("_i"),
        F.col("j").alias("_j"),
    )


def correlation_pairs(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Strict lower triangle: each unordered pair once, the later column as feature_a."""
    m = correlation_matrix(df, roles=roles)
    return m.where(F.col("_i") > F.col("_j")).select("feature_a", "feature_b", "corr")


def top_label_correlations(df: DataFrame, k: int = 10, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Columns ranked by |corr| with the label (null last, ties by name); the first k are
    taken and the label itself then dropped."""
    m = correlation_matrix(df, roles=roles).where(F.col("feature_b") == roles.label)
    ranked = m.select(F.col("feature_a").alias("feature"), F.abs("corr").alias("abs_corr"))
    top = ranked.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("feature").asc()).limit(k)
    # Ranks the k rows kept above, not the table.
    w = Window.orderBy(F.col("abs_corr").desc_nulls_last(), F.col("feature").asc())
    return top.where(F.col("feature") != roles.label).select(
        F.row_number().over(w).cast("bigint").alias("position"), "feature", "abs_corr"
    )


def matrix(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The ordered-pair table without helper columns."""
    return correlation_matrix(df, roles=roles).select("feature_a", "feature_b", "corr")


_NUMERIC = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"]
_LONG = (
    "SELECT rid, feature, x FROM (UNPIVOT (SELECT txn_id AS rid, "
    + ", ".join(f'{present_sql(c)}::DOUBLE AS "{c}"' for c in _NUMERIC)
    + " FROM card_txns) ON COLUMNS(* EXCLUDE (rid)) INTO NAME feature VALUE x)"
)


def _position_sql(name_col: str) -> str:
    return f"CASE {name_col} " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(_NUMERIC)) + " END"


# Reference SQL for tests (DuckDB): pairwise-complete Pearson correlation.
CORRELATION_MATRIX_SQL = f"""
WITH l AS ({_LONG}),
names AS (SELECT DISTINCT feature FROM l),
pairs AS (
  SELECT a.feature AS feature_a, b.feature AS feature_b, a.x AS xa, b.x AS xb
  FROM l a JOIN l b ON a.rid = b.rid)
SELECT n1.feature AS feature_a, n2.feature AS feature_b,
       CASE WHEN count(p.xa) >= 2 AND var_pop(p.xa) > 0 AND var_pop(p.xb) > 0 THEN corr(p.xa, p.xb) END AS corr
FROM names n1 CROSS JOIN names n2
LEFT JOIN pairs p ON p.feature_a = n1.feature AND p.feature_b = n2.feature
GROUP BY n1.feature, n2.feature
"""
CORRELATION_PAIRS_SQL = f"""
SELECT feature_a, feature_b, corr FROM ({CORRELATION_MATRIX_SQL}) m
WHERE ({_position_sql('feature_a')}) > ({_position_sql('feature_b')})
"""
TOP_LABEL_CORRELATIONS_SQL = f"""
WITH ranked AS (
  SELECT feature_a AS feature, abs(corr) AS abs_corr FROM ({CORRELATION_MATRIX_SQL}) m
  WHERE feature_b = 'Class' ORDER BY abs(corr) DESC NULLS LAST, feature_a LIMIT 10)
SELECT row_number() OVER (ORDER BY abs_corr DESC NULLS LAST, feature)::BIGINT AS position, feature, abs_corr
FROM ranked WHERE feature <> 'Class'
"""
