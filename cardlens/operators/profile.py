"""Column profiles and descriptive statistics.

Exact figures of all numeric columns come from two passes over the table as it is stored
(:mod:`cardlens.operators.columns`). The approximate variant is a single pass with a mergeable
quantile sketch per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.frames import local_frame
from cardlens.functions.missing import is_missing, present, present_sql
from cardlens.operators import columns
from cardlens.schema import (
    DEFAULT_ROLES,
    Roles,
    dtype_name,
    feature_columns,
    is_numeric,
    is_text_like,
    numeric_columns,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_present(df: DataFrame, group_cols: list[str], cols: list[str]) -> DataFrame:
    """(group..., feature, x) with one row per present cell; NaN read as null and dropped.

    Written as one ``stack`` expression, which Spark plans as a single generator.
    """
    pairs = ", ".join(
        f"'{c.replace(chr(39), chr(92) + chr(39))}', nanvl(CAST({_quote(c)} AS DOUBLE), CAST(NULL AS DOUBLE))" for c in cols
    )
    stacked = df.selectExpr(*[_quote(g) for g in group_cols], f"stack({len(cols)}, {pairs}) AS (feature, x)")
    return stacked.where(F.col("x").isNotNull())


def describe_numeric(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per numeric column (row id excluded): n, mean, std, min, exact quartiles, max."""
    return columns.describe(df, numeric_columns(df, exclude=(roles.id,)), None, QUARTILES)


def class_describe(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """describe_numeric per label value (null its own group), label and row id excluded."""
    return columns.describe(df, numeric_columns(df, exclude=(roles.id, roles.label)), roles.label, QUARTILES)


def feature_class_separation(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """How far each model input (time, features, amount) moves between the classes.

    Per column: present count, mean and sample std of legitimate rows (label 0) and of
    fraudulent rows (any other label; rows without a label are left out), the difference
    of means (fraud minus legitimate) and the standardized difference, Cohen's d, with the
    pooled sample variance (SS_legit + SS_fraud) / (n_legit + n_fraud - 2). ``position``
    ranks the columns by |d|, largest first; columns without a d follow in table order.

    One pass: the columns are unpivoted and grouped by name, so each task keeps a few sums
    per (column, class) and only those are shuffled.
    """
    feats = feature_columns(df, roles.feature_prefix)
    cols = [c for c in df.columns if c == roles.time or c in feats or c == roles.amount]
    lab = F.col(roles.label)
    fraud = F.when(lab == 0, F.lit(False)).when(lab.isNotNull(), F.lit(True))
    labelled = df.select(fraud.alias("_fraud"), *cols).where(F.col("_fraud").isNotNull())
    long_df = unpivot_present(labelled, ["_fraud"], cols)
    x = F.col("x")

    def side(is_fraud: bool, name: str):
        v = F.when(F.col("_fraud") == F.lit(is_fraud), x)
        return [
            F.count(v).alias(f"n_{name}"),
            F.avg(v).alias(f"mean_{name}"),
            F.stddev_samp(v).alias(f"std_{name}"),
            (F.var_pop(v) * F.count(v)).alias(f"_ss_{name}"),
        ]

    stats = long_df.groupBy("feature").agg(*side(False, "legit"), *side(True, "fraud"))
    names = local_frame(df.sparkSession, [(c, i) for i, c in enumerate(cols)], "feature string, _pos int")
    j = names.join(stats, "feature", "left")
    n0, n1 = F.coalesce(F.col("n_legit"), F.lit(0)), F.coalesce(F.col("n_fraud"), F.lit(0))
    pooled = F.try_divide(F.col("_ss_legit") + F.col("_ss_fraud"), (n0 + n1 - 2).cast("double"))
    diff = F.col("mean_fraud") - F.col("mean_legit")
    d = F.when(n0 + n1 > 2, F.try_divide(diff, F.sqrt(pooled)))
    scored = j.select(
        "feature", "_pos", n0.cast("bigint").alias("n_legit"), "mean_legit", "std_legit",
        n1.cast("bigint").alias("n_fraud"), "mean_fraud", "std_fraud", diff.alias("mean_diff"), d.alias("effect_size"),
    )
    # One row per column, so this window sorts a handful of rows.
    w = Window.orderBy(F.abs("effect_size").desc_nulls_last(), F.col("_pos"))
    return scored.select(
        F.row_number().over(w).cast("bigint").alias("position"),
        "feature", "n_legit", "mean_legit", "std_legit", "n_fraud", "mean_fraud", "std_fraud", "mean_diff", "effect_size",
    )


def approx_describe(df: DataFrame, accuracy: int = 1000, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """describe_numeric in one pass: exact moments, quartiles from a sketch whose rank
    error is at most ``n / accuracy`` (0.1% by default).

    The columns are unpivoted and grouped by name, so each task keeps one small sketch per
    column and only the sketches are shuffled.
    """
    cols = numeric_columns(df, exclude=(roles.id,))
    x = F.col("x")
    stats = unpivot_present(df, [], cols).groupBy("feature").agg(
        F.count(x).alias("n"),
        F.avg(x).alias("mean"),
        F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"),
        F.percentile_approx(x, list(QUARTILES.values()), accuracy).alias("q"),
        F.max(x).alias("max"),
    )
    names = local_frame(df.sparkSession, [(c,) for c in cols], "feature string")
    j = names.join(stats, "feature", "left")
    return j.select(
        "feature",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.element_at("q", 1).alias("p25"),
        F.element_at("q", 2).alias("p50"),
        F.element_at("q", 3).alias("p75"),
        "max",
    )


def approx_amount_quantiles(df: DataFrame, probs=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Amount quantiles from a mergeable sketch, rank error at most ``n / accuracy``."""
    probs = [float(p) for p in probs]
    a = present(roles.amount)
    q = df.agg(F.percentile_approx(a, probs, accuracy).alias("q"))
    return q.select(F.posexplode(F.coalesce(F.col("q"), F.array(*[F.lit(None).cast("double")] * len(probs)))).alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("i") + 1).alias("p"), "value"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, Spark type name, present and missing counts.

    A cell is missing when null, or NaN in a floating column. One pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)
    ]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("bigint").alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(dtype_name(f.dataType)).alias("dtype"),
                (F.col("_rows") - F.col(f"m{i}")).alias("n_present"),
                F.col(f"m{i}").alias("n_missing"),
            )
            for i, f in enumerate(df.schema.fields)
        ]
    )
    return wide.select(F.inline(rows))


def missing_values(df: DataFrame) -> DataFrame:
    """Columns with at least one missing cell: count and percent of all rows."""
    prof = column_profile(df)
    return prof.where(F.col("n_missing") > 0).select(
        "column_name",
        "n_missing",
        (F.col("n_missing").cast("double") / (F.col("n_missing") + F.col("n_present")).cast("double") * 100.0).alias("pct"),
    )


def dtype_counts(df: DataFrame) -> DataFrame:
    """Number of columns per Spark type name, row id included (read from the schema)."""
    counts: dict[str, int] = {}
    for f in df.schema.fields:
        counts[dtype_name(f.dataType)] = counts.get(dtype_name(f.dataType), 0) + 1
    schema = T.StructType([T.StructField("dtype", T.StringType()), T.StructField("n_columns", T.LongType())])
    return local_frame(df.sparkSession, list(counts.items()), schema)


def schema_summary(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> dict:
    """Column counts by kind and the feature range, from the schema alone."""
    feats = feature_columns(df, roles.feature_prefix)
    return {
        "n_columns": len(df.columns),
        "n_numeric": len([f for f in df.schema.fields if is_numeric(f.dataType) and f.name != roles.id]),
        "n_categorical": len([f for f in df.schema.fields if is_text_like(f.dataType)]),
        "n_features": len(feats),
        "first_feature": feats[0] if feats else None,
        "last_feature": feats[-1] if feats else None,
    }


def dataset_overview(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Row and column counts, numeric and text column counts, feature count and range."""
    s = schema_summary(df, roles)
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows",
        F.lit(s["n_columns"]).cast("bigint").alias("n_columns"),
        F.lit(s["n_numeric"]).cast("bigint").alias("n_numeric"),
        F.lit(s["n_categorical"]).cast("bigint").alias("n_categorical"),
        F.lit(s["n_features"]).cast("bigint").alias("n_features"),
        F.lit(s["first_feature"]).cast("string").alias("first_feature"),
        F.lit(s["last_feature"]).cast("string").alias("last_feature"),
    )


def size_estimate(df: DataFrame) -> DataFrame:
    """Logical size: 8 bytes per numeric cell, null or not, plus UTF-8 bytes of strings."""
    n_numeric = len([f for f in df.schema.fields if is_numeric(f.dataType)])
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.sum(F.octet_length(F.col(c))).alias(f"s{i}") for i, c in enumerate(strings)]
    text_bytes = sum((F.coalesce(F.col(f"s{i}"), F.lit(0)) for i in range(len(strings))), F.lit(0).cast("bigint"))
    logical = (F.col("n_rows") * F.lit(8 * n_numeric) + text_bytes).cast("bigint")
    return df.agg(*aggs).select("n_rows", logical.alias("logical_bytes"), (logical / F.lit(1048576.0)).alias("size_mib"))


def _present_sql(c: str) -> str:
    return present_sql(c)


# Reference SQL for tests (DuckDB dialect).
_NUMERIC = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]
_UNPIVOT = (
    "SELECT feature, x FROM (UNPIVOT (SELECT "
    + ", ".join(f'({_present_sql(c)})::DOUBLE AS "{c}"' for c in _NUMERIC)
    + ', Class::DOUBLE AS "Class" FROM card_txns) ON COLUMNS(*) INTO NAME feature VALUE x)'
)
DESCRIBE_NUMERIC_SQL = f"""
SELECT feature, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM ({_UNPIVOT}) GROUP BY feature
"""
CLASS_DESCRIBE_SQL = (
    "SELECT Class, feature, count(x)::BIGINT AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min, "
    "quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max "
    "FROM (UNPIVOT (SELECT Class, "
    + ", ".join(f'({_present_sql(c)})::DOUBLE AS "{c}"' for c in _NUMERIC)
    + ' FROM card_txns) ON COLUMNS(* EXCLUDE (Class)) INTO NAME feature VALUE x) GROUP BY Class, feature'
)
_MODEL_INPUTS = ", ".join(f'({_present_sql(c)})::DOUBLE AS "{c}"' for c in _NUMERIC)
_SIDE_STATS = ", ".join(
    f"count(x) FILTER (WHERE fraud = {v})::BIGINT AS n_{name}, avg(x) FILTER (WHERE fraud = {v}) AS mean_{name}, "
    f"stddev_samp(x) FILTER (WHERE fraud = {v}) AS std_{name}, "
    f"var_pop(x) FILTER (WHERE fraud = {v}) * count(x) FILTER (WHERE fraud = {v}) AS ss_{name}"
    for v, name in ((0, "legit"), (1, "fraud"))
)
FEATURE_CLASS_SEPARATION_SQL = f"""
WITH cells AS (
  UNPIVOT (SELECT CASE WHEN Class = 0 THEN 0 ELSE 1 END AS fraud, {_MODEL_INPUTS}
           FROM card_txns WHERE Class IS NOT NULL)
  ON COLUMNS(* EXCLUDE (fraud)) INTO NAME feature VALUE x
),
stats AS (SELECT feature, {_SIDE_STATS} FROM cells GROUP BY feature),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}', {i})" for i, c in enumerate(_NUMERIC))}) t(feature, pos)),
scored AS (
  SELECT names.feature, pos, coalesce(n_legit, 0)::BIGINT AS n_legit, mean_legit, std_legit,
         coalesce(n_fraud, 0)::BIGINT AS n_fraud, mean_fraud, std_fraud, mean_fraud - mean_legit AS mean_diff,
         CASE WHEN coalesce(n_legit, 0) + coalesce(n_fraud, 0) > 2
                   AND (ss_legit + ss_fraud) / (coalesce(n_legit, 0) + coalesce(n_fraud, 0) - 2) > 0
              THEN (mean_fraud - mean_legit)
                   / sqrt((ss_legit + ss_fraud) / (coalesce(n_legit, 0) + coalesce(n_fraud, 0) - 2)) END AS effect_size
  FROM names LEFT JOIN stats ON names.feature = stats.feature
)
SELECT row_number() OVER (ORDER BY abs(effect_size) DESC NULLS LAST, pos)::BIGINT AS position, feature,
       n_legit, mean_legit, std_legit, n_fraud, mean_fraud, std_fraud, mean_diff, effect_size
FROM scored
"""
_ALL_COLUMNS = ["txn_id", "src_file"] + _NUMERIC + ["Class"]
_DTYPES = {"txn_id": "bigint", "src_file": "string", "Class": "bigint"}
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT {i + 1}::BIGINT AS position, '{c}' AS column_name, '{_DTYPES.get(c, 'double')}' AS dtype, "
    + (f'count({_present_sql(c)})::BIGINT' if c in _NUMERIC else f'count("{c}")::BIGINT')
    + " AS n_present, "
    + (f'(count(*) - count({_present_sql(c)}))::BIGINT' if c in _NUMERIC else f'(count(*) - count("{c}"))::BIGINT')
    + " AS n_missing FROM card_txns"
    for i, c in enumerate(_ALL_COLUMNS)
)
MISSING_VALUES_SQL = (
    f"SELECT column_name, n_missing, n_missing * 100.0 / (n_missing + n_present) AS pct "
    f"FROM ({COLUMN_PROFILE_SQL}) WHERE n_missing > 0"
)
DTYPE_COUNTS_SQL = (
    "SELECT * FROM (VALUES ('bigint', 2::BIGINT), ('string', 1::BIGINT), ('double', 30::BIGINT)) t(dtype, n_columns)"
)
DATASET_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS n_rows, 33::BIGINT AS n_columns, 31::BIGINT AS n_numeric, 1::BIGINT AS n_categorical,
       28::BIGINT AS n_features, 'V1' AS first_feature, 'V28' AS last_feature
FROM card_txns
"""
SIZE_ESTIMATE_SQL = """
SELECT count(*)::BIGINT AS n_rows,
       (count(*) * 8 * 32 + coalesce(sum(strlen(src_file)), 0))::BIGINT AS logical_bytes,
       (count(*) * 8 * 32 + coalesce(sum(strlen(src_file)), 0)) / 1048576.0 AS size_mib
FROM card_txns
"""
