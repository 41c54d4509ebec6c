"""Counts, class split and amount statistics.

All are global or single-key aggregates, which Spark runs as a partial aggregate in every
task followed by a small final one, so a hot class or file never lands whole in one
task. Shares of the total are computed over the already grouped rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.labels import class_label, percent_of
from cardlens.functions.missing import present, present_sql
from cardlens.functions.money import exact_money_sum
from cardlens.operators.quantiles import exact_quantiles
from cardlens.operators.ranking import smallest_rows
from cardlens.schema import DEFAULT_ROLES, Roles

# Reference SQL for tests (DuckDB dialect, over the card_txns table).
_AMT = present_sql("Amount")
ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n_rows FROM card_txns"
CLASS_DISTRIBUTION_SQL = """
SELECT Class,
       CASE WHEN Class = 0 THEN 'Legitimate' ELSE 'Fraudulent' END AS class_name,
       count(*)::BIGINT AS n,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM card_txns GROUP BY Class
"""
PERCENT_OF_TOTAL_SQL = """
SELECT Class, count(*)::BIGINT AS n, count(*) * 100.0 / sum(count(*)) OVER () AS pct
FROM card_txns GROUP BY Class
"""
AMOUNT_STATS_SQL = f"""
SELECT count({_AMT})::BIGINT AS n, min({_AMT}) AS min_amount, max({_AMT}) AS max_amount,
       sum(({_AMT})::DECIMAL(18,2))::DOUBLE / count({_AMT}) AS avg_amount,
       sum(({_AMT})::DECIMAL(18,2))::DOUBLE AS total_amount
FROM card_txns
"""
AVG_AMOUNT_BY_CLASS_SQL = f"SELECT Class, avg({_AMT}) AS avg_amount FROM card_txns GROUP BY Class"
AVG_FRAUD_AMOUNT_SQL = f"""
SELECT count(*)::BIGINT AS n, avg({_AMT}) AS avg_amount
FROM (SELECT * FROM card_txns WHERE Class = 1 ORDER BY txn_id LIMIT 1000)
"""
AMOUNT_QUANTILE_SQL = f"SELECT 0.99::DOUBLE AS p, quantile_cont({_AMT}, 0.99) AS value FROM card_txns"
AMOUNT_SUMMARY_SQL = f"""
SELECT avg({_AMT}) AS mean, quantile_cont({_AMT}, 0.5) AS median, stddev_samp({_AMT}) AS std,
       min({_AMT}) AS min, max({_AMT}) AS max
FROM card_txns
"""
CUSTOM_AGGREGATION_SQL = f"""
SELECT Class, count(*)::BIGINT AS n, min({_AMT}) AS min_amount, max({_AMT}) AS max_amount,
       avg({_AMT}) AS avg_amount, sum(({_AMT})::DECIMAL(18,2))::DOUBLE AS total_amount
FROM card_txns WHERE {_AMT} BETWEEN 100 AND 1000
GROUP BY Class
"""
CLASS_SUMMARY_SQL = f"""
SELECT Class,
       CASE WHEN Class = 0 THEN 'Legitimate' ELSE 'Fraudulent' END AS class_name,
       count(*)::BIGINT AS n,
       count(*) * 100.0 / sum(count(*)) OVER () AS pct,
       avg({_AMT}) AS avg_amount
FROM card_txns GROUP BY Class
"""
FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT floor({present_sql("Time")} / 3600.0)::BIGINT AS hour, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE Class = 1)::BIGINT AS n_fraud,
       count(*) FILTER (WHERE Class = 1) * 100.0 / count(*) AS fraud_pct
FROM card_txns WHERE {present_sql("Time")} IS NOT NULL GROUP BY 1
"""
SORT_BY_KEY_SQL = """
SELECT row_number() OVER (ORDER BY Class ASC NULLS FIRST)::BIGINT AS position, Class, count(*)::BIGINT AS n
FROM card_txns GROUP BY Class
"""


def row_count(df: DataFrame) -> DataFrame:
    """Exact number of rows, repeats and rows with missing values included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def class_counts(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows per label value (null its own group) with their share of all rows."""
    counts = df.groupBy(roles.label).agg(F.count(F.lit(1)).alias("n"))
    # The window runs over the grouped rows (one per label value), not over the table.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(roles.label, "n", percent_of(F.col("n"), total).alias("pct"))


def class_distribution(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Count, class name and percent of all rows per label value."""
    return class_counts(df, roles).select(
        roles.label, class_label(roles.label).alias("class_name"), "n", "pct"
    )


def class_summary(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """How much of the data is fraud, and what is the mean amount per class: count, name,
    percent of all rows and mean present amount per label value, in one aggregate."""
    counts = df.groupBy(roles.label).agg(F.count(F.lit(1)).alias("n"), F.avg(present(roles.amount)).alias("avg_amount"))
    # The window runs over the grouped rows (one per label value), not over the table.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        roles.label, class_label(roles.label).alias("class_name"), "n", percent_of(F.col("n"), total).alias("pct"), "avg_amount"
    )


def fraud_rate_by_hour(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows, frauds and fraud percent per hour of the capture window (hour = floor(Time /
    3600)); rows with a missing time are left out. One partial-aggregated group-by."""
    hour = F.floor(present(roles.time) / F.lit(3600.0)).cast("bigint")
    return (
        df.where(hour.isNotNull())
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(roles.label) == 1).alias("n_fraud"))
        .select("hour", "n", "n_fraud", percent_of("n_fraud", "n").alias("fraud_pct"))
    )


def percent_of_total(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return class_counts(df, roles)


def sort_by_key(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Label counts ranked ascending by label, null first, with a 1-based position."""
    counts = df.groupBy(roles.label).agg(F.count(F.lit(1)).alias("n"))
    # Ranks the grouped rows (one per label value), not the table.
    w = Window.orderBy(F.col(roles.label).asc_nulls_first())
    return counts.select(F.row_number().over(w).cast("bigint").alias("position"), roles.label, "n")


def amount_stats(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Count, min, max, mean and exact total of present amounts."""
    a = present(roles.amount)
    agg = df.agg(
        F.count(a).alias("n"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        exact_money_sum(roles.amount).alias("total_amount"),
    )
    return agg.select(
        "n",
        "min_amount",
        "max_amount",
        F.try_divide(F.col("total_amount"), F.col("n").cast("double")).alias("avg_amount"),
        "total_amount",
    )


def avg_amount_by_class(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return df.groupBy(roles.label).agg(F.avg(present(roles.amount)).alias("avg_amount"))


def avg_fraud_amount(df: DataFrame, limit: int | None = 1000, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Count and mean amount of the first ``limit`` fraud rows by row id (limit before mean)."""
    fraud = df.where(F.col(roles.label) == 1)
    if limit:
        fraud = smallest_rows(fraud, limit, roles.id)
    return fraud.agg(F.count(F.lit(1)).alias("n"), F.avg(present(roles.amount)).alias("avg_amount"))


def amount_quantile(df: DataFrame, p: float = 0.99, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Exact quantile of present amounts, linear interpolation; one row (p, value)."""
    return exact_quantiles(df.select(present(roles.amount).alias("x")), [], "x", [p]).select("p", "value")


def amount_summary(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Mean, exact median, sample std, min and max of present amounts."""
    a = present(roles.amount)
    moments = df.agg(
        F.count(a).alias("n"),
        F.avg(a).alias("mean"),
        F.stddev_samp(a).alias("std"),
        F.min(a).alias("min"),
        F.max(a).alias("max"),
    ).first()
    median = exact_quantiles(df.select(a.alias("x")), [], "x", [0.5])
    std = F.lit(moments["std"]).cast("double") if moments["n"] and moments["n"] >= 2 else F.lit(None).cast("double")
    return median.select(
        F.lit(moments["mean"]).cast("double").alias("mean"),
        F.col("value").alias("median"),
        std.alias("std"),
        F.lit(moments["min"]).cast("double").alias("min"),
        F.lit(moments["max"]).cast("double").alias("max"),
    )


Stage = Callable[[DataFrame], DataFrame]


def run_stages(df: DataFrame, stages: Sequence[Stage], limit: int | None = None) -> DataFrame:
    """Apply caller-supplied stages in order, then an optional final limit.

    The caller's sequence is read, never changed. ``limit`` of None or 0 means no limit.
    """
    out = df
    for stage in tuple(stages):
        out = out.transform(stage)
    if limit:
        out = out.limit(limit)
    return out


def amount_band_by_class_stages(lo: float = 100.0, hi: float = 1000.0, roles: Roles = DEFAULT_ROLES) -> list[Stage]:
    """The usual chain: keep amounts in [lo, hi], group by class, summarise, sort by class."""
    a = F.col(roles.amount)

    def keep_band(d: DataFrame) -> DataFrame:
        return d.where((a >= lo) & (a <= hi) & ~F.isnan(a))

    def by_class(d: DataFrame) -> DataFrame:
        return d.groupBy(roles.label).agg(
            F.count(F.lit(1)).alias("n"),
            F.min(roles.amount).alias("min_amount"),
            F.max(roles.amount).alias("max_amount"),
            F.avg(roles.amount).alias("avg_amount"),
            exact_money_sum(roles.amount).alias("total_amount"),
        )

    def sort_by_class(d: DataFrame) -> DataFrame:
        return d.orderBy(F.col(roles.label).asc_nulls_first())

    return [keep_band, by_class, sort_by_class]


def custom_aggregation(df: DataFrame, stages: Sequence[Stage] | None = None, limit: int | None = None, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    return run_stages(df, stages if stages is not None else amount_band_by_class_stages(roles=roles), limit)
