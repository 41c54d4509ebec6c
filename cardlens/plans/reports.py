"""Dataset summaries and the text report.

Every figure comes from a Spark aggregate over the whole table; only the aggregates (a
few dozen numbers, bounded by the column and class counts) reach the driver, where the
report lines are assembled in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.frames import local_frame
from cardlens.functions.formatting import format_count, format_money, format_money_grouped, format_pct
from cardlens.functions.labels import percent_of
from cardlens.functions.missing import present, present_sql
from cardlens.functions.money import exact_money_sum
from cardlens.operators.aggregate import amount_stats, amount_summary, class_distribution
from cardlens.operators.profile import DESCRIBE_NUMERIC_SQL, describe_numeric, missing_values, schema_summary, size_estimate
from cardlens.schema import DEFAULT_ROLES, Roles, is_text_like


def format_metrics(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Display strings: one per class ('Legitimate: 1,234 (99.50%)') and the amount figures."""
    dist = class_distribution(df, roles)
    label = F.col(roles.label)
    classes = dist.select(
        F.concat(F.lit("class_"), F.coalesce(label.cast("string"), F.lit("null"))).alias("metric"),
        F.concat(F.col("class_name"), F.lit(": "), format_count("n"), F.lit(" ("), format_pct("pct"), F.lit("%)")).alias("text"),
    )
    stats = amount_stats(df, roles)
    figures = stats.select(
        F.inline(
            F.array(
                F.struct(F.lit("min_amount").alias("metric"), format_money("min_amount").alias("text")),
                F.struct(F.lit("max_amount").alias("metric"), format_money("max_amount").alias("text")),
                F.struct(F.lit("avg_amount").alias("metric"), format_money("avg_amount").alias("text")),
                F.struct(F.lit("total_amount").alias("metric"), format_money_grouped("total_amount").alias("text")),
            )
        )
    )
    return classes.unionByName(figures)


def dataset_info(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """One row over the whole table: counts, class split, amount figures, columns, features."""
    s = schema_summary(df, roles)
    a = present(roles.amount)
    agg = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(roles.label) == 1).alias("n_fraud"),
        F.count_if(F.col(roles.label) == 0).alias("n_legitimate"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.count(a).alias("_n"),
        exact_money_sum(roles.amount).alias("total_amount"),
    )
    return agg.select(
        "n_rows",
        "n_fraud",
        "n_legitimate",
        percent_of("n_fraud", "n_rows").alias("fraud_pct"),
        "min_amount",
        "max_amount",
        F.try_divide(F.col("total_amount"), F.col("_n").cast("double")).alias("avg_amount"),
        "total_amount",
        F.lit(s["n_columns"]).cast("bigint").alias("n_columns"),
        F.lit(s["n_features"]).cast("bigint").alias("n_features"),
        F.lit(s["first_feature"]).cast("string").alias("first_feature"),
        F.lit(s["last_feature"]).cast("string").alias("last_feature"),
    )


def feature_statistics(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> tuple[DataFrame, DataFrame]:
    """Numerical columns with describe statistics and categorical columns with their present
    count (one row per column except the row id), and the class split alongside."""
    desc = describe_numeric(df, roles).select(F.col("feature"), F.lit("numerical").alias("kind"), "n", "mean", "std", "min", "p25", "p50", "p75", "max")
    texts = [f.name for f in df.schema.fields if is_text_like(f.dataType) and f.name != roles.id]
    out = desc
    if texts:
        counts = df.agg(*[F.count(F.col(c)).alias(f"t{i}") for i, c in enumerate(texts)])
        nulls = [F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")]
        cat = counts.select(
            F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"t{i}").alias("n")) for i, c in enumerate(texts)]))
        ).select("feature", F.lit("categorical").alias("kind"), "n", *nulls)
        out = out.unionByName(cat)
    return out, class_distribution(df, roles)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("section", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def _money(x) -> str | None:
    return None if x is None else f"${x:.2f}"


def summary_report(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The ordered report lines: overview, feature breakdown, class split, amount statistics,
    feature range and data quality (position, section, metric, value)."""
    s = schema_summary(df, roles)
    size = size_estimate(df).first()
    lines: list[tuple[str, str, str]] = [
        ("overview", "total_records", f"{size['n_rows']:,}"),
        ("overview", "total_features", str(s["n_columns"])),
        ("overview", "dataset_size", f"{size['size_mib']:.2f} MB"),
        ("feature_breakdown", "numerical", str(s["n_numeric"])),
        ("feature_breakdown", "categorical", str(s["n_categorical"])),
    ]
    if roles.label in df.columns:
        dist = class_distribution(df, roles).orderBy(F.col(roles.label).asc_nulls_first()).collect()
        for r in dist:
            pct = "" if r["pct"] is None else f"{r['pct']:.2f}"
            lines.append(("class_distribution", r["class_name"], f"{r['n']:,} ({pct}%)"))
    if roles.amount in df.columns:
        a = amount_summary(df, roles).first()
        for metric, key in (("mean", "mean"), ("median", "median"), ("std_dev", "std"), ("min", "min"), ("max", "max")):
            lines.append(("amount_statistics", metric, _money(a[key])))
    if s["n_features"]:
        lines.append(("v_features", "total", str(s["n_features"])))
        lines.append(("v_features", "range", f"{s['first_feature']} to {s['last_feature']}"))
    missing = sorted(missing_values(df).collect(), key=lambda r: df.columns.index(r["column_name"]))
    if missing:
        for r in missing:
            lines.append(("data_quality", r["column_name"], f"{r['n_missing']:,} ({r['pct']:.2f}%)"))
    else:
        lines.append(("data_quality", "none", "No missing values found"))
    rows = [(i + 1, sec, met, val) for i, (sec, met, val) in enumerate(lines)]
    return local_frame(df.sparkSession, rows, REPORT_SCHEMA)


def write_report(report: DataFrame, folder: str) -> None:
    """Write the report as one ordered text file: ``section | metric: value`` per line."""
    line = F.concat_ws("", F.col("section"), F.lit(" | "), F.col("metric"), F.lit(": "), F.coalesce(F.col("value"), F.lit("")))
    report.orderBy("position").select(line.alias("value")).coalesce(1).write.mode("errorifexists").text(folder)


_AMOUNT = present_sql("Amount")
# Reference SQL for tests (DuckDB).
DATASET_INFO_SQL = f"""
SELECT count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE Class = 1)::BIGINT AS n_fraud,
       count(*) FILTER (WHERE Class = 0)::BIGINT AS n_legitimate,
       count(*) FILTER (WHERE Class = 1) * 100.0 / count(*) AS fraud_pct,
       min({_AMOUNT}) AS min_amount, max({_AMOUNT}) AS max_amount,
       sum(({_AMOUNT})::DECIMAL(18,2))::DOUBLE / count({_AMOUNT}) AS avg_amount,
       sum(({_AMOUNT})::DECIMAL(18,2))::DOUBLE AS total_amount,
       33::BIGINT AS n_columns, 28::BIGINT AS n_features, 'V1' AS first_feature, 'V28' AS last_feature
FROM card_txns
"""
FEATURE_STATISTICS_SQL = (
    "SELECT feature, 'numerical' AS kind, n, mean, std, min, p25, p50, p75, max FROM ("
    + DESCRIBE_NUMERIC_SQL
    + ") UNION ALL SELECT 'src_file', 'categorical', count(src_file)::BIGINT, NULL::DOUBLE, NULL::DOUBLE, "
    "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE FROM card_txns"
)
FORMAT_METRICS_SQL = f"""
WITH d AS (SELECT Class, count(*) AS n, count(*) * 100.0 / sum(count(*)) OVER () AS pct FROM card_txns GROUP BY Class),
a AS (SELECT min({_AMOUNT}) AS mn, max({_AMOUNT}) AS mx,
             sum(({_AMOUNT})::DECIMAL(18,2))::DOUBLE / count({_AMOUNT}) AS av,
             sum(({_AMOUNT})::DECIMAL(18,2))::DOUBLE AS tot FROM card_txns)
SELECT 'class_' || coalesce(Class::VARCHAR, 'null') AS metric,
       (CASE WHEN Class = 0 THEN 'Legitimate' ELSE 'Fraudulent' END) || ': ' || format('{{:,}}', n)
         || ' (' || printf('%.2f', pct) || '%)' AS text
FROM d
UNION ALL SELECT 'min_amount', printf('$%.2f', mn) FROM a
UNION ALL SELECT 'max_amount', printf('$%.2f', mx) FROM a
UNION ALL SELECT 'avg_amount', printf('$%.2f', av) FROM a
UNION ALL SELECT 'total_amount', '$' || format('{{:,.2f}}', tot) FROM a
"""
