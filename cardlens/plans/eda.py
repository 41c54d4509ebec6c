"""Complete exploratory analysis on one random sample.

One exact-size sample (default 20%) is drawn and checkpointed to the shared folder, so
every analysis reads the same rows and a lost executor re-reads the checkpoint instead
of recomputing the sample. Then every analysis runs on it: profiles, descriptive
statistics, distributions, box figures, densities, correlations and the report. Each
result is a small table; :func:`flatten` turns them into one long table of strings for
storage or display.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators import aggregate, correlation, distributions, profile
from cardlens.operators.sampling import DEFAULT_SEED, exact_sample
from cardlens.plans.reports import feature_statistics, summary_report
from cardlens.schema import DEFAULT_ROLES, Roles

STEPS: dict[str, tuple[Callable[[DataFrame, Roles], DataFrame], list[str]]] = {
    "column_profile": (lambda d, r: profile.column_profile(d), ["column_name"]),
    "missing_values": (lambda d, r: profile.missing_values(d), ["column_name"]),
    "dtype_counts": (lambda d, r: profile.dtype_counts(d), ["dtype"]),
    "feature_statistics": (lambda d, r: feature_statistics(d, r)[0], ["feature"]),
    "class_distribution": (lambda d, r: aggregate.class_distribution(d, r), ["Class"]),
    "amount_histogram": (lambda d, r: distributions.amount_histogram(d, roles=r), ["bin"]),
    "time_histogram": (lambda d, r: distributions.time_histogram(d, roles=r), ["bin"]),
    "feature_histogram": (lambda d, r: distributions.feature_histogram(d, roles=r), ["bin"]),
    "amount_density_by_class": (lambda d, r: distributions.amount_density_by_class(d, roles=r), ["Class", "bin"]),
    "amount_box_by_class": (lambda d, r: distributions.amount_box_by_class(d, roles=r), ["Class"]),
    "time_box_by_class": (lambda d, r: distributions.time_box_by_class(d, roles=r), ["Class"]),
    "feature_kde_by_class": (lambda d, r: distributions.feature_kde_by_class(d, roles=r), ["Class", "point"]),
    "feature_class_separation": (lambda d, r: profile.feature_class_separation(d, r), ["position"]),
    "correlation_pairs": (lambda d, r: correlation.correlation_pairs(d, r), ["feature_a", "feature_b"]),
    "top_label_correlations": (lambda d, r: correlation.top_label_correlations(d, roles=r), ["position"]),
    "summary_report": (lambda d, r: summary_report(d, r), ["position"]),
}


def flatten(step: str, result: DataFrame, keys: list[str]) -> DataFrame:
    """(step, item, metric, value) strings: one row per non-key cell of ``result``."""
    values = [c for c in result.columns if c not in keys]
    item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in keys])
    cells = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value")) for c in values])
    return result.select(F.lit(step).alias("step"), item.alias("item"), F.inline(cells))


def complete_eda(
    df: DataFrame,
    fraction: float | None = 0.2,
    seed: int = DEFAULT_SEED,
    roles: Roles = DEFAULT_ROLES,
    steps: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Draw one sample and run every analysis on it; results by step name.

    The sample is checkpointed (the session's checkpoint folder must be set).
    """
    sample = exact_sample(df, fraction, seed, roles=roles).checkpoint(eager=True)
    out = {}
    for name in steps or list(STEPS):
        fn, _ = STEPS[name]
        out[name] = fn(sample, roles)
    return out


def complete_eda_table(df: DataFrame, fraction: float | None = 0.2, seed: int = DEFAULT_SEED, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """All results of :func:`complete_eda` as one long table of strings."""
    results = complete_eda(df, fraction, seed, roles)
    parts = [flatten(name, res, [k if k != "Class" else roles.label for k in STEPS[name][1]]) for name, res in results.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
