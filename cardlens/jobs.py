"""One function per named query: ``(spark, tables_folder) -> DataFrame``.

``tables_folder`` holds the input tables as ``<name>.parquet``: ``card_txns`` (loaded
transactions), ``csv_lines`` (inbox CSV lines), ``landed_archives`` (zip archives) and
``feed_deliveries`` (records as a feed delivered them).
Jobs that write (the table store, exports, ingest) put their output in a fresh folder
under the session's shared folder (``spark.checkpoint.dir``). The ingest jobs each load into
a lasting table there, which they find again in the next run.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cardlens.frames import local_frame
from cardlens.operators import (
    aggregate,
    classifier,
    correlation,
    deliveries,
    distributions,
    drift,
    duplicates,
    outliers,
    profile,
    sampling,
    select,
)
from cardlens.plans import eda, ingest, reports
from cardlens.session import read_table, run_folder, table_folder
from cardlens.sources import archives as zips
from cardlens.sources import csv_text, feed_table, layout, store

log = logging.getLogger("cardlens")

CARD_TABLE = "card_txns"
LINES_TABLE = "csv_lines"
ARCHIVES_TABLE = "landed_archives"
DELIVERIES_TABLE = "feed_deliveries"


def cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CARD_TABLE)


def _optional(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    try:
        df = read_table(spark, folder, name)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


# Counts, class split and amount figures.
def class_summary(spark, folder):
    return aggregate.class_summary(cards(spark, folder))


def fraud_rate_by_hour(spark, folder):
    return aggregate.fraud_rate_by_hour(cards(spark, folder))


def row_count(spark, folder):
    return aggregate.row_count(cards(spark, folder))


def class_distribution(spark, folder):
    return aggregate.class_distribution(cards(spark, folder))


def percent_of_total(spark, folder):
    return aggregate.percent_of_total(cards(spark, folder))


def sort_by_key(spark, folder):
    return aggregate.sort_by_key(cards(spark, folder))


def amount_stats(spark, folder):
    return aggregate.amount_stats(cards(spark, folder)).select("n", "min_amount", "max_amount", "avg_amount", "total_amount")


def avg_amount_by_class(spark, folder):
    return aggregate.avg_amount_by_class(cards(spark, folder))


def avg_fraud_amount(spark, folder):
    return aggregate.avg_fraud_amount(cards(spark, folder), limit=1000)


def amount_quantile(spark, folder):
    return aggregate.amount_quantile(cards(spark, folder), 0.99)


def amount_summary(spark, folder):
    return aggregate.amount_summary(cards(spark, folder))


def custom_aggregation(spark, folder):
    return aggregate.custom_aggregation(cards(spark, folder))


def format_metrics(spark, folder):
    return reports.format_metrics(cards(spark, folder))


# Distributions and correlation.
def amount_histogram(spark, folder):
    return distributions.amount_histogram(cards(spark, folder))


def time_histogram(spark, folder):
    return distributions.time_histogram(cards(spark, folder))


def feature_histogram(spark, folder):
    return distributions.feature_histogram(cards(spark, folder))


def time_histogram_by_class(spark, folder):
    return distributions.time_histogram_by_class(cards(spark, folder))


def amount_density_by_class(spark, folder):
    return distributions.amount_density_by_class(cards(spark, folder))


def amount_box_by_class(spark, folder):
    return distributions.amount_box_by_class(cards(spark, folder))


def time_box_by_class(spark, folder):
    return distributions.time_box_by_class(cards(spark, folder))


def feature_kde_by_class(spark, folder):
    return distributions.feature_kde_by_class(cards(spark, folder))


def correlation_matrix(spark, folder):
    return correlation.matrix(cards(spark, folder))


def correlation_pairs(spark, folder):
    return correlation.correlation_pairs(cards(spark, folder))


def top_label_correlations(spark, folder):
    return correlation.top_label_correlations(cards(spark, folder))


# Filters, projections, limits and samples.
def table_scan(spark, folder):
    return select.table_scan(cards(spark, folder))


def fraud_transactions(spark, folder):
    return select.fraud_transactions(cards(spark, folder))


def legitimate_transactions(spark, folder):
    return select.legitimate_transactions(cards(spark, folder))


def amount_range(spark, folder):
    return select.amount_range(cards(spark, folder), 100.0, 1000.0)


def time_range(spark, folder):
    return select.time_range(cards(spark, folder), 0.0, 86400.0)


def quantile_trim(spark, folder):
    return select.quantile_trim(cards(spark, folder), 0.99)


def numeric_projection(spark, folder):
    return select.numeric_projection(cards(spark, folder))


def categorical_projection(spark, folder):
    return select.categorical_projection(cards(spark, folder))


def feature_projection(spark, folder):
    return select.feature_projection(cards(spark, folder))


def class_label(spark, folder):
    return select.class_labels(cards(spark, folder))


def limit_rows(spark, folder):
    return select.limit_rows(cards(spark, folder), 100)


def exact_sample(spark, folder):
    return sampling.exact_sample(cards(spark, folder), 0.2)


def sample_with_limit(spark, folder):
    return sampling.sample_with_limit(cards(spark, folder), 0.1, 50)


def head_preview(spark, folder):
    return sampling.head_preview(cards(spark, folder), 0.1)


def prefix_sample(spark, folder):
    return sampling.prefix_sample(cards(spark, folder), 0.2)


# Profiles and summaries.
def describe_numeric(spark, folder):
    return profile.describe_numeric(cards(spark, folder))


def class_describe(spark, folder):
    return profile.class_describe(cards(spark, folder))


def feature_class_separation(spark, folder):
    return profile.feature_class_separation(cards(spark, folder))


def approx_describe(spark, folder):
    return profile.approx_describe(cards(spark, folder))


def approx_amount_quantiles(spark, folder):
    return profile.approx_amount_quantiles(cards(spark, folder))


def column_profile(spark, folder):
    return profile.column_profile(cards(spark, folder))


def missing_values(spark, folder):
    return profile.missing_values(cards(spark, folder))


def dtype_counts(spark, folder):
    return profile.dtype_counts(cards(spark, folder))


def dataset_overview(spark, folder):
    return profile.dataset_overview(cards(spark, folder))


def size_estimate(spark, folder):
    return profile.size_estimate(cards(spark, folder))


def dataset_info(spark, folder):
    return reports.dataset_info(cards(spark, folder))


def feature_statistics(spark, folder):
    """The statistics; the class split that goes with them is written to a run folder."""
    statistics, split = reports.feature_statistics(cards(spark, folder))[:2]
    split.write.parquet(f"{run_folder(spark, 'feature_statistics')}/class_distribution")
    return statistics


def summary_report(spark, folder):
    """The report rows; the ordered text file is written to a run folder as well."""
    report = reports.summary_report(cards(spark, folder))
    reports.write_report(report, run_folder(spark, "summary_report"))
    return report


def complete_eda(spark, folder):
    return eda.complete_eda_table(cards(spark, folder), 0.2)


# Duplicates, per-file profile, model.
def exact_duplicate_report(spark, folder):
    return duplicates.exact_duplicate_report(cards(spark, folder))


def dedup_transactions(spark, folder):
    return duplicates.dedup_transactions(cards(spark, folder))


def source_file_profile(spark, folder):
    return duplicates.source_file_profile(cards(spark, folder))


def fraud_classifier(spark, folder):
    """Held-out scores. The model is saved to a run folder, and its held-out ROC AUC is
    logged and written beside it as a one-row table (``holdout_auc``)."""
    run = run_folder(spark, "fraud_model")
    result = classifier.fraud_classifier(cards(spark, folder), model_path=f"{run}/model")
    log.info("fraud classifier saved to %s/model; held-out ROC AUC %s", run, result.auc)
    local_frame(spark, [(result.auc,)], "auc double").write.mode("errorifexists").parquet(f"{run}/holdout_auc")
    return result.scored


# Sources.
def _loaded(classified: DataFrame, keys: list[str], source: Column, run: str) -> DataFrame:
    """The valid rows; rejected lines go to a quarantine table in the run folder. The lines
    are classified once."""
    classified.write.parquet(f"{run}/classified")
    staged = classified.sparkSession.read.parquet(f"{run}/classified")
    csv_text.rejected_lines(staged, source).write.parquet(f"{run}/quarantine")
    return csv_text.loaded_rows(staged, keys)


def csv_ingest(spark, folder):
    lines = read_table(spark, folder, LINES_TABLE)
    classified = csv_text.classify_lines(lines, ["file_name"])
    return _loaded(classified, ["file_name"], F.col("file_name"), run_folder(spark, "csv_ingest"))


def zip_csv_ingest(spark, folder):
    """The valid rows. The run folder lists archives without a CSV member, and archives and
    members that could not be read to their end (``unreadable_sources``)."""
    archives, run = read_table(spark, folder, ARCHIVES_TABLE), run_folder(spark, "zip_csv_ingest")
    zips.archives_without_csv(archives).write.parquet(f"{run}/archives_without_csv")
    loaded = _loaded(zips.zip_classified(archives), ["path", "member"], zips.archive_source(), run)
    staged = spark.read.parquet(f"{run}/classified")
    zips.unreadable_sources(staged, zips.archive_source()).write.parquet(f"{run}/unreadable_sources")
    return loaded


def bad_row_quarantine(spark, folder):
    """Write rejected lines to a table of their own and read it back."""
    rejects = ingest.quarantine(_optional(spark, folder, LINES_TABLE), _optional(spark, folder, ARCHIVES_TABLE))
    root = f"{run_folder(spark, 'bad_row_quarantine')}/quarantine"
    store.write_version(rejects, root)
    return store.read_current(spark, root)


def ingest_reconciliation(spark, folder):
    return csv_text.reconciliation(read_table(spark, folder, LINES_TABLE))


def source_row_count(spark, folder):
    return csv_text.source_row_count(read_table(spark, folder, LINES_TABLE))


def source_manifest(spark, folder):
    return zips.source_manifest(read_table(spark, folder, ARCHIVES_TABLE))


def _ingest(spark, folder) -> ingest.IngestResult:
    run = run_folder(spark, "ingest")
    return ingest.ingest_load(
        spark,
        _optional(spark, folder, LINES_TABLE),
        _optional(spark, folder, ARCHIVES_TABLE),
        table_root=table_folder(spark, folder, "transactions"),
        quarantine_root=table_folder(spark, folder, "quarantine"),
        work_folder=f"{run}/work",
    )


def ingest_load(spark, folder):
    return _ingest(spark, folder).table


def ingest_pipeline(spark, folder):
    """Load the first source that yields valid rows, landed archives before inbox lines,
    into the clustered table, then verify it: the verify summary with the source used."""
    run = run_folder(spark, "ingest_pipeline")
    name, result = ingest.ingest_first_source(
        spark,
        [
            (ARCHIVES_TABLE, None, _optional(spark, folder, ARCHIVES_TABLE)),
            (LINES_TABLE, _optional(spark, folder, LINES_TABLE), None),
        ],
        table_root=table_folder(spark, folder, "transactions"),
        quarantine_root=table_folder(spark, folder, "quarantine"),
        work_root=f"{run}/work",
    )
    return result.summary.select(F.lit(name).alias("source"), "*")


def verify_load(spark, folder):
    return _ingest(spark, folder).summary


def incremental_load(spark, folder):
    """Load the feed files that the lasting table does not know yet; the table afterwards. What
    the load changed is logged and written to a run folder (``report``)."""
    root = table_folder(spark, folder, "feed_transactions")
    report = feed_table.load_new_files(read_table(spark, folder, DELIVERIES_TABLE), root)
    log.info("%d new files: %d transactions added, %d relabelled", report.files, report.added, report.relabelled)
    row = (report.files, report.added, report.relabelled)
    local_frame(spark, [row], "files long, added long, relabelled long").write.parquet(f"{run_folder(spark, 'incremental_load')}/report")
    return feed_table.read_transactions(spark, root)


# Table store.
def table_overwrite(spark, folder):
    """Write the card table twice as the content of a table and read it back."""
    df = cards(spark, folder)
    root = f"{run_folder(spark, 'table_overwrite')}/transactions"
    rows = df.count()
    for _ in range(2):
        written = store.replace_table(df, root, expected_rows=rows)
        log.info("replaced %s with %d rows (%d files, %d bytes)", root, written.rows, written.n_files, written.n_bytes)
    return store.read_current(spark, root, like=df)


def clustered_layout(spark, folder):
    df = cards(spark, folder)
    root = f"{run_folder(spark, 'clustered_layout')}/transactions"
    store.clustered_write(df, root, "Amount")
    return store.read_current(spark, root, like=df)


def multi_column_layout(spark, folder):
    """Rewrite the card table so that a filter on any searched column skips data. How much it
    skips is written to the run folder (``skipped``)."""
    df, run = cards(spark, folder), run_folder(spark, "multi_column_layout")
    written = layout.multi_column_write(df, f"{run}/transactions")
    layout.skipped_by_filters(spark, f"{run}/transactions", bounds=written.bounds).coalesce(1).write.parquet(f"{run}/skipped")
    return store.read_current(spark, f"{run}/transactions", like=df)


def storage_stats(spark, folder):
    df = cards(spark, folder)
    root = f"{run_folder(spark, 'storage_stats')}/transactions"
    store.clustered_write(df, root, "Amount")
    return store.storage_stats(spark, root, like=df)


def csv_export(spark, folder):
    df = cards(spark, folder)
    out = f"{run_folder(spark, 'csv_export')}/export"
    written = store.export_csv(df, out)
    log.info("exported %d rows to %s: %d files, %d bytes", written.rows, out, written.n_files, written.n_bytes)
    return store.read_csv_export(spark, out, like=df)


# Feed deliveries, unusual transactions and drift.
def late_delivery_report(spark, folder):
    return deliveries.late_delivery_report(read_table(spark, folder, DELIVERIES_TABLE))


def file_duplicate_overlap(spark, folder):
    return deliveries.file_duplicate_overlap(read_table(spark, folder, DELIVERIES_TABLE))


def transaction_outliers(spark, folder):
    return outliers.transaction_outliers(cards(spark, folder))


def feature_drift(spark, folder):
    return drift.feature_drift(cards(spark, folder))
