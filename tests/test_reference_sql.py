"""Each query with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from cardlens import jobs
from cardlens.operators import aggregate, correlation, deliveries, distributions, drift, duplicates, profile, sampling, select
from cardlens.plans import reports
from cardlens.sources import csv_text
from support import ODD, SMALL, assert_same_rows, duck

CASES = [
    ("row_count", jobs.row_count, aggregate.ROW_COUNT_SQL, None),
    ("class_distribution", jobs.class_distribution, aggregate.CLASS_DISTRIBUTION_SQL, ["Class"]),
    ("class_summary", jobs.class_summary, aggregate.CLASS_SUMMARY_SQL, ["Class"]),
    ("fraud_rate_by_hour", jobs.fraud_rate_by_hour, aggregate.FRAUD_RATE_BY_HOUR_SQL, ["hour"]),
    ("percent_of_total", jobs.percent_of_total, aggregate.PERCENT_OF_TOTAL_SQL, ["Class"]),
    ("amount_stats", jobs.amount_stats, aggregate.AMOUNT_STATS_SQL, None),
    ("avg_amount_by_class", jobs.avg_amount_by_class, aggregate.AVG_AMOUNT_BY_CLASS_SQL, ["Class"]),
    ("avg_fraud_amount", jobs.avg_fraud_amount, aggregate.AVG_FRAUD_AMOUNT_SQL, None),
    ("amount_quantile", jobs.amount_quantile, aggregate.AMOUNT_QUANTILE_SQL, None),
    ("amount_summary", jobs.amount_summary, aggregate.AMOUNT_SUMMARY_SQL, None),
    ("custom_aggregation", jobs.custom_aggregation, aggregate.CUSTOM_AGGREGATION_SQL, ["Class"]),
    ("sort_by_key", jobs.sort_by_key, aggregate.SORT_BY_KEY_SQL, ["position"]),
    ("table_scan", jobs.table_scan, select.TABLE_SCAN_SQL, ["txn_id"]),
    ("fraud_transactions", jobs.fraud_transactions, select.FRAUD_TRANSACTIONS_SQL, ["txn_id"]),
    ("legitimate_transactions", jobs.legitimate_transactions, select.LEGITIMATE_TRANSACTIONS_SQL, ["txn_id"]),
    ("amount_range", jobs.amount_range, select.AMOUNT_RANGE_SQL, ["txn_id"]),
    ("time_range", jobs.time_range, select.TIME_RANGE_SQL, ["txn_id"]),
    ("quantile_trim", jobs.quantile_trim, select.QUANTILE_TRIM_SQL, ["txn_id"]),
    ("numeric_projection", jobs.numeric_projection, select.NUMERIC_PROJECTION_SQL, None),
    ("categorical_projection", jobs.categorical_projection, select.CATEGORICAL_PROJECTION_SQL, None),
    ("feature_projection", jobs.feature_projection, select.FEATURE_PROJECTION_SQL, None),
    ("class_label", jobs.class_label, select.CLASS_LABEL_SQL, ["txn_id"]),
    ("limit_rows", jobs.limit_rows, select.LIMIT_ROWS_SQL, ["txn_id"]),
    ("prefix_sample", jobs.prefix_sample, sampling.PREFIX_SAMPLE_SQL, ["txn_id"]),
    ("describe_numeric", jobs.describe_numeric, profile.DESCRIBE_NUMERIC_SQL, ["feature"]),
    ("class_describe", jobs.class_describe, profile.CLASS_DESCRIBE_SQL, ["Class", "feature"]),
    ("feature_class_separation", jobs.feature_class_separation, profile.FEATURE_CLASS_SEPARATION_SQL, ["position"]),
    ("column_profile", jobs.column_profile, profile.COLUMN_PROFILE_SQL, ["position"]),
    ("missing_values", jobs.missing_values, profile.MISSING_VALUES_SQL, ["column_name"]),
    ("dtype_counts", jobs.dtype_counts, profile.DTYPE_COUNTS_SQL, ["dtype"]),
    ("dataset_overview", jobs.dataset_overview, profile.DATASET_OVERVIEW_SQL, None),
    ("size_estimate", jobs.size_estimate, profile.SIZE_ESTIMATE_SQL, None),
    ("correlation_matrix", jobs.correlation_matrix, correlation.CORRELATION_MATRIX_SQL, ["feature_a", "feature_b"]),
    ("correlation_pairs", jobs.correlation_pairs, correlation.CORRELATION_PAIRS_SQL, ["feature_a", "feature_b"]),
    ("exact_duplicate_report", jobs.exact_duplicate_report, duplicates.EXACT_DUPLICATE_REPORT_SQL, ["first_txn_id"]),
    ("dedup_transactions", jobs.dedup_transactions, duplicates.DEDUP_TRANSACTIONS_SQL, ["txn_id"]),
    ("source_file_profile", jobs.source_file_profile, duplicates.SOURCE_FILE_PROFILE_SQL, ["src_file"]),
    ("table_overwrite", jobs.table_overwrite, select.TABLE_SCAN_SQL, ["txn_id"]),
    ("clustered_layout", jobs.clustered_layout, select.TABLE_SCAN_SQL, ["txn_id"]),
    ("amount_histogram", jobs.amount_histogram, distributions.AMOUNT_HISTOGRAM_SQL, ["bin"]),
    ("time_histogram", jobs.time_histogram, distributions.TIME_HISTOGRAM_SQL, ["bin"]),
    ("feature_histogram", jobs.feature_histogram, distributions.FEATURE_HISTOGRAM_SQL, ["bin"]),
    ("time_histogram_by_class", jobs.time_histogram_by_class, distributions.TIME_HISTOGRAM_BY_CLASS_SQL, ["Class", "bin"]),
    ("amount_density_by_class", jobs.amount_density_by_class, distributions.AMOUNT_DENSITY_BY_CLASS_SQL, ["Class", "bin"]),
    ("amount_box_by_class", jobs.amount_box_by_class, distributions.AMOUNT_BOX_BY_CLASS_SQL, ["Class"]),
    ("time_box_by_class", jobs.time_box_by_class, distributions.TIME_BOX_BY_CLASS_SQL, ["Class"]),
    ("feature_kde_by_class", jobs.feature_kde_by_class, distributions.FEATURE_KDE_BY_CLASS_SQL, ["Class", "point"]),
    ("top_label_correlations", jobs.top_label_correlations, correlation.TOP_LABEL_CORRELATIONS_SQL, ["position"]),
    ("source_row_count", jobs.source_row_count, csv_text.SOURCE_ROW_COUNT_SQL, ["file_name"]),
    ("dataset_info", jobs.dataset_info, reports.DATASET_INFO_SQL, None),
    ("feature_statistics", jobs.feature_statistics, reports.FEATURE_STATISTICS_SQL, ["feature"]),
    ("format_metrics", jobs.format_metrics, reports.FORMAT_METRICS_SQL, ["metric"]),
    ("late_delivery_report", jobs.late_delivery_report, deliveries.LATE_DELIVERY_REPORT_SQL, ["src_file"]),
    ("file_duplicate_overlap", jobs.file_duplicate_overlap, deliveries.FILE_DUPLICATE_OVERLAP_SQL, ["first_file", "later_file"]),
    ("feature_drift", jobs.feature_drift, drift.FEATURE_DRIFT_SQL, ["feature"]),
]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql, keys):
    actual = job(spark, folder).toPandas()
    expected = duck(folder, sql)
    assert_same_rows(actual, expected, keys, rel=1e-7)
