"""Physical plans: filters reach the Parquet scan, projections prune the read schema, global
quantiles attach their brackets without a join, a refined quantile pass pushes its bracket
to the scan, repeats shuffle only candidate records, and only the archive reader and the
correlation pass run Python."""

from cardlens.sources.archives import zip_csv_ingest
from cardlens import jobs
from support import SMALL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_class_filter_is_pushed(spark):
    plan = _plan(jobs.fraud_transactions(spark, SMALL))
    assert "PushedFilters: [IsNotNull(Class), EqualTo(Class,1)]" in plan


def test_amount_range_is_pushed(spark):
    plan = _plan(jobs.amount_range(spark, SMALL))
    assert "GreaterThanOrEqual(Amount,100.0)" in plan and "LessThanOrEqual(Amount,1000.0)" in plan


def test_trim_threshold_is_a_pushed_literal(spark):
    plan = _plan(jobs.quantile_trim(spark, SMALL))
    assert "PushedFilters: [IsNotNull(Amount), LessThanOrEqual(Amount," in plan


def test_projection_reads_only_its_columns(spark):
    assert "ReadSchema: struct<src_file:string>" in _plan(jobs.categorical_projection(spark, SMALL))
    assert "ReadSchema: struct<Amount:double,Class:bigint>" in _plan(jobs.class_summary(spark, SMALL))


def test_aggregates_are_partial_then_final(spark):
    plan = _plan(jobs.source_file_profile(spark, SMALL))
    assert plan.count("HashAggregate") >= 2 and "partial_count" in plan


def test_python_only_where_needed(spark):
    assert "MapInPandas" not in _plan(jobs.describe_numeric(spark, SMALL))
    assert "MapInPandas" not in _plan(jobs.csv_ingest(spark, SMALL))
    assert "MapInArrow" in _plan(zip_csv_ingest(spark.read.parquet(f"{SMALL}/landed_archives.parquet")))


def test_global_quantile_compares_no_row_with_every_rank(spark):
    plan = _plan(jobs.amount_quantile(spark, SMALL))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_repeats_shuffle_only_candidate_records(spark):
    from cardlens.operators import duplicates

    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    plan = _plan(duplicates.exact_duplicate_report(df, direct_max_rows=0))
    full_record_exchange = plan.index("Exchange hashpartitioning(src_file")
    # The record-hash join sits below the full-record exchange: only candidates reach it.
    assert "BroadcastHashJoin [_h" in plan[full_record_exchange:]


def test_describe_reads_columns_without_a_row_per_cell(spark):
    from cardlens.operators import profile

    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    plan = _plan(profile.describe_numeric(df))
    assert "stack(" not in plan and "Expand" not in plan
