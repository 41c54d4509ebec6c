"""Empty, one-row, one-class and oddly named inputs: results stay well-formed."""

import pytest
from pyspark.sql import functions as F

from cardlens.operators import aggregate, correlation, distributions, profile, sampling, select
from cardlens.plans import reports

SCHEMA = "txn_id bigint, src_file string, Time double, V1 double, V2 double, Amount double, Class bigint"


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def one_row(spark):
    return spark.createDataFrame([(0, "f.csv", 0.0, -1.0, 2.0, 0.0, 0)], SCHEMA)


def test_empty_table(empty):
    assert aggregate.row_count(empty).first()["n_rows"] == 0
    s = aggregate.amount_stats(empty).first()
    assert s["n"] == 0 and s["min_amount"] is None and s["total_amount"] is None and s["avg_amount"] is None
    assert aggregate.class_distribution(empty).count() == 0
    assert aggregate.amount_quantile(empty).first()["value"] is None
    summary = aggregate.amount_summary(empty).first()
    assert summary["median"] is None and summary["std"] is None
    assert distributions.amount_histogram(empty).count() == 0
    assert distributions.amount_box_by_class(empty).count() == 0
    assert distributions.feature_kde_by_class(empty).count() == 0
    desc = {r["feature"]: r for r in profile.describe_numeric(empty).collect()}
    assert desc["Amount"]["n"] == 0 and desc["Amount"]["p50"] is None
    assert sampling.exact_sample(empty, 0.2).count() == 0
    assert select.limit_rows(empty, 10).count() == 0
    assert all(r["corr"] is None for r in correlation.matrix(empty).collect())
    assert reports.dataset_info(empty).first()["fraud_pct"] is None


def test_one_row_table(one_row):
    d = {r["feature"]: r for r in profile.describe_numeric(one_row).collect()}
    assert d["Amount"]["n"] == 1 and d["Amount"]["std"] is None and d["Amount"]["p25"] == 0.0
    assert distributions.feature_kde_by_class(one_row).count() == 0
    hist = sorted(distributions.amount_histogram(one_row).collect(), key=lambda r: r["bin"])
    assert sum(r["n"] for r in hist) == 1 and hist[0]["bin_lo"] == -0.5
    assert all(r["corr"] is None for r in correlation.matrix(one_row).collect())
    assert sampling.exact_sample(one_row, 0.5).count() == 0


def test_odd_labels_are_their_own_groups(spark):
    rows = [(i, "f", float(i), 0.1 * i, 0.2, float(i), c) for i, c in enumerate([0, 0, 1, 2, None, None])]
    df = spark.createDataFrame(rows, SCHEMA)
    dist = {r["Class"]: (r["class_name"], r["n"]) for r in aggregate.class_distribution(df).collect()}
    assert dist == {0: ("Legitimate", 2), 1: ("Fraudulent", 1), 2: ("Fraudulent", 1), None: ("Fraudulent", 2)}
    assert select.fraud_transactions(df).count() == 1 and select.legitimate_transactions(df).count() == 2
    ranks = [(r["position"], r["Class"]) for r in aggregate.sort_by_key(df).collect()]
    assert sorted(ranks) == [(1, None), (2, 0), (3, 1), (4, 2)]


def test_feature_columns_keep_table_order(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, "x", 4.0)], "V1 double, V2 double, V10 double, Vendor string, value double")
    assert select.feature_projection(df).columns == ["V1", "V2", "V10", "Vendor"]
    assert select.feature_projection(df, k=2).columns == ["V1", "V2"]


def test_inclusive_bounds_and_zero_limit(one_row, spark):
    df = spark.createDataFrame([(i, "f", float(i), 0.0, 0.0, a, 0) for i, a in enumerate([99.99, 100.0, 1000.0, 1000.01])], SCHEMA)
    assert sorted(r["Amount"] for r in select.amount_range(df).collect()) == [100.0, 1000.0]
    assert select.amount_range(df, 1000.0, 100.0).count() == 0
    assert select.limit_rows(df, 0).count() == 4 and select.limit_rows(df, None).count() == 4
    with pytest.raises(ValueError):
        select.limit_rows(df, -1)
    assert select.amount_range(df, limit=1).first()["txn_id"] == 1


def test_nan_is_missing_everywhere(spark):
    df = spark.createDataFrame([(0, "f", 1.0, float("nan"), 1.0, float("nan"), 0), (1, "f", 2.0, 1.0, 2.0, 5.0, 0)], SCHEMA)
    assert aggregate.amount_stats(df).first()["n"] == 1
    prof = {r["column_name"]: r["n_missing"] for r in profile.column_profile(df).collect()}
    assert prof["V1"] == 1 and prof["Amount"] == 1
    assert select.table_scan(df).where(F.col("V1").isNull()).count() == 1


def test_describe_with_nulls_repeats_and_empty_columns(spark, one_row):
    rows = [
        (0, "f.csv", 0.0, -1.0, None, 0.0, 0),
        (1, "f.csv", 1.0, float("nan"), None, 5.0, 0),
        (2, "g.csv", 1.0, 2.0, None, 5.0, None),
        (3, "g.csv", 3.0, 2.0, None, 7.5, 1),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    whole = {r["feature"]: tuple(r)[1:] for r in profile.describe_numeric(df).collect()}
    assert whole["V1"] == pytest.approx((3, 1.0, 3**0.5, -1.0, 0.5, 2.0, 2.0, 2.0))
    assert whole["V2"] == (0, *[None] * 7)
    by_class = {(r["Class"], r["feature"]): tuple(r)[2:] for r in profile.class_describe(df).collect()}
    assert len(by_class) == 3 * 4
    assert by_class[0, "Amount"] == pytest.approx((2, 2.5, 12.5**0.5, 0.0, 1.25, 2.5, 3.75, 5.0))
    assert by_class[None, "V1"] == (1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)
    assert by_class[1, "V2"] == (0, *[None] * 7)
    for op in (profile.describe_numeric, profile.class_describe):
        assert {r["n"] for r in op(one_row).collect()} <= {0, 1}
    assert [r["n"] for r in profile.describe_numeric(df.limit(0)).collect()] == [0] * 5


def test_limit_reads_nan_as_null(spark):
    df = spark.createDataFrame([(i, "f", 1.0, float("nan"), 1.0, 2.0, 0) for i in range(5)], SCHEMA)
    for n in (2, 0, None, 9):
        out = select.limit_rows(df, n).collect()
        assert [r["txn_id"] for r in sorted(out)] == list(range(2 if n == 2 else 5)) and all(r["V1"] is None for r in out)


def test_constant_columns_have_no_correlation(spark):
    """0.01 is constant over the rows that it shares with V1, although sums of it round."""
    rows = [(i, "f", float(i), float(i * i) if i < 3 else None, 0.01 if i < 3 else 5.0, 1.0, 0) for i in range(6)]
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation.matrix(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["V1", "V2"] is None and got["V2", "V1"] is None and got["Amount", "Time"] is None
    assert got["V2", "Time"] > 0.8 and got["V1", "Time"] > 0.9
