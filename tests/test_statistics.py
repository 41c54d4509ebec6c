"""Quantiles, top-n, samples, histograms, box figures, densities and correlation against
NumPy and pandas computed directly, on small tables built here (with ties, nulls, NaN,
constant columns and one-row groups)."""

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardlens.operators import correlation, distributions, ranking, sampling
from cardlens.operators.quantiles import exact_quantiles

TINY = [
    # txn_id, Time, V1, V2, V3, Amount, Class
    (0, 0.0, -1.0, 2.0, 7.0, 0.00, 0),
    (1, 0.0, -0.5, 1.0, 7.0, 10.00, 0),
    (2, 10.0, 0.0, None, 7.0, 20.00, 0),
    (3, 20.0, 0.5, -1.0, 7.0, 30.00, 0),
    (4, 30.0, 1.0, -2.0, 7.0, 40.00, 0),
    (5, 40.0, 1.5, float("nan"), 7.0, 100.00, 0),
    (6, 50.0, 2.0, -4.0, 7.0, 5000.00, 0),
    (7, 60.0, -3.0, 6.0, 7.0, 99.99, 1),
    (8, 80.0, -4.0, 8.0, 7.0, 1000.00, 1),
    (9, 100.0, -5.0, 10.0, 7.0, 1000.01, 1),
]
TINY_SCHEMA = "txn_id bigint, Time double, V1 double, V2 double, V3 double, Amount double, Class bigint"


@pytest.fixture
def tiny(spark):
    return spark.createDataFrame(TINY, TINY_SCHEMA)


def _np_quantile(values, p):
    return float(np.quantile(np.asarray(values, dtype=float), p))


@settings(max_examples=15, deadline=None)
@given(
    values=st.lists(st.sampled_from([0.0, 1.0, 1.0, 9.99, 99.99, -3.5, 1e6]) | st.floats(-1e3, 1e3), min_size=1, max_size=60),
    p=st.sampled_from([0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]),
)
def test_exact_quantile_matches_numpy(spark, values, p):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    direct = exact_quantiles(df, [], "x", [p]).first()["value"]
    assert math.isclose(direct, _np_quantile(values, p), rel_tol=1e-12, abs_tol=1e-9)


def test_grouped_quantiles_with_empty_and_single_groups(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 4.0), ("b", 5.0), ("c", None), (None, 7.0), (None, 9.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(df, ["g"], "x", [0.5]).collect()}
    assert got[("a", 0.5)] == 2.5
    assert got[("b", 0.5)] == 5.0
    assert got[(None, 0.5)] == 8.0
    assert ("c", 0.5) not in got  # a group with no present value has no statistics row


def test_smallest_rows_refines_to_exact_cut(spark):
    df = spark.range(0, 5000).withColumn("k", F.xxhash64(F.lit(7), F.col("id")))
    expected = sorted(r["id"] for r in df.orderBy("k", "id").limit(1234).collect())
    got = sorted(r["id"] for r in ranking.smallest_rows(df, 1234, F.col("k"), "id", direct=50, buckets=8).collect())
    assert got == expected


def test_smallest_rows_with_tied_keys(spark):
    df = spark.range(0, 300).withColumn("k", (F.col("id") % 3).cast("bigint"))
    got = sorted(r["id"] for r in ranking.smallest_rows(df, 150, F.col("k"), "id", direct=10, buckets=4).collect())
    expected = sorted(r["id"] for r in df.orderBy("k", "id").limit(150).collect())
    assert got == expected


def test_exact_sample_size_and_stability(spark):
    df = spark.range(0, 1001).withColumnRenamed("id", "txn_id").withColumn("Amount", F.lit(1.0))
    a = sampling.exact_sample(df, 0.29)
    b = sampling.exact_sample(df.repartition(7), 0.29)
    ids_a = sorted(r["txn_id"] for r in a.collect())
    assert len(ids_a) == int(1001 * 0.29)
    assert ids_a == sorted(r["txn_id"] for r in b.collect())
    assert sampling.exact_sample(df, 0).count() == 1001
    assert sampling.exact_sample(df, 1.0).count() == 1001
    assert sampling.sample_with_limit(df, 0.5, 7).count() == 7
    assert sampling.head_preview(df, 0.1).count() == 5


def test_histogram_counts_cents_by_its_edges(spark):
    values = [i / 100 for i in range(501)]
    df = spark.createDataFrame([(v,) for v in values], "Amount double")
    got = distributions.histogram(df, "Amount", 50).orderBy("bin").collect()
    edges = np.array([0.0 + i * (5.0 - 0.0) / 50 for i in range(51)])
    counts = np.array([sum(a <= v < b or v == b == 5.0 for v in values) for a, b in zip(edges, edges[1:])])
    assert [r["n"] for r in got] == counts.tolist()
    assert [r["bin_lo"] for r in got] == edges[:-1].tolist()
    assert got[-1]["bin_hi"] == edges[-1]


def test_histogram_constant_column_and_empty(spark, tiny):
    got = distributions.histogram(tiny, "V3", 5).orderBy("bin").collect()
    assert [r["n"] for r in got] == [0, 0, 10, 0, 0]
    assert got[0]["bin_lo"] == 6.5 and got[-1]["bin_hi"] == 7.5
    empty = spark.createDataFrame([], "Amount double")
    assert distributions.histogram(empty, "Amount").count() == 0


def test_time_histogram_on_tiny(tiny):
    got = distributions.histogram(tiny, "Time", 5).orderBy("bin").collect()
    assert [r["n"] for r in got] == [3, 2, 2, 1, 2]


def test_density_integrates_to_one(tiny):
    rows = distributions.density_by_class(tiny, "Amount", 30).collect()
    for cls in (0, 1):
        total = sum(r["density"] * (r["bin_hi"] - r["bin_lo"]) for r in rows if r["Class"] == cls)
        assert math.isclose(total, 1.0, rel_tol=1e-9)


def test_box_by_class_against_brute_force(tiny):
    got = {r["Class"]: r for r in distributions.box_by_class(tiny, "Amount").collect()}
    for cls, vals in ((0, [0, 10, 20, 30, 40, 100, 5000]), (1, [99.99, 1000.0, 1000.01])):
        q1, med, q3 = (float(np.quantile(vals, q)) for q in (0.25, 0.5, 0.75))
        lo_f, hi_f = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[cls]
        assert (r["q1"], r["median"], r["q3"]) == pytest.approx((q1, med, q3))
        assert r["whisker_lo"] == min(v for v in vals if v >= lo_f)
        assert r["whisker_hi"] == max(v for v in vals if v <= hi_f)
        assert r["n_outliers"] == sum(1 for v in vals if v < lo_f or v > hi_f)


def test_kde_against_brute_force(tiny):
    got = distributions.kde_by_class(tiny, "V1", 100).collect()
    for cls in (0, 1):
        x = np.array([r[2] for r in TINY if r[6] == cls])
        h = x.std(ddof=1) * len(x) ** (-0.2)
        grid = np.linspace(x.min() - 2 * h, x.max() + 2 * h, 100)
        dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
        rows = sorted((r for r in got if r["Class"] == cls), key=lambda r: r["point"])
        assert np.allclose([r["x"] for r in rows], grid, rtol=1e-12)
        assert np.allclose([r["density"] for r in rows], dens, rtol=1e-9)


def test_kde_skips_single_row_class(spark):
    df = spark.createDataFrame([(0, 1.0, 0), (1, 2.0, 0), (2, 5.0, 1)], "txn_id bigint, V1 double, Class bigint")
    classes = {r["Class"] for r in distributions.kde_by_class(df, "V1").collect()}
    assert classes == {0}


def test_correlation_matches_pandas_pairwise(tiny):
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation.matrix(tiny).collect()}
    pdf = pd.DataFrame(TINY, columns=["txn_id", "Time", "V1", "V2", "V3", "Amount", "Class"]).drop(columns="txn_id")
    exp = pdf.corr()
    for a in exp.columns:
        for b in exp.columns:
            e = exp.loc[a, b]
            if a == "V3" or b == "V3":
                assert got[(a, b)] is None  # constant column: no correlation
            else:
                assert got[(a, b)] == pytest.approx(e, rel=1e-9, abs=1e-12)
    assert got[("V1", "V2")] == pytest.approx(-1.0)


def test_top_label_correlations_drop_label(tiny):
    rows = correlation.top_label_correlations(tiny).collect()
    assert [r["feature"] for r in rows][:3] == ["V1", "V2", "Time"]
    assert "Class" not in [r["feature"] for r in rows]
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))


def test_correlation_with_one_class_is_null(spark):
    df = spark.createDataFrame([(i, float(i), 0) for i in range(5)], T.StructType.fromJson(
        {"type": "struct", "fields": [
            {"name": "txn_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "V1", "type": "double", "nullable": True, "metadata": {}},
            {"name": "Class", "type": "long", "nullable": True, "metadata": {}}]}))
    got = {(r["feature_a"], r["feature_b"]): r["corr"] for r in correlation.matrix(df).collect()}
    assert got[("V1", "Class")] is None


def test_approx_describe_rank_error_within_bound(spark):
    from cardlens.operators import profile

    rng = np.random.default_rng(5)
    vals = np.round(rng.lognormal(3, 1.2, 20000), 2)
    pdf = pd.DataFrame({"txn_id": np.arange(len(vals)), "Amount": vals, "Class": (vals > 200).astype("int64")})
    df = spark.createDataFrame(pdf)
    got = {r["feature"]: r for r in profile.approx_describe(df, accuracy=1000).collect()}
    exact = {r["feature"]: r for r in profile.describe_numeric(df).collect()}
    s = np.sort(vals)
    n = len(s)
    for p, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        v = got["Amount"][col]
        lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right") - 1
        target = p * (n - 1)
        assert lo - 0.01 * n <= target <= hi + 0.01 * n
    assert got["Amount"]["n"] == exact["Amount"]["n"] and got["Amount"]["max"] == exact["Amount"]["max"]


def test_quantiles_of_many_groups_and_hot_values(spark):
    """More groups than ranges, and values that fill most of a group."""
    rng = np.random.default_rng(11)
    groups = {g: np.concatenate([np.round(rng.lognormal(2, 1.0, 1 + g % 40), 2), np.full(g % 7 * 20, 1.0)]) for g in range(300)}
    groups[None] = np.concatenate([rng.normal(0, 1e-3, 5000), np.full(5000, -7.0)])
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [(1, None), (999, None)]
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    out = exact_quantiles(spark.createDataFrame(rows, "g int, x double"), ["g"], "x", probs).collect()
    assert {(r["g"], r["p"], r["n"]): r["value"] for r in out} == pytest.approx(
        {(g, p, len(values)): _np_quantile(values, p) for g, values in groups.items() for p in probs}, rel=1e-12
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_amount_quantiles_within_rank_error(spark, folder):
    """Each sketch value is a present amount whose rank lies within 0.001 * n of p * (n - 1),
    and values do not decrease with p; checked against the sorted amounts."""
    import os

    from cardlens import jobs

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted((r["p"], r["value"]) for r in jobs.approx_amount_quantiles(spark, path).collect())
    amounts = [r["Amount"] for r in spark.read.parquet(f"{path}/card_txns.parquet").select("Amount").collect()]
    s = np.sort(np.array([a for a in amounts if a is not None and not math.isnan(a)]))
    n = len(s)
    assert [p for p, _ in got] == [0.25, 0.5, 0.75, 0.99]
    assert [v for _, v in got] == sorted(v for _, v in got)
    for p, v in got:
        assert v in set(s.tolist())
        lo, hi = np.searchsorted(s, v, "left"), np.searchsorted(s, v, "right") - 1
        target = p * (n - 1)
        assert lo - 0.001 * n <= target <= hi + 0.001 * n


def test_approx_amount_quantiles_of_no_amount_are_null(spark):
    from cardlens.operators import profile

    df = spark.createDataFrame([(1, float("nan"), 0), (2, None, 1)], "txn_id bigint, Amount double, Class bigint")
    got = sorted((r["p"], r["value"]) for r in profile.approx_amount_quantiles(df).collect())
    assert got == [(0.25, None), (0.5, None), (0.75, None), (0.99, None)]


def test_feature_class_separation_against_brute_force(spark):
    """Label 2 counts as fraud and a null label is left out; V3 is constant, so its pooled
    std is 0 and it has no effect size; NaN is missing."""
    from cardlens.operators import profile

    rows = TINY + [(10, 5.0, 9.0, float("nan"), 7.0, 3.0, 2), (11, 6.0, 1.0, 1.0, 7.0, 4.0, None)]
    df = spark.createDataFrame(rows, TINY_SCHEMA)
    got = {r["feature"]: r for r in profile.feature_class_separation(df).collect()}
    assert set(got) == {"Time", "V1", "V2", "V3", "Amount"}
    for i, c in enumerate(["Time", "V1", "V2", "V3", "Amount"], start=1):
        legit = [r[i] for r in rows if r[6] == 0 and r[i] is not None and not math.isnan(r[i])]
        fraud = [r[i] for r in rows if r[6] not in (0, None) and r[i] is not None and not math.isnan(r[i])]
        a, b = np.array(legit), np.array(fraud)
        ss = ((a - a.mean()) ** 2).sum() + ((b - b.mean()) ** 2).sum()
        pooled = math.sqrt(ss / (len(a) + len(b) - 2))
        r = got[c]
        assert (r["n_legit"], r["n_fraud"]) == (len(a), len(b))
        assert math.isclose(r["mean_diff"], b.mean() - a.mean(), rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(r["std_fraud"], b.std(ddof=1), rel_tol=1e-9)
        if pooled == 0:
            assert r["effect_size"] is None
        else:
            assert math.isclose(r["effect_size"], (b.mean() - a.mean()) / pooled, rel_tol=1e-9)
    ranked = sorted(got.values(), key=lambda r: r["position"])
    assert ranked[-1]["feature"] == "V3"
    sizes = [abs(r["effect_size"]) for r in ranked[:-1]]
    assert sizes == sorted(sizes, reverse=True)



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles_of_all_columns_match_reference_sql(spark, folder):
    import os

    from cardlens.operators import profile
    from support import assert_same_rows, duck

    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = spark.read.parquet(f"{path}/card_txns.parquet").repartition(7)  # parts that have to be merged
    assert_same_rows(profile.describe_numeric(df).toPandas(), duck(path, profile.DESCRIBE_NUMERIC_SQL), ["feature"], rel=1e-7)
    assert_same_rows(profile.class_describe(df).toPandas(), duck(path, profile.CLASS_DESCRIBE_SQL), ["Class", "feature"], rel=1e-7)


def test_leading_bits_follow_the_order_of_values():
    from cardlens.operators.columns import leading_bits

    x = np.array([-np.inf, -1e300, -2.5, -2.0, -1e-300, -0.0, 0.0, 5e-324, 1.0, 1.5, 1e300, np.inf])
    assert (np.diff(leading_bits(x)) >= 0).all() and leading_bits(x)[5] == leading_bits(x)[6]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amount_quantiles_match_numpy(spark, folder):
    import os

    from cardlens.operators.quantiles import exact_quantile_values

    df = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "card_txns.parquet"))
    probs = [0.0, 0.25, 0.5, 0.99, 1.0]
    vals = [r["Amount"] for r in df.select("Amount").collect() if r["Amount"] is not None and not math.isnan(r["Amount"])]
    assert exact_quantile_values(df, "Amount", probs) == {p: pytest.approx(_np_quantile(vals, p), rel=1e-12) for p in probs}


def test_median_between_two_hot_values(spark):
    present = [1.0] * 500 + [2.0] * 500
    df = spark.createDataFrame([(v,) for v in [*present, None]], "x double")
    got = {r["p"]: r["value"] for r in exact_quantiles(df, [], "x", [0.25, 0.5, 0.999]).collect()}
    assert got == {p: pytest.approx(_np_quantile(present, p), rel=1e-12) for p in (0.25, 0.5, 0.999)}
    assert [tuple(r) for r in exact_quantiles(df.limit(0), [], "x", [0.5]).collect()] == [(0.5, 0, None)]
