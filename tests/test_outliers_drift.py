"""Unusual transactions and drift: against NumPy, and on tables with nothing to measure."""

import numpy as np
import pandas as pd
import pytest

from cardlens import jobs
from cardlens.operators import deliveries, drift, outliers
from support import ODD, SMALL

FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
ROWS = "txn_id long, Time double, V1 double, V2 double, V3 double, Amount double"


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_distances_match_numpy(spark, folder):
    cards = jobs.cards(spark, folder).toPandas().sort_values("txn_id", kind="stable")
    x = cards[FEATURES].astype(float)
    x = x.fillna(x.mean()).to_numpy()
    away = x - x.mean(axis=0)
    expected = np.sqrt(np.einsum("ij,ij->i", away @ np.linalg.inv(np.cov(x.T)), away))
    found = jobs.transaction_outliers(spark, folder).toPandas().sort_values("txn_id", kind="stable")
    assert found["txn_id"].tolist() == cards["txn_id"].tolist()
    np.testing.assert_allclose(np.sort(found["distance"]), np.sort(expected), rtol=1e-8)
    assert np.isclose((found["distance"] ** 2).sum(), (len(x) - 1) * len(FEATURES))


def test_constant_features_are_left_out(spark):
    rows = spark.createDataFrame([(1, 0.0, 1.0, 5.0, None, 2.0), (2, 0.0, 3.0, 5.0, None, None), (3, 0.0, 8.0, None, None, 9.0)], ROWS)
    found = outliers.transaction_outliers(rows).toPandas()["distance"]
    assert np.isclose((found**2).sum(), 2 * 2)


@pytest.mark.parametrize("rows", [[], [(1, 0.0, 1.0, 2.0, 3.0, 4.0)], [(i, 0.0, i * 1.0, i * 2.0, 7.0, 1.0) for i in range(9)]], ids=["empty", "one row", "dependent"])
def test_no_distance_without_an_inverse(spark, rows):
    found = outliers.transaction_outliers(spark.createDataFrame(rows, ROWS)).collect()
    assert [r["distance"] for r in found] == [None] * len(rows)


def test_drift_of_missing_and_separate_values(spark):
    nan = float("nan")
    rows = [(1, 0.0, 1.0, nan, 1.0, 5.0), (2, 86400.0, 2.0, 3.0, 1.0, 5.0), (3, 90000.0, 2.0, 4.0, 2.0, None), (4, nan, 9.0, 9.0, 9.0, 9.0)]
    found = {r["feature"]: tuple(r)[1:] for r in drift.feature_drift(spark.createDataFrame(rows, ROWS)).collect()}
    assert found == {"V1": (1, 2, 1.0), "V2": (0, 2, None), "V3": (1, 2, 0.5), "Amount": (1, 1, 0.0)}
    nothing = drift.feature_drift(spark.createDataFrame([], ROWS)).collect()
    assert sorted(tuple(r) for r in nothing) == [(c, 0, 0, None) for c in ("Amount", "V1", "V2", "V3")]


def _greatest_difference(early, late):
    """Kolmogorov-Smirnov statistic from all values."""
    x = np.union1d(early, late)
    upto = lambda side: np.searchsorted(np.sort(side), x, side="right") / len(side)
    return np.abs(upto(early) - upto(late)).max()


def test_drift_of_values_of_any_size(spark):
    rng = np.random.default_rng(5)
    n = 4000
    columns = {
        "V1": rng.normal(size=n),
        "V2": 1e6 + rng.random(n),  # all in one bin
        "V3": np.where(rng.random(n) < 0.5, 0.0, rng.choice([-np.inf, -1e308, -5e-324, -0.0, 5e-324, 1e-300, 1.7e308, np.inf], n)),
        "Amount": np.where(rng.random(n) < 0.2, 1.0, rng.lognormal(3, 2, n).round(2)),
    }
    time = rng.choice([0.0, 90_000.0], n)
    rows = spark.createDataFrame(pd.DataFrame({"txn_id": range(n), "Time": time, **columns}), ROWS)
    found = {r["feature"]: r["ks"] for r in drift.feature_drift(rows).collect()}
    assert found == {c: _greatest_difference(x[time == 0], x[time > 0]) for c, x in columns.items()}


def test_drift_counts_few_values_one_by_one(spark):
    """What a task holds must not grow with the number of distinct values."""
    cells = spark.range(200_000).selectExpr("'V1' AS feature", "id % 2 = 0 AS early", "randn(3) + 0.1 * (id % 2) AS x")
    counts = drift._counts_that_matter(cells).toPandas()
    assert counts[["before", "after"]].sum().tolist() == [100_000, 100_000]
    assert len(counts) < 20_000


def test_empty_deliveries(spark):
    empty = jobs.read_table(spark, SMALL, "feed_deliveries").limit(0)
    assert deliveries.late_delivery_report(empty).collect() == []
    assert deliveries.file_duplicate_overlap(empty).collect() == []
