"""Display strings, the summary report, dataset summaries, duplicates and the classifier."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardlens.operators import classifier, duplicates
from cardlens.plans import eda, reports
from support import ODD, SMALL


@pytest.fixture
def cards(spark):
    return spark.read.parquet(f"{ODD}/card_txns.parquet")


def test_format_metrics_strings(spark, cards):
    got = {r["metric"]: r["text"] for r in reports.format_metrics(cards).collect()}
    dist = {r["Class"]: r for r in cards.groupBy("Class").count().collect()}
    total = sum(r["count"] for r in dist.values())
    n0 = dist[0]["count"]
    assert got["class_0"] == f"Legitimate: {n0:,} ({n0 / total * 100:.2f}%)"
    assert got["class_null"].startswith("Fraudulent: ")
    amounts = [r["Amount"] for r in cards.select("Amount").collect() if r["Amount"] is not None and r["Amount"] == r["Amount"]]
    assert got["max_amount"] == f"${max(amounts):.2f}"
    assert got["min_amount"] == f"${min(amounts):.2f}"
    assert got["total_amount"].startswith("$") and "," in got["total_amount"]


def test_format_rounding_matches_python(spark):
    from cardlens.functions.formatting import format_money

    vals = [0.125, 2.675, 1.005, 1234.5, 0.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "x double").select(format_money("x")).collect()]
    assert got == [f"${v:.2f}" for v in vals]


def test_summary_report_sections_in_order(spark, cards, scratch):
    rep = reports.summary_report(cards).orderBy("position").collect()
    sections = [r["section"] for r in rep]
    order = ["overview", "feature_breakdown", "class_distribution", "amount_statistics", "v_features", "data_quality"]
    assert [s for i, s in enumerate(sections) if i == 0 or sections[i - 1] != s] == order
    byk = {(r["section"], r["metric"]): r["value"] for r in rep}
    assert byk[("overview", "total_records")] == f"{cards.count():,}"
    assert byk[("v_features", "range")] == "V1 to V28"
    assert any(s == "data_quality" and m != "none" for s, m in byk)
    reports.write_report(reports.summary_report(cards), f"{scratch}/report")
    text = "".join(open(os.path.join(f"{scratch}/report", f)).read() for f in os.listdir(f"{scratch}/report") if f.startswith("part-"))
    assert text.splitlines()[0] == "overview | total_records: " + byk[("overview", "total_records")]


def test_dataset_info_counts(cards):
    r = reports.dataset_info(cards).first()
    assert r["n_rows"] == cards.count()
    assert r["n_fraud"] == cards.where("Class = 1").count()
    assert r["n_columns"] == len(cards.columns) and r["n_features"] == 28


def test_feature_statistics_kinds(cards):
    stats, dist = reports.feature_statistics(cards)
    kinds = {r["feature"]: r["kind"] for r in stats.collect()}
    assert kinds["src_file"] == "categorical" and kinds["Amount"] == "numerical" and "txn_id" not in kinds
    assert dist.count() == cards.select("Class").distinct().count()


def test_dedup_is_idempotent_and_matches_report(cards):
    once = duplicates.dedup_transactions(cards)
    twice = duplicates.dedup_transactions(once)
    assert once.count() == twice.count()
    report = duplicates.exact_duplicate_report(cards)
    extra = report.agg(F.sum(F.col("n_copies") - 1)).first()[0] or 0
    assert cards.count() - once.count() == extra


def test_classifier_holdout_auc(spark, scratch):
    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    res = classifier.fraud_classifier(df, model_path=f"{scratch}/model")
    assert res.auc is not None and res.auc >= 0.9
    scored = res.scored.collect()
    assert all(0.0 <= r["fraud_score"] <= 1.0 for r in scored)
    assert len(scored) == df.where(F.pmod("txn_id", F.lit(5)) == 0).count()
    assert os.path.isdir(f"{scratch}/model/stages")


def test_complete_eda_runs_every_step(spark, cards):
    results = eda.complete_eda(cards, 0.5)
    assert set(results) == set(eda.STEPS)
    assert results["class_distribution"].agg(F.sum("n")).first()[0] == int(cards.count() * 0.5)


# Made-up records: equal except for the id, -0.0 against 0.0, NaN, nulls in swapped
# positions (which hash alike but are different records) and one record repeated often.
DUP_ROWS = [
    (1, "a.csv", 1.0, 0.0, 10.0, 0),
    (2, "a.csv", 1.0, -0.0, 10.0, 0),
    (3, "b.csv", float("nan"), 2.0, None, 1),
    (4, "b.csv", float("nan"), 2.0, None, 1),
    (5, "c.csv", None, 3.0, 3.0, 0),
    (6, "c.csv", 3.0, None, 3.0, 0),
    (7, "c.csv", 3.0, 3.0, None, 0),
    (8, "d.csv", 4.0, 4.0, 4.0, 1),
] + [(100 + i, "hot.csv", 5.0, 5.0, 5.0, 0) for i in range(40)]
DUP_SCHEMA = "txn_id bigint, src_file string, Time double, V1 double, Amount double, Class bigint"


def _brute_force_groups(rows):
    def norm(v):
        if isinstance(v, float) and v != v:
            return "nan"
        return 0.0 if v == 0 else v

    groups = {}
    for r in rows:
        groups.setdefault(tuple(norm(v) for v in r[1:]), []).append(r[0])
    return groups


@pytest.mark.parametrize(
    "max_candidates,direct_max_rows",
    [(duplicates.MAX_CANDIDATE_HASHES, 0), (0, 0), (duplicates.MAX_CANDIDATE_HASHES, duplicates.DIRECT_MAX_ROWS)],
    ids=["hash-pass", "too-many-candidates", "small-table"],
)
def test_duplicates_against_brute_force(spark, max_candidates, direct_max_rows):
    df = spark.createDataFrame(DUP_ROWS, DUP_SCHEMA)
    groups = _brute_force_groups(DUP_ROWS)
    report = {
        (r["first_txn_id"], r["n_copies"])
        for r in duplicates.exact_duplicate_report(df, max_candidates=max_candidates, direct_max_rows=direct_max_rows).collect()
    }
    assert report == {(min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2}
    kept = sorted(r["txn_id"] for r in duplicates.dedup_transactions(df, max_candidates=max_candidates, direct_max_rows=direct_max_rows).collect())
    assert kept == sorted(min(ids) for ids in groups.values())


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_hash_pass_equals_direct_grouping_on_given_tables(spark, folder):
    df = spark.read.parquet(f"{folder}/card_txns.parquet")
    for op in (duplicates.exact_duplicate_report, duplicates.dedup_transactions):
        forced = op(df, direct_max_rows=0)
        direct = op(df)
        assert forced.count() == direct.count()
        assert forced.exceptAll(direct).count() == 0 and direct.exceptAll(forced).count() == 0


_CELL = st.sampled_from([0.0, -0.0, 1.5, float("nan"), None])


@settings(max_examples=8, deadline=None)
@given(records=st.lists(st.tuples(st.sampled_from(["a.csv", "b.csv"]), _CELL, _CELL, _CELL, st.sampled_from([0, 1, None])), min_size=1, max_size=40))
def test_hash_pass_equals_direct_grouping_on_random_records(spark, records):
    rows = [(i, *r) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, DUP_SCHEMA)
    groups = _brute_force_groups(rows)
    kept = sorted(r["txn_id"] for r in duplicates.dedup_transactions(df, direct_max_rows=0).collect())
    assert kept == sorted(min(ids) for ids in groups.values())
    report = {(r["first_txn_id"], r["n_copies"]) for r in duplicates.exact_duplicate_report(df, direct_max_rows=0).collect()}
    assert report == {(min(ids), len(ids)) for ids in groups.values() if len(ids) >= 2}
