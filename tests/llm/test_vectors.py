"""Vector searches against brute force, with ties, repeated rows and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from cardlens.llm import exact_search, nearest_neighbours


def vectors(spark, n=900, size=12):
    r = np.random.default_rng(5)
    rows = [(i, r.normal(size=size).tolist(), "x", 1) for i in range(n)]
    rows += [(n + i, rows[0][1], "x", 1) for i in range(60)]  # ties with vector 0
    rows += [rows[3], (None, rows[1][1], "x", 1), (2001, None, "x", 1), (2002, [1.0, None] * 6, "x", 1), (2003, [float("nan")] * size, "x", 1)]
    rows += [(2004, [float("inf")] * size, "x", 1), (2005, [1.0], "x", 1), (2006, [], "x", 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string, block int")
    return df, {i: np.array(v) for i, v, *_ in rows[: n + 60]}


def brute(found, each, k, scale=None):
    ids = np.array(sorted(found))
    table = np.array([found[i] for i in ids])
    table = np.floor(table * scale) if scale else table
    out = {}
    for q in (i for i in ids if i % each == 0):
        scores = table @ table[np.searchsorted(ids, q)]
        out[q] = [(ids[j], scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != q][:k]
    return out


def test_exact_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "BLOCK_VECTORS", 200)
    df, found = vectors(spark)
    rows = exact_search.search(df, F.col("vec_id") % 50 == 0).collect()
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in rows}
    assert got == {(q, i + 1): x for q, hits in brute(found, 50, 5, 256).items() for i, x in enumerate(hits)}


def test_nearest_neighbours_reach_their_recall_with_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_VECTORS", 30)
    df, found = vectors(spark)
    rows = nearest_neighbours.search(df, F.col("vec_id") % 20 == 0).collect()
    expected = brute(found, 20, 20)
    assert len(rows) == 20 * len(expected)
    hits = {(r["query_id"], r["vec_id"]) for r in rows}
    assert len(hits & {(q, i) for q, best in expected.items() for i, _ in best}) >= 0.9 * len(rows)
    assert all(abs(r["score"] - found[r["query_id"]] @ found[r["vec_id"]]) < 1e-9 for r in rows)


def test_few_or_no_vectors(spark):
    df, _ = vectors(spark)
    for search in (exact_search.search, nearest_neighbours.search):
        assert search(df.limit(0), F.col("vec_id") >= 0).count() == 0
        three = search(df.filter("vec_id < 3"), F.col("vec_id") >= 0).collect()
        assert sorted((r["query_id"], r["rank"]) for r in three) == [(q, k) for q in range(3) for k in (1, 2)]
