"""Approximate nearest neighbours by inner product: inverted lists and an adaptive scan.

Vectors lie in lists around centroids, and a query probes the lists most likely to hold its
neighbours. Within a list, vectors are compared column block by column block after a random
rotation. The distance over the columns seen so far estimates the whole one; a candidate
whose estimate is too far beyond the k-th best to be chance is abandoned (a hypothesis test).
Scores of what is left are computed on the original vectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.embeddings import BLOCK_QUERIES, BLOCK_VECTORS, HITS, best_pairs, matrix, part, ranked, usable

#: The lists are fitted on this many vectors at most; every vector is then put in a list.
TRAINING_VECTORS = 20_000

#: Share of true neighbours that the probed lists must hold on the training vectors.
TARGET_RECALL = 0.97

#: Standard errors by which an estimate must exceed the limit to abandon a candidate.
SIGNIFICANCE = 2.5

COLUMNS = 16


class Index(NamedTuple):
    """Centroids, the number of lists to probe, the longest length and the rotation."""

    centroids: np.ndarray
    probes: int
    longest: float
    rotation: np.ndarray


def fit(sample: np.ndarray, longest: float, k: int, seed: int = 7) -> Index:
    """Lists by k-means on ``sample``, and as many probes as reach ``TARGET_RECALL`` there."""
    random = np.random.default_rng(seed)
    lists = max(1, min(64, len(sample) // 32))
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(10):
        own = nearest_list(sample, centroids)
        sizes = np.bincount(own, minlength=lists)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, sample)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    own = nearest_list(sample, centroids)
    asked = sample[random.choice(len(sample), min(500, len(sample)), replace=False)]
    row, near = best_pairs(asked @ sample.T, np.arange(len(sample)), k + 1)
    turn = np.argsort(np.argsort(-(asked @ centroids.T), axis=1), axis=1)[row, own[near]]
    reached = np.cumsum(np.bincount(turn, minlength=lists)) / len(turn)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(random.standard_normal((size, size)))[0]
    return Index(centroids, int(np.searchsorted(reached, TARGET_RECALL)) + 1, longest, rotation)


def nearest_list(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(axis=1) - 2 * vectors @ centroids.T, axis=1)


def adaptive_scan(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, index: Index, k: int):
    """(query row, vector row, score) of the best ``k`` vectors of a list for each query."""
    # One more column makes all vectors equally long, so that the largest product is the
    # smallest distance: |q - x|^2 = |q|^2 + longest^2 - 2 q.x
    extra = np.sqrt(np.maximum(index.longest**2 - (vectors**2).sum(axis=1), 0))
    x = np.column_stack([vectors, extra]) @ index.rotation
    q = np.column_stack([queries, np.zeros(len(queries))]) @ index.rotation
    size = x.shape[1]
    own = query_ids[:, None] == ids[None, :]
    first = min(len(x), max(4 * k, 256))
    seen = np.where(own[:, :first], -np.inf, queries @ vectors[:first].T)
    enough = (seen > -np.inf).sum(axis=1) >= k
    kth = np.sort(seen, axis=1)[:, -k] if first >= k else np.full(len(q), -np.inf)
    limit = np.where(enough, (q**2).sum(axis=1) + index.longest**2 - 2 * np.where(enough, kth, 0), np.inf)
    alive, distance = ~own, np.zeros(own.shape)
    for stop in range(COLUMNS, size, COLUMNS):
        a, b = q[:, stop - COLUMNS : stop], x[:, stop - COLUMNS : stop]
        columns = np.flatnonzero(alive.any(axis=0))
        distance[:, columns] += (a**2).sum(axis=1)[:, None] + (b[columns] ** 2).sum(axis=1) - 2 * a @ b[columns].T
        alive &= distance * (size / stop) <= (limit * (1 + SIGNIFICANCE / math.sqrt(stop)) ** 2)[:, None]
    columns = np.flatnonzero(alive.any(axis=0))
    scores = np.where(alive[:, columns], queries @ vectors[columns].T, -np.inf)
    row, column = best_pairs(scores, ids[columns], k)
    return row, columns[column], scores[row, column]


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest found.

    ``is_query`` is a condition on ``vec_id``; a query is not its own candidate. Ties go to
    the smaller id. Zero vectors take no part, beside those that cannot be searched at all.
    A query with too few vectors in the probed lists gets the others as well. An empty table
    gives an empty result.
    """
    spark = vectors.sparkSession
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = usable(vectors).withColumn("length", length).filter("length > 0").checkpoint()
    n, longest = rows.agg(F.count("*"), F.max("length")).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).select("v").toArrow()["v"])
    index = fit(sample, longest, k)

    @F.arrow_udf("int")
    def list_of(v: pa.Array) -> pa.Array:
        return pa.array(nearest_list(matrix(pa.chunked_array([v])), index.centroids), pa.int32())

    @F.arrow_udf("array<int>")
    def probed(v: pa.Array) -> pa.Array:
        order = np.argsort(-(matrix(pa.chunked_array([v])) @ index.centroids.T), axis=1)
        return pa.array(list(order.astype(np.int32)), pa.list_(pa.int32()))

    listed = rows.select("vec_id", "v", list_of("v").alias("list")).checkpoint()
    sizes = dict(listed.groupBy("list").count().collect())  # a row for each of 64 lists at most
    # A list that holds very many vectors is scanned in several parts.
    parts = F.create_map(*(F.lit(x) for c, m in sizes.items() for x in (c, math.ceil(m / BLOCK_VECTORS))))
    queries = rows.filter(is_query).select(F.col("vec_id").alias("query_id"), F.col("v").alias("q"))
    turns = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    # Probe on, past the usual number of lists, until there are k vectors beside the query.
    held = F.create_map(*(F.lit(x) for c, m in sizes.items() for x in (c, m)))
    reach = F.aggregate(
        "lists",
        F.struct(F.lit(0).cast("long").alias("held"), F.array().cast("array<int>").alias("chosen")),
        lambda s, c: F.when(
            (F.size(s["chosen"]) < index.probes) | (s["held"] <= k),
            F.struct((s["held"] + F.coalesce(held[c], F.lit(0))).cast("long").alias("held"), F.concat(s["chosen"], F.array(c)).alias("chosen")),
        ).otherwise(s),
        lambda s: s["chosen"],
    )
    asked = (
        queries.withColumn("lists", probed("q"))
        .select("query_id", "q", part("query_id", turns).alias("turn"), F.explode(reach).alias("list"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce(parts[F.col("list")], F.lit(1)).cast("int") - 1)))
    )
    candidates = listed.withColumn("part", part("vec_id", parts[F.col("list")])).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))

    def one_list(q: pa.Table, x: pa.Table) -> pa.Table:
        if not len(q) or not len(x):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query_ids, ids = q["query_id"].to_numpy(), x["vec_id"].to_numpy()
        row, column, score = adaptive_scan(matrix(q["q"]), query_ids, matrix(x["v"]), ids, index, k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids[column], "score": score})

    keys = ["list", "part", "turn"]
    hits = asked.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(one_list, HITS + "double")
    return ranked(hits, k)
