"""Exact top-k search by inner product over whole-number vectors.

Vectors are taken in blocks of falling length. Rotated to the axes of a singular value
decomposition, most of a product comes from the first columns; what the other columns can
add is bounded by the lengths of the two rests (Cauchy-Schwarz). Pairs that cannot reach a
query's k-th best score are dropped before their product is computed in whole numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.embeddings import BLOCK_QUERIES, BLOCK_VECTORS, HITS, matrix, part, ranked, usable

#: Vectors that the rotation is computed from. Any rotation gives exact results.
ROTATION_SAMPLE = 5_000

#: Vectors compared at a time within a block.
STEP = 1_024


def scan(queries: np.ndarray, query_ids: np.ndarray, floor: np.ndarray, vectors: np.ndarray, ids: np.ndarray, axes: np.ndarray, k: int) -> pa.Table:
    """The best ``k`` vectors of a block for each query, of those that score ``floor`` or
    more. Vectors must come by falling length."""
    head = max(1, axes.shape[1] // 4)
    q, x = queries @ axes, vectors @ axes
    q_rest, x_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(x[:, head:], axis=1)
    q_length, x_length = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
    whole_q, whole_x = queries.astype(np.int64), vectors.astype(np.int64)
    floor = floor.astype(float)
    rows, columns, scores = (np.zeros(0, np.int64) for _ in range(3))
    for start in range(0, len(x), STEP):
        stop = start + STEP
        slack = 1e-9 * q_length * x_length[start] + 1e-6  # rounding of the partial sums
        open_ = np.flatnonzero(q_length * x_length[start] + slack >= floor)
        if not len(open_):
            break  # later vectors are shorter still
        bound = q[open_, :head] @ x[start:stop, :head].T + np.outer(q_rest[open_], x_rest[start:stop])
        i, j = np.nonzero(bound + slack[open_, None] >= floor[open_, None])
        i, j = open_[i], j + start
        other = query_ids[i] != ids[j]
        i, j = i[other], j[other]
        product = np.concatenate([np.einsum("ij,ij->i", whole_q[a], whole_x[b]) for a, b in zip(_runs(i), _runs(j))] or [np.zeros(0, np.int64)])
        rows, columns, scores = np.concatenate((rows, i)), np.concatenate((columns, j)), np.concatenate((scores, product))
        order = np.lexsort((ids[columns], -scores, rows))
        rows, columns, scores = rows[order], columns[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        last = place == k - 1
        floor[rows[last]] = np.maximum(floor[rows[last]], scores[last])
        rows, columns, scores = rows[place < k], columns[place < k], scores[place < k]
    return pa.table({"query_id": query_ids[rows], "vec_id": ids[columns], "score": scores})


def _runs(numbers: np.ndarray, size: int = 100_000) -> list[np.ndarray]:
    return [numbers[a : a + size] for a in range(0, len(numbers), size)]


def search(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Components x become floor(``scale`` * x) and the score is the whole-number inner product.
    ``is_query`` is a condition on ``vec_id``; a query is not its own candidate. Ties go to
    the smaller id. Left out beside unusable vectors are those whose squared length does not
    fit 62 bits, since their products could overflow. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    v = F.transform("v", lambda x: F.floor(x * scale).cast("double"))
    rows = usable(vectors).select("vec_id", v.alias("v"))
    rows = rows.withColumn("length", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).filter(F.col("length") < 2.0**31)
    n = rows.count()
    blocks = math.ceil(n / BLOCK_VECTORS)
    if not blocks:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    # Block 0 has the longest vectors. The id splits a length that very many vectors share.
    rows = rows.repartitionByRange(blocks, F.desc("length"), "vec_id").withColumn("block", F.spark_partition_id()).checkpoint()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(ROTATION_SAMPLE).select("v").toArrow()
    axes = np.linalg.svd(matrix(sample["v"]), full_matrices=True)[2].T if len(sample) > 1 else np.eye(len(sample["v"][0]))

    def block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        candidates = candidates.sort_by([("length", "descending")])
        floor = queries["floor"].to_numpy()
        return scan(matrix(queries["query_v"]), queries["query_id"].to_numpy(), floor, matrix(candidates["v"]), candidates["vec_id"].to_numpy(), axes, k)

    queries = rows.filter(is_query).select(*(F.col(c).alias(f"query_{n}") for c, n in (("vec_id", "id"), ("v", "v"), ("length", "length"))))
    parts = math.ceil(queries.count() / BLOCK_QUERIES) or 1
    queries = queries.withColumn("part", part("query_id", parts))
    copies = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def met(asked: DataFrame, candidates: DataFrame) -> DataFrame:
        keys = ["part", "block"]
        # New column identities: both sides stem from one table.
        return asked.toDF(*asked.columns).groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(block, HITS + "long")

    # The longest vectors first: their k-th best score rules out most of the other blocks.
    asked = queries.withColumn("floor", F.lit(float("-inf"))).withColumn("block", F.lit(0))
    first = met(asked, copies.filter("block = 0")).checkpoint()
    floor = first.groupBy("query_id").agg(F.min("score").alias("low"), F.count("*").alias("found"))
    known = F.when(F.col("found") >= k, F.col("low").cast("double")).otherwise(float("-inf"))
    tops = rows.filter("block > 0").groupBy("block").agg(F.max("length").alias("top"))
    asked = (
        queries.join(floor, "query_id", "left")
        .select(*queries.columns, F.coalesce(known, F.lit(float("-inf"))).alias("floor"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .join(tops, "block")
        .filter(F.col("query_length") * F.col("top") * (1 + 1e-9) >= F.col("floor"))
        .drop("top")
    )
    return ranked(first.unionByName(met(asked, copies.filter("block > 0"))), k)
