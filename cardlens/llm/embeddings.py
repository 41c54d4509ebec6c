"""What both embedding searches share: usable vectors, block sizes and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Vectors and queries that meet in one task, at most in the mean. Bounds a task's memory.
BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 2_048

HITS = "query_id long, vec_id long, score "


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (array of double) of the vectors that can be searched.

    Null vectors, null ids and vectors with null or non-finite components take no part, nor
    do vectors of another length than most. A row that repeats counts once.
    """
    v = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).dropna()
    rows = rows.filter((F.size("v") > 0) & ~bad).distinct()
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("v") == (length["n"] if length else 0))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as one matrix."""
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def part(key: Column | str, parts: Column | int) -> Column:
    """Deal rows evenly into ``parts`` numbered parts."""
    return F.pmod(F.xxhash64(key), F.lit(parts) if isinstance(parts, int) else parts).cast("int")


def best_pairs(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` best scores of each row, ties to smaller ids.
    Scores of minus infinity do not count."""
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
        row, column = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        row, column = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all hits of each query, with ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
