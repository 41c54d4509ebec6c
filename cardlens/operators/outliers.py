"""Unusual transactions: how far a row's inputs together lie from the bulk of all rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.missing import present
from cardlens.schema import DEFAULT_ROLES, Roles, numbered_feature_columns


def transaction_outliers(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The row id and Mahalanobis ``distance`` of every row over its features and amount.

    A missing value takes the feature's mean; a feature with fewer than two distinct values
    is left out. ``distance`` is null in all rows if no feature is left or the covariance
    matrix has no inverse. Three passes: figures per feature, one matrix of products per
    task (added up by Spark), and the distances.
    """
    names = [*numbered_feature_columns(df, roles.feature_prefix), roles.amount]
    values = df.select(roles.id, *(present(F.col(c).cast("double")).alias(c) for c in names))
    figures = values.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max, F.avg, F.stddev_pop))).first()
    used = [c for c in names if figures[f"min_{c}"] is not None and figures[f"min_{c}"] < figures[f"max_{c}"]]
    nowhere = values.select(roles.id, F.lit(None).cast("double").alias("distance"))
    if not used:
        return nowhere
    mean = np.array([figures[f"avg_{c}"] for c in used])
    spread = np.array([figures[f"stddev_pop_{c}"] for c in used])

    def scaled(rows: pd.DataFrame) -> np.ndarray:
        return np.nan_to_num((rows[used].to_numpy(np.float64, na_value=np.nan) - mean) / spread)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros((len(used), len(used))), 0
        for rows in batches:
            x = scaled(rows)
            total += x.T @ x
            n += len(x)
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "n": n, "product": total.ravel()})

    sums = values.mapInPandas(products, "i int, j int, n long, product double").groupBy("i", "j").agg(F.sum("n").alias("n"), F.sum("product").alias("product"))
    covariance = np.zeros((len(used), len(used)))
    for cell in sums.collect():  # one row for each pair of features
        covariance[cell["i"], cell["j"]] = cell["product"] / (cell["n"] - 1)
    if np.linalg.matrix_rank(covariance, hermitian=True) < len(used):
        return nowhere
    inverse = np.linalg.inv(covariance)

    def distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            x = scaled(rows)
            squares = np.einsum("ij,ij->i", x @ inverse, x)
            yield pd.DataFrame({roles.id: rows[roles.id], "distance": np.sqrt(np.maximum(squares, 0))})

    return values.mapInPandas(distances, nowhere.schema)
