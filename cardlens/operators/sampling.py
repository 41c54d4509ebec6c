"""Exact-size, repeatable random samples and prefixes.

``df.sample(f)`` returns about ``N * f`` rows. Here a sample is the ``floor(N * f)`` rows
with the smallest ``xxhash64(seed, id)`` (ties broken by id): every row is equally likely,
the size is exact, and the same seed picks the same rows however the table is split.
Finding the cut is :func:`cardlens.operators.ranking.smallest_rows`, so a large sample is
a per-task filter, never a sort through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.missing import nan_to_null
from cardlens.operators.ranking import smallest_rows
from cardlens.operators.select import CARD_COLUMNS_SQL
from cardlens.schema import DEFAULT_ROLES, Roles

DEFAULT_SEED = 42


def sample_key(id_col: str, seed: int = DEFAULT_SEED) -> Column:
    """The per-row random key: a 64-bit hash of the seed and the row id."""
    return F.xxhash64(F.lit(int(seed)), F.col(id_col))


def sample_size(n_rows: int, fraction: float | None) -> int | None:
    """``floor(n_rows * fraction)`` in floating point, or None (all rows) outside (0, 1)."""
    if fraction is None or not 0.0 < fraction < 1.0:
        return None
    return int(n_rows * fraction)


def exact_sample(
    df: DataFrame,
    fraction: float | None = 0.2,
    seed: int = DEFAULT_SEED,
    limit: int | None = None,
    roles: Roles = DEFAULT_ROLES,
) -> DataFrame:
    """Exactly ``floor(N * fraction)`` random rows (all rows for a fraction outside (0, 1)),
    then at most ``limit`` of them (None or 0: no cap). NaN is returned as null."""
    if limit is not None and limit < 0:
        raise ValueError("limit must not be negative")
    n = sample_size(df.count(), fraction) if fraction is not None and 0.0 < fraction < 1.0 else None
    if limit:
        n = limit if n is None else min(n, limit)
    if n is None:
        return nan_to_null(df)
    return nan_to_null(smallest_rows(df, n, sample_key(roles.id, seed), roles.id))


def sample_with_limit(df: DataFrame, fraction: float = 0.1, limit: int | None = 50, seed: int = DEFAULT_SEED, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """``min(floor(N * fraction), limit)`` rows of the random sample."""
    return exact_sample(df, fraction, seed, limit, roles)


def head_preview(df: DataFrame, fraction: float = 0.1, rows: int = 5, seed: int = DEFAULT_SEED, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The first ``rows`` rows of a random sample, for a quick look."""
    return exact_sample(df, fraction, seed, rows, roles)


def prefix_sample(df: DataFrame, fraction: float = 0.2, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The ``floor(N * fraction)`` rows with the smallest row id; all rows outside (0, 1).

    Biased by load order; kept for when a random sample is not wanted.
    """
    n = sample_size(df.count(), fraction)
    if n is None:
        return nan_to_null(df)
    return nan_to_null(smallest_rows(df, n, roles.id))


# Reference SQL for tests (DuckDB): the first 20% of rows by row id.
PREFIX_SAMPLE_SQL = (
    f"SELECT {CARD_COLUMNS_SQL} FROM card_txns ORDER BY txn_id "
    "LIMIT (SELECT floor(count(*) * 0.2)::BIGINT FROM card_txns)"
)
