"""Repeated deliveries and per-file delivery profiles.

A repeated delivery is a row equal to another in every column except the row id. Spark's
grouping treats null as equal to null and NaN as equal to NaN, which is the rule here.

Grouping on the full record would shuffle every byte of the table to find what is
usually a small share of repeats. So a 64-bit hash of each record is counted first: that
shuffle carries one long per record (less after partial aggregation, which also collapses
a hot record - even one holding a third of the table - before the shuffle). Only rows
whose hash is shared by two or more rows can be repeats. When those candidate hashes are
few (counted, and at most ``MAX_CANDIDATE_HASHES``) they are checkpointed and broadcast,
the candidate rows alone are grouped on their full record, and every other row passes
through without a shuffle. A hash collision only adds a candidate, which the exact
grouping then clears, so results are exact. With more candidates than the bound, or on a
table small enough that the extra pass costs more than it saves, every record is grouped
directly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.functions.missing import nan_to_null, present, present_sql
from cardlens.functions.money import exact_money_sum
from cardlens.schema import DEFAULT_ROLES, FEED_COLUMNS, Roles, is_floating

# Most shared record hashes to broadcast (8 bytes each); above it records are grouped directly.
MAX_CANDIDATE_HASHES = 4_000_000
# Up to this many rows, one shuffle of whole records costs less than the extra hash pass.
DIRECT_MAX_ROWS = 20_000_000


def _record_columns(df: DataFrame, roles: Roles) -> list[str]:
    return [c for c in df.columns if c != roles.id]


def record_hash(columns: list[str]) -> Column:
    """64-bit hash of a record. Records that group as equal hash alike: Spark's hash reads
    -0.0 as 0.0 and every NaN as one value, as grouping does."""
    return F.xxhash64(*[F.col(c) for c in columns])


def _split_by_shared_hash(df: DataFrame, rec: list[str], max_candidates: int, direct_max_rows: int):
    """(candidate rows, other rows), or None where grouping every record directly is the
    better plan: a table of at most ``direct_max_rows`` rows (a row count, cheap on
    Parquet), or more shared hashes than ``max_candidates``.

    Candidate rows are those whose record hash occurs at least twice; the others are
    certainly unique records."""
    if df.count() <= direct_max_rows:
        return None
    hashed = df.withColumn("_h", record_hash(rec))
    # Written once to the session's checkpoint folder: counted there, then broadcast from
    # there, so the hash pass is neither repeated nor lost with an executor.
    shared = (
        hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2).select("_h")
    ).checkpoint(eager=True)
    if shared.count() > max_candidates:
        return None
    flagged = hashed.join(F.broadcast(shared.withColumn("_shared", F.lit(True))), "_h", "left")
    candidates = flagged.where(F.col("_shared").isNotNull()).drop("_h", "_shared")
    others = flagged.where(F.col("_shared").isNull()).drop("_h", "_shared")
    return candidates, others


def exact_duplicate_report(
    df: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    file_col: str = "src_file",
    max_candidates: int = MAX_CANDIDATE_HASHES,
    direct_max_rows: int = DIRECT_MAX_ROWS,
) -> DataFrame:
    """One row per group of two or more equal records: first_txn_id (smallest id),
    n_copies and the group's source file."""
    rec = _record_columns(df, roles)
    split = _split_by_shared_hash(df, rec, max_candidates, direct_max_rows)
    rows = df if split is None else split[0]
    groups = rows.groupBy(*rec).agg(F.min(roles.id).alias("first_txn_id"), F.count(F.lit(1)).alias("n_copies"))
    return groups.where(F.col("n_copies") >= 2).select("first_txn_id", "n_copies", file_col)


def dedup_transactions(
    df: DataFrame,
    roles: Roles = DEFAULT_ROLES,
    max_candidates: int = MAX_CANDIDATE_HASHES,
    direct_max_rows: int = DIRECT_MAX_ROWS,
) -> DataFrame:
    """One row per distinct record, the one with the smallest id; NaN returned as null.

    Repeats are grouped on their record, so the kept row is rebuilt from the key and the
    minimum id without a second pass; unique records are kept as they are. Running it
    twice changes nothing.
    """
    rec = _record_columns(df, roles)
    split = _split_by_shared_hash(df, rec, max_candidates, direct_max_rows)
    rows, others = (df, None) if split is None else split
    kept = rows.groupBy(*rec).agg(F.min(roles.id).alias(roles.id)).select(*df.columns)
    if others is not None:
        kept = kept.unionByName(others.select(*df.columns))
    return nan_to_null(kept)


def source_file_profile(df: DataFrame, roles: Roles = DEFAULT_ROLES, file_col: str = "src_file") -> DataFrame:
    """Per source file: rows, frauds, missing amounts, time span and exact total amount."""
    amount = F.col(roles.amount)
    missing_amount = amount.isNull() | (F.isnan(amount) if is_floating(df.schema[roles.amount].dataType) else F.lit(False))
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(roles.label) == 1).alias("n_fraud"),
        F.count_if(missing_amount).alias("n_missing_amount"),
        F.min(present(roles.time)).alias("min_time"),
        F.max(present(roles.time)).alias("max_time"),
        exact_money_sum(roles.amount).alias("total_amount"),
    )


# Reference SQL for tests (DuckDB). Records compare as text so that NaN equals NaN and
# null equals null, as in Spark's grouping.
_RECORD = ["src_file"] + FEED_COLUMNS
_KEY = ", ".join(f'"{c}"' for c in _RECORD)
EXACT_DUPLICATE_REPORT_SQL = f"""
SELECT min(txn_id) AS first_txn_id, count(*)::BIGINT AS n_copies, src_file
FROM card_txns GROUP BY {_KEY} HAVING count(*) >= 2
"""
DEDUP_TRANSACTIONS_SQL = (
    "SELECT min(txn_id) AS txn_id, src_file, "
    + ", ".join(f'{present_sql(c)} AS "{c}"' for c in FEED_COLUMNS if c != "Class")
    + f', Class FROM card_txns GROUP BY {_KEY}'
)
SOURCE_FILE_PROFILE_SQL = f"""
SELECT src_file, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE Class = 1)::BIGINT AS n_fraud,
       count(*) FILTER (WHERE {present_sql('Amount')} IS NULL)::BIGINT AS n_missing_amount,
       min({present_sql('Time')}) AS min_time, max({present_sql('Time')}) AS max_time,
       sum(({present_sql('Amount')})::DECIMAL(18,2))::DOUBLE AS total_amount
FROM card_txns GROUP BY src_file
"""
