"""One job per operator: ``(spark, tables_folder) -> DataFrame`` over the whole table.

``tables_folder`` holds ``documents``, ``labels`` and ``embeddings`` as ``<name>.parquet``.
Jobs keep working tables in a fresh folder under the session's shared folder.
"""

from __future__ import annotations

import functools
import logging
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import (
    alignment,
    bpe,
    exact_search,
    language_model,
    line_templates,
    near_duplicates,
    nearest_neighbours,
    packing,
    pseudonyms,
    token_counts,
    toxicity,
)
from cardlens.session import read_table, run_folder

log = logging.getLogger(__name__)

#: Set this environment variable to a secret to get the same pseudonyms in every run.
PSEUDONYM_KEY = "CARDLENS_PSEUDONYM_KEY"

#: Longest text, in tokens, that fits into a training sequence.
SEQUENCE_TOKENS = 2048

#: Documents with this expected grade or more count as toxic.
TOXIC_FROM = 0.5


@functools.cache
def _key_of_this_run() -> str:
    log.warning("%s is not set: pseudonyms of this run will not match those of others", PSEUDONYM_KEY)
    return secrets.token_hex(32)


def pseudonym_key() -> str:
    """The secret from the environment, or else a random one for this process."""
    return os.environ.get(PSEUDONYM_KEY) or _key_of_this_run()


def longest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector, exactly."""
    return exact_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def encoding_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    encoded = bpe.encode(read_table(spark, folder, "documents"), run_folder(spark, "encoding"))
    text = F.sha2(F.col("text").cast("binary"), 256)
    return bpe.decode(encoded).select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), text.alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 1024 tokens."""
    return packing.pack(packing.pieces(read_table(spark, folder, "documents")), work_folder=run_folder(spark, "packing"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, by shingles of three words."""
    return near_duplicates.components(read_table(spark, folder, "documents"), run_folder(spark, "near_duplicates"), width=3, percent=85)


def held_out_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = language_model.score(read_table(spark, folder, "documents"), held_out, run_folder(spark, "language_model"))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), *scores.columns[1:])


def _severity(docs: DataFrame, labels: DataFrame) -> Column:
    # Grades: 0 clean, 1 toxic, 2 toxic and of low quality, so nothing in it is worth keeping.
    grade = F.col("toxic") * (2 - F.coalesce("quality", F.lit(1)))
    return toxicity.severity(toxicity.fit(docs, labels.select("doc_id", grade.alias("grade"))))


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents")
    grades = docs.select("doc_id", _severity(docs, read_table(spark, folder, "labels")).alias("severity"))
    return grades.withColumn("toxic", F.col("severity") >= TOXIC_FROM)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return nearest_neighbours.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), pseudonym_key())


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without lines that recur across documents."""
    return line_templates.drop_boilerplate(read_table(spark, folder, "documents"), run_folder(spark, "line_templates"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document."""
    return alignment.align(read_table(spark, folder, "documents"), run_folder(spark, "alignment"))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a sequence."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), SEQUENCE_TOKENS)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not count as toxic."""
    return docs.filter(_severity(docs, labels) < TOXIC_FROM)


def without_near_duplicates(docs: DataFrame, work_folder: str) -> DataFrame:
    """One document of each near-duplicate group. Rows with a null id stay."""
    found = near_duplicates.components(docs, work_folder)
    return docs.join(found.filter(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
