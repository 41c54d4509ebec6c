"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before has kept and returns those that it keeps,
with the same columns; the last returns the packed pieces. Null and empty texts, repeated
rows and extra columns pass through as the operators' docstrings say.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.llm import jobs, line_templates, packing, pseudonyms
from cardlens.session import read_table, run_folder


def _same_columns(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``; ``n_chars``, if there, follows the changed text."""
    kinds = dict(docs.dtypes)
    if "n_chars" in kinds:
        changed = changed.withColumn("n_chars", F.length("text").cast(kinds["n_chars"]))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jobs.without_toxic(docs, read_table(spark, folder, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _same_columns(line_templates.drop_boilerplate(docs, run_folder(spark, "pipeline_lines")), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return jobs.without_near_duplicates(docs, run_folder(spark, "pipeline_near_duplicates"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return _same_columns(pseudonyms.pseudonymise(docs, jobs.pseudonym_key()), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(packing.pieces(docs), work_folder=run_folder(spark, "pipeline_packing"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    out = run_folder(spark, "pipeline")
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
