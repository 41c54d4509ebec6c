"""Reading named tables and finding the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    A cluster must name one; jobs never fall back to a machine-local folder.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "to a folder every executor can reach."
        )
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of ``job``."""
    return f"{shared_folder(spark)}/cardlens/{job}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, tables_folder: str, name: str) -> str:
    """The folder of the lasting table ``name`` that is fed from ``tables_folder``. It is the
    same in every run, so a job finds what earlier ones stored."""
    source = hashlib.sha256(tables_folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_folder(spark)}/cardlens/tables/{source}/{name}"
