"""The stored transactions table: Parquet versions under one root folder.

A write never touches the version readers see. Rows go to a staging folder, the
written row count is observed during that same write, optional checks run, and only then
is the staging folder renamed to the next version (``v-<time>-<id>``). Readers take the
newest version that holds Spark's ``_SUCCESS`` marker, so a failed or stopped job leaves
the previous content readable and whole. Old versions are left for the owner of the
folder to expire.

File-system calls go through Hadoop's ``FileSystem`` for the root's scheme, so the same
code runs on local disk, HDFS or an object store connector.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.missing import nan_to_null, present
from cardlens.schema import DEFAULT_ROLES, Roles

VERSION_PREFIX = "v-"


@dataclass
class WriteResult:
    path: str
    rows: int
    n_files: int
    n_bytes: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def data_files(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Number and total bytes of data files under ``folder`` (markers and hidden files skipped)."""
    fs, p = _fs(spark, folder)
    it = fs.listFiles(p, True)
    n = size = 0
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith("_") or name.startswith("."):
            continue
        n += 1
        size += st.getLen()
    return n, size


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest complete version under ``root``, or None."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return None
    names = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(_path(spark, f"{root.rstrip('/')}/{name}/_SUCCESS")):
                names.append(name)
    if not names:
        return None
    return f"{root.rstrip('/')}/{max(names)}"


def write_version(
    df: DataFrame,
    root: str,
    partition_by: list[str] | None = None,
    expected_rows: int | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    check: Callable[[str], None] | None = None,
) -> WriteResult:
    """Write ``df`` as the next version of the table at ``root`` and publish it.

    The row count is observed while writing (no second pass). When ``expected_rows`` is
    given and differs, nothing is published and ValueError is raised. ``check`` gets the
    folder of the written files before they are published; if it raises, they are not.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"
    obs = Observation(f"write_{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("errorifexists").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    rows = int(obs.get["rows"])
    fs, _ = _fs(spark, root)
    if expected_rows is not None and rows != expected_rows:
        fs.delete(_path(spark, staging), True)
        raise ValueError(f"wrote {rows} rows, expected {expected_rows}; the table was not replaced")
    if check:
        try:
            check(staging)
        except Exception:
            fs.delete(_path(spark, staging), True)
            raise
    version = f"{root}/{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if not fs.rename(_path(spark, staging), _path(spark, version)):
        raise RuntimeError(f"could not publish {staging} as {version}")
    n_files, n_bytes = data_files(spark, version)
    return WriteResult(version, rows, n_files, n_bytes)


def read_current(spark: SparkSession, root: str, like: DataFrame | None = None) -> DataFrame:
    """The newest version of the table at ``root``; ``like`` restores column types and order
    (partition columns read back last and with inferred types otherwise)."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    if like is None:
        return spark.read.parquet(path)
    out = spark.read.schema(like.schema).parquet(path)
    return out.select(*[F.col(c).cast(like.schema[c].dataType).alias(c) for c in like.columns])


def replace_table(df: DataFrame, root: str, expected_rows: int | None = None) -> WriteResult:
    """Replace the table's content with ``df`` (NaN stored as null)."""
    return write_version(nan_to_null(df), root, expected_rows=expected_rows)


def clustered_write(
    df: DataFrame,
    root: str,
    column: str = "Amount",
    roles: Roles = DEFAULT_ROLES,
    expected_rows: int | None = None,
    check: Callable[[str], None] | None = None,
) -> WriteResult:
    """Rewrite the table with one folder per label value and rows ordered by ``column``
    inside each, so filters on the label prune folders and range filters on ``column``
    skip row groups by their min/max statistics.

    Range partitioning on (label, column, id) spreads a hot label, and ties on the
    clustering column, over many tasks.
    """
    clean = nan_to_null(df)
    laid = clean.repartitionByRange(roles.label, column, roles.id).sortWithinPartitions(roles.label, column)
    return write_version(laid, root, partition_by=[roles.label], expected_rows=expected_rows, check=check)


def storage_stats(spark: SparkSession, root: str, like: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Rows, amount range, files and bytes per label group of a clustered table."""
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    t = spark.read.schema(like.schema).parquet(path)
    per_file = t.groupBy(roles.label, F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b")).agg(
        F.count(F.lit(1)).alias("n"), F.min(present(roles.amount)).alias("lo"), F.max(present(roles.amount)).alias("hi")
    )
    return per_file.groupBy(roles.label).agg(
        F.sum("n").alias("n_rows"),
        F.min("lo").alias("min_amount"),
        F.max("hi").alias("max_amount"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum("b").alias("n_bytes"),
    )


def export_csv(df: DataFrame, folder: str, sample_fraction: float | None = None, seed: int = 42, roles: Roles = DEFAULT_ROLES) -> WriteResult:
    """Write ``df`` (or, with 0 < sample_fraction < 1, an exact-size random sample of it)
    as CSV files with a header naming every column; nulls and NaN are empty cells.

    Doubles are written in their shortest round-trip form, so they read back equal.
    """
    if sample_fraction is not None:
        from cardlens.operators.sampling import exact_sample

        df = exact_sample(df, sample_fraction, seed, roles=roles)
    clean = nan_to_null(df)
    obs = Observation(f"export_{uuid.uuid4().hex[:8]}")
    writer = clean.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    # Keep text exactly: no trimming of leading or trailing spaces.
    writer = writer.option("header", True).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    writer.csv(folder)
    n_files, n_bytes = data_files(df.sparkSession, folder)
    return WriteResult(folder, int(obs.get["rows"]), n_files, n_bytes)


def read_csv_export(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Read an export back, binding columns by their header names, typed as ``like``."""
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return raw.select(*[F.col(c).cast(like.schema[c].dataType).alias(c) for c in like.columns])
