"""Ingest job: inbox CSV lines and landed zip archives into the transactions table.

Steps:

1. unpack the archives once into a table of runs of raw lines in the run folder;
2. classify every data line of every source (valid / blank / rejected with a reason) and
   write that to the run folder, too, so a lost executor re-reads Parquet; it must account
   for every physical line counted in the sources;
3. give valid rows a unique id and write them, clustered by label and amount, as a new
   version of the table; the version is published only when the written files, read back,
   have the fingerprint of the valid lines;
4. write rejected lines to their own quarantine table, and list archives and members that
   could not be read to their end in the run folder;
5. summarise the stored table.

A source that is missing, or that yields no valid line, adds nothing; the others still
load. If anything fails before the publish, readers keep the previous version.

:func:`ingest_first_source` is the fallback form: candidate sources are tried in order and
the first one that yields valid lines is loaded, as when a primary feed is missing or
broken and an alternative one is used instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.money import exact_money_sum
from cardlens.functions.labels import percent_of
from cardlens.functions.missing import present
from cardlens.schema import DEFAULT_ROLES, FEED_COLUMNS, Roles, numbered_feature_columns
from cardlens.sources import archives as zips
from cardlens.sources.csv_text import classify_lines, rejected_lines
from cardlens.sources.store import clustered_write, read_current, write_version

_CLASSIFIED_COLUMNS = ["source", "line_no", "text", "status", "reason"] + FEED_COLUMNS


class NoValidRows(ValueError):
    """A source was read but holds no line that can be loaded."""


class UnreadableSource(ValueError):
    """A source failed while it was read; nothing has reached the table."""


@dataclass
class IngestResult:
    table: DataFrame
    quarantine: DataFrame
    unreadable: DataFrame
    summary: DataFrame
    rows_written: int


def classified_sources(
    csv_lines: DataFrame | None, archives: DataFrame | None, unpacked: DataFrame | None = None
) -> DataFrame | None:
    """Every data line of the inbox files, then of the archive members, classified.

    ``source`` is the inbox file name, or ``<archive path>!<member>`` for archives. The lines
    of archives may be given as ``unpacked`` (see ``archive_runs``) in their place.
    """
    if archives is not None:
        unpacked = zips.archive_runs(archives)
    parts = []
    if csv_lines is not None:
        c = classify_lines(csv_lines, ["file_name"])
        parts.append(c.withColumnRenamed("file_name", "source").select(*_CLASSIFIED_COLUMNS))
    if unpacked is not None:
        z = zips.classify_archive_runs(unpacked)
        parts.append(z.select(zips.archive_source().alias("source"), *_CLASSIFIED_COLUMNS[1:]))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(csv_lines: DataFrame | None, archives: DataFrame | None) -> DataFrame:
    """Every non-empty data line that cannot be loaded: source, line_no, line, reason."""
    c = classified_sources(csv_lines, archives)
    if c is None:
        raise ValueError("no source to read")
    return rejected_lines(c, F.col("source"))


def source_line_total(csv_lines: DataFrame | None, unpacked: DataFrame | None) -> int:
    """Physical lines minus one header per inbox file and per archive CSV member."""
    total = 0
    if csv_lines is not None:
        # A null line stands for a source that cannot be read on, not for a line.
        files = csv_lines.where("line IS NOT NULL").groupBy("file_name").agg(F.count("*").alias("n"))
        total += files.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))).first()[0]
    if unpacked is not None:
        lines = F.size("lines") - (F.col("first_line") == 1).cast("int")
        total += unpacked.where("lines IS NOT NULL").agg(F.coalesce(F.sum(lines), F.lit(0))).first()[0]
    return int(total)


def fingerprint(rows: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes: equal for the same rows in any order."""
    values = F.xxhash64("source", "line_no", *FEED_COLUMNS).cast("decimal(38, 0)")
    return tuple(rows.agg(F.count("*"), F.sum(values)).first())


def verify_summary(
    stored: DataFrame, n_source_rows: int, n_rejected: int, roles: Roles = DEFAULT_ROLES
) -> DataFrame:
    """One row: source rows, stored rows, rejects, class split, amount figures, feature range."""
    feats = numbered_feature_columns(stored, roles.feature_prefix)
    a = present(roles.amount)
    agg = stored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(roles.label) == 1).alias("n_fraud"),
        F.count_if(F.col(roles.label) == 0).alias("n_legitimate"),
        F.min(a).alias("min_amount"),
        F.max(a).alias("max_amount"),
        F.count(a).alias("_n_amount"),
        exact_money_sum(roles.amount).alias("total_amount"),
    )
    return agg.select(
        F.lit(n_source_rows).cast("bigint").alias("n_source_rows"),
        "n_rows",
        F.lit(n_rejected).cast("bigint").alias("n_rejected"),
        "n_fraud",
        "n_legitimate",
        percent_of("n_fraud", "n_rows").alias("fraud_pct"),
        "min_amount",
        "max_amount",
        F.try_divide(F.col("total_amount"), F.col("_n_amount").cast("double")).alias("avg_amount"),
        "total_amount",
        F.lit(len(feats)).cast("bigint").alias("n_features"),
        F.lit(feats[0] if feats else None).cast("string").alias("first_feature"),
        F.lit(feats[-1] if feats else None).cast("string").alias("last_feature"),
    )


def ingest_load(
    spark: SparkSession,
    csv_lines: DataFrame | None,
    archives: DataFrame | None,
    table_root: str,
    quarantine_root: str,
    work_folder: str,
    roles: Roles = DEFAULT_ROLES,
) -> IngestResult:
    """Load every valid row of the sources into a new version of the table at ``table_root``.

    Sources that fail to read raise :class:`UnreadableSource`, and sources without a single
    valid line :class:`NoValidRows`, before anything is written: an empty load never
    replaces the table.
    """
    if csv_lines is None and archives is None:
        raise ValueError("no source to read")
    unpacked = None
    staged_path = f"{work_folder.rstrip('/')}/classified"
    try:
        if archives is not None:
            lines_path = f"{work_folder.rstrip('/')}/archive_lines"
            zips.archive_runs(archives).write.mode("errorifexists").parquet(lines_path)
            unpacked = spark.read.parquet(lines_path)
        classified_sources(csv_lines, None, unpacked).write.mode("errorifexists").parquet(staged_path)
        n_source_rows = source_line_total(csv_lines, unpacked)
    except PySparkException as e:
        raise UnreadableSource(f"cannot be read: {str(e).splitlines()[0]}") from e
    staged = spark.read.parquet(staged_path)
    counts = {r["status"]: r["n"] for r in staged.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_valid, n_rejected = counts.get("loaded", 0), counts.get("rejected", 0)
    if n_valid == 0:
        raise NoValidRows(f"no valid line among {sum(counts.values())} data lines")
    n_lines = staged.where("text IS NOT NULL").count()
    if n_lines != n_source_rows:
        raise ValueError(f"{n_lines} lines were read, but the sources hold {n_source_rows}; the table was not replaced")

    valid = staged.where(F.col("status") == "loaded").select(
        F.monotonically_increasing_id().alias(roles.id), "source", "line_no", *FEED_COLUMNS
    )
    loaded = fingerprint(valid)

    def same_rows(folder: str) -> None:
        stored = fingerprint(spark.read.schema(valid.schema).parquet(folder))
        if stored != loaded:
            raise ValueError(f"the written rows differ from the {n_valid} valid source lines; the table was not replaced")

    written = clustered_write(valid, table_root, roles.amount, roles, expected_rows=n_valid, check=same_rows)
    write_version(rejected_lines(staged, F.col("source")), quarantine_root, expected_rows=n_rejected)
    unreadable = f"{work_folder.rstrip('/')}/unreadable_sources"
    zips.unreadable_sources(staged, F.col("source")).write.mode("errorifexists").parquet(unreadable)

    table = read_current(spark, table_root, like=valid)
    summary = verify_summary(table, n_source_rows, n_rejected, roles)
    return IngestResult(table, read_current(spark, quarantine_root), spark.read.parquet(unreadable), summary, written.rows)


def ingest_first_source(
    spark: SparkSession,
    candidates: list[tuple[str, DataFrame | None, DataFrame | None]],
    table_root: str,
    quarantine_root: str,
    work_root: str,
    roles: Roles = DEFAULT_ROLES,
) -> tuple[str, IngestResult]:
    """Load the first candidate source that yields valid lines; (its name, the result).

    ``candidates`` are ``(name, csv_lines, archives)`` in order of preference; one of the
    two frames is usually None. A missing candidate (both None), one that fails to read or
    one without a valid line is skipped and the next is tried; each attempt classifies into its own work
    folder, and nothing reaches the table before a candidate is known to load. Raises
    ValueError, naming what was tried, when no candidate loads.
    """
    tried = []
    for i, (name, csv_lines, archives) in enumerate(candidates):
        if csv_lines is None and archives is None:
            tried.append(f"{name}: missing")
            continue
        work = f"{work_root.rstrip('/')}/attempt-{i}"
        try:
            result = ingest_load(spark, csv_lines, archives, table_root, quarantine_root, work, roles)
        except (NoValidRows, UnreadableSource) as e:
            tried.append(f"{name}: {e}")
            continue
        return name, result
    raise ValueError("no source could be loaded (" + "; ".join(tried) + ")")
