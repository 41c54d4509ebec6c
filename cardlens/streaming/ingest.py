"""Continuous ingest of inbox files and landed zip archives.

Both jobs are Structured Streaming queries over a file source, so progress (which files
belong to which micro-batch) lives in the query's checkpoint folder: a restarted query
resumes after the last committed batch and picks up files that arrived meanwhile.

Each micro-batch is parsed once with the batch parsers of :mod:`cardlens.sources` (and
kept while its rows and its rejects are written) with ``foreachBatch`` to
``<table>/batch=<id>`` in overwrite mode. A batch that is
replayed after a failure rewrites its own folder, so rows are neither lost nor
repeated, and the transactions table is read back as all batch folders together.

An inbox file arrives as one landed Parquet file of its lines (file_name, line_no, line),
so a batch always holds whole files and each file's header travels with its data.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlens.schema import FEED_COLUMNS
from cardlens.sources import archives as zips
from cardlens.sources.csv_text import classify_lines, loaded_rows, rejected_lines

# The columns Spark's binaryFile source produces.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _batch_writer(classify, key_cols: list[str], source, table_dir: str, quarantine_dir: str, columns: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Several outputs from one batch: classify once, keep it for all writes, then release.
        classified = classify(batch).persist(StorageLevel.MEMORY_AND_DISK)
        outputs = {table_dir: loaded_rows(classified, key_cols, columns), quarantine_dir: rejected_lines(classified, source)}
        if "member" in key_cols:
            outputs[f"{quarantine_dir.rstrip('/')}_unreadable"] = zips.unreadable_sources(classified, source)
        try:
            for folder, rows in outputs.items():
                rows.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
        finally:
            classified.unpersist()

    return write


def inbox_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
    columns: list[str] = FEED_COLUMNS,
) -> StreamingQuery:
    """Start the inbox ingest: landed line files -> parsed rows and quarantined lines."""
    reader = spark.readStream.schema(CSV_LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_dir)
    writer = lines.writeStream.foreachBatch(
        _batch_writer(
            lambda batch: classify_lines(batch, ["file_name"], columns),
            ["file_name"], F.col("file_name"), table_dir, quarantine_dir, columns,
        )
    ).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def landed_zip_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Zip files arriving under ``landing_dir`` as (path, modified_at, content), oldest first.

    ``path`` is relative to ``landing_dir``.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(landing_dir)
    root = landing_dir.rstrip("/") + "/"
    rel = F.url_decode(F.regexp_replace(F.col("path"), r"^file:(//)?", ""))
    rel = F.when(F.instr(rel, root) == 1, F.substring(rel, len(root) + 1, 1 << 30)).otherwise(rel)
    return raw.select(rel.alias("path"), F.col("modificationTime").alias("modified_at"), "content")


def archive_stream(
    archives: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    columns: list[str] = FEED_COLUMNS,
) -> StreamingQuery:
    """Start the archive ingest over a streaming DataFrame of (path, modified_at, content).

    Archives and members that cannot be read to their end are listed beside the quarantine, in
    ``<quarantine_dir>_unreadable``."""
    write = _batch_writer(
        lambda batch: zips.zip_classified(batch, columns),
        ["path", "member"], zips.archive_source(), table_dir, quarantine_dir, columns,
    )
    writer = archives.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_batches(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All batch folders of a streamed table, without the batch column."""
    return spark.read.schema(schema).parquet(table_dir).select(*schema.names)
