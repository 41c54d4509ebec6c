"""One lasting table of transactions, kept up to date with the files of a card feed.

A load takes the files that no earlier load has taken, merges their records into the stored
transactions and publishes both the merged rows and the names of the loaded files in one step.
A load that fails before that step leaves the table as it was, and the next one starts over.

Each stored transaction remembers when it was first delivered and when its label was set. Two
deliveries of one transaction merge by the earlier first delivery and the later label, so the
table does not depend on how the files are spread over loads, not even if a file that arrived
early is loaded late.

Layout under the table's folder: ``parts`` holds rows by load and day of the capture. Each
version of the table's state (see ``store``) lists the loaded files and, for every day, the
folder with its current rows. A load rewrites only the days that its files touch.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cardlens.functions.missing import present, present_sql
from cardlens.schema import FEED_COLUMNS
from cardlens.sources.store import current_version, write_version

DAY_SECONDS = 86_400

#: What makes two deliveries one transaction: everything but the label.
RECORD = FEED_COLUMNS[:-1]
LABEL = FEED_COLUMNS[-1]

_ORDER = "arrival: timestamp, delivery_id: bigint"
STORED = ", ".join(f"{c} double" for c in RECORD) + f", first struct<{_ORDER}, src_file: string>, label struct<{_ORDER}, value: bigint>"

INCREMENTAL_LOAD_SQL = f"""
WITH files AS (SELECT src_file, min(received_at) AS arrival FROM feed_deliveries GROUP BY src_file),
records AS (
  SELECT delivery_id, src_file, arrival, Class, {", ".join(f'{present_sql(c)} AS "{c}"' for c in RECORD)}
  FROM feed_deliveries JOIN files USING (src_file)
)
SELECT first(delivery_id ORDER BY arrival, delivery_id) AS delivery_id,
  first(src_file ORDER BY arrival, delivery_id) AS src_file, {", ".join(RECORD)},
  last(Class ORDER BY arrival, delivery_id) FILTER (WHERE Class IS NOT NULL) AS Class
FROM records GROUP BY {", ".join(RECORD)}
"""


@dataclass
class LoadReport:
    """What one load did: files taken, transactions added, and labels set or changed."""

    files: int = 0
    added: int = 0
    relabelled: int = 0


def read_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The current table: one row per transaction, with the id and file of its first delivery
    and its last known label. A table that was never loaded is empty."""
    stored = _rows(spark, _day_folders(spark, root).values())
    return stored.select("first.delivery_id", "first.src_file", *RECORD, F.col("label.value").alias(LABEL))


def load_new_files(deliveries: DataFrame, root: str) -> LoadReport:
    """Merge the files of ``deliveries`` that the table at ``root`` does not know yet.

    ``deliveries`` has ``delivery_id``, ``src_file``, ``received_at`` and the feed's columns. A
    file is all rows of one ``src_file``, its arrival the smallest ``received_at``; deliveries
    count in the order of arrival and ``delivery_id``. Null and NaN are the same missing value.
    Run one load of a table at a time.
    """
    spark, root = deliveries.sparkSession, root.rstrip("/")
    state = _state(spark, root)
    files = deliveries.groupBy("src_file").agg(F.min("received_at").alias("arrival"))
    known = state.filter("kind = 'file'").select(F.col("name").alias("src_file"))
    # Kept: files that land from now on belong to the next load.
    files = files.join(known, "src_file", "left_anti").checkpoint()
    report = LoadReport(files.count())
    if not report.files:
        return report

    new = _as_stored(deliveries.join(files, "src_file"))
    days = [r["day"] for r in new.select(_day()).distinct().collect()]
    folders = _day_folders(spark, root)
    merged, changes = _merged(_rows(spark, [folders[d] for d in days if d in folders]), new), Observation()
    # Dealt out by day; a day with many rows is split over several files.
    merged = merged.withColumn("day", _day()).hint("rebalance", F.col("day"))
    merged = merged.observe(changes, F.count_if(~F.col("known")).alias("added"), F.count_if("relabelled").alias("relabelled"))
    part = f"{root}/parts/{uuid.uuid4().hex}"
    merged.drop("known", "relabelled").write.partitionBy("day").parquet(part)
    report.added, report.relabelled = changes.get["added"], changes.get["relabelled"]

    folders |= {day: f"{part}/day={day}" for day in days}
    no_folder = F.lit(None).cast("string").alias("folder")
    loaded = known.union(files.select("src_file")).select(F.lit("file").alias("kind"), F.col("src_file").alias("name"), no_folder)
    current = spark.createDataFrame([("day", day, folder) for day, folder in folders.items()], loaded.schema)
    write_version(loaded.union(current).coalesce(1), root)
    return report


def _state(spark: SparkSession, root: str) -> DataFrame:
    version = current_version(spark, root)
    schema = "kind string, name string, folder string"
    return spark.read.schema(schema).parquet(version) if version else spark.createDataFrame([], schema)


def _day_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """Where the current rows of each day are; one entry for each day of the capture."""
    return {r["name"]: r["folder"] for r in _state(spark, root).filter("kind = 'day'").collect()}


def _rows(spark: SparkSession, folders) -> DataFrame:
    folders = [*folders]
    return spark.read.schema(STORED).parquet(*folders) if folders else spark.createDataFrame([], STORED)


def _day():
    return F.coalesce(F.floor(F.col("Time") / DAY_SECONDS).cast("string"), F.lit("none")).alias("day")


def _as_stored(deliveries: DataFrame) -> DataFrame:
    """Each delivery as a transaction of its own."""
    order = [F.col("arrival"), F.col("delivery_id")]
    label = F.when(F.col(LABEL).isNotNull(), F.struct(*order, F.col(LABEL).cast("long").alias("value")))
    values = [present(F.col(c).cast("double")).alias(c) for c in RECORD]
    return deliveries.select(*values, F.struct(*order, "src_file").alias("first"), label.alias("label"))


def _merged(stored: DataFrame, new: DataFrame) -> DataFrame:
    """One row per transaction, with whether it was stored before and got another label."""
    before = F.col("label.value").alias("before")
    rows = stored.select("*", F.lit(True).alias("known"), before).union(new.select("*", F.lit(False), F.lit(None).cast("long")))
    out = rows.groupBy(*RECORD).agg(
        F.min("first").alias("first"), F.max("label").alias("label"), F.bool_or("known").alias("known"), F.max("before").alias("before")
    )
    relabelled = F.col("known") & ~F.col("before").eqNullSafe(F.col("label.value"))
    return out.withColumn("relabelled", relabelled).drop("before")
