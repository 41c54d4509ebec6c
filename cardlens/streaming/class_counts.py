"""Running count and share of rows per class while transactions stream in.

A stateful streaming aggregation: the per-class counts live in the state store under
the query's checkpoint folder, so a restarted query continues from the committed counts
and never counts a file twice. The state is one row per class value. Every micro-batch
writes the complete current counts to ``<out>/batch=<id>``; the newest folder is the
answer, and shares of the total are computed when it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardlens.functions.labels import class_label, percent_of
from cardlens.schema import DEFAULT_ROLES, Roles


def class_count_stream(
    transactions: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    roles: Roles = DEFAULT_ROLES,
) -> StreamingQuery:
    """Start the running class count over a streaming DataFrame of transactions."""
    counts = transactions.groupBy(roles.label).agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_class_counts(spark: SparkSession, out_dir: str, label_type: T.DataType, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """The newest counts with class name and percent of all rows."""
    schema = T.StructType([T.StructField(roles.label, label_type), T.StructField("n", T.LongType()), T.StructField("batch", T.LongType())])
    all_batches = spark.read.schema(schema).parquet(out_dir)
    newest = all_batches.agg(F.max("batch").alias("b")).first()["b"]
    cur = all_batches.where(F.col("batch") == F.lit(newest)).select(roles.label, "n")
    # The window runs over the counts (one row per class), not over transactions.
    total = F.sum("n").over(Window.partitionBy())
    return cur.select(
        roles.label, class_label(roles.label).alias("class_name"), "n", percent_of(F.col("n"), total).alias("pct")
    )
