"""How a card feed was delivered: late records and records that files share.

A file is every row with one ``src_file``, compared exactly; it arrived at its earliest
``received_at``. A missing number is null or NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.missing import present, present_sql
from cardlens.schema import DEFAULT_ROLES, FEED_COLUMNS, Roles, is_floating


def late_delivery_report(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> DataFrame:
    """Per file: arrival, rows, rows before the latest time of any file that arrived earlier
    (``prior_max_time``), and by how many seconds the earliest of them is late.

    The running maximum is taken within each day of arrival and carried over from day to
    day, so that no task has to sort all files.
    """
    rows = df.select("src_file", "received_at", present(roles.time).alias("time"))
    files = rows.groupBy("src_file").agg(F.min("received_at").alias("received_at"), F.max("time").alias("latest"))
    moments = files.groupBy("received_at").agg(F.max("latest").alias("latest")).withColumn("day", F.to_date("received_at"))
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per day of the feed.
    days = moments.groupBy("day").agg(F.max("latest").alias("latest"))
    days = days.select("day", F.max("latest").over(before(Window.orderBy("day"))).alias("earlier_days"))
    same_day = F.max("latest").over(before(Window.partitionBy("day").orderBy("received_at")))
    prior = moments.withColumn("same_day", same_day).join(days, "day")
    prior = prior.select("received_at", F.greatest("same_day", "earlier_days").alias("prior_max_time"))
    files = files.join(prior, "received_at").select("src_file", F.col("received_at").alias("arrived_at"), "prior_max_time")
    late = F.count_if(F.col("time") < F.col("prior_max_time"))
    return (
        rows.join(files, "src_file")
        .groupBy("src_file", F.col("arrived_at").alias("received_at"), "prior_max_time")
        .agg(F.count("*").alias("n_rows"), late.alias("n_late"), F.min("time").alias("earliest"))
        .select(
            "src_file",
            "received_at",
            "n_rows",
            "n_late",
            "prior_max_time",
            F.when(F.col("n_late") > 0, F.col("prior_max_time") - F.col("earliest")).alias("max_late_seconds"),
        )
    )


def file_duplicate_overlap(df: DataFrame) -> DataFrame:
    """Per pair of files that share records: the earlier file, the later one (ties by name)
    and the number of distinct records found in both.

    Records found in the same set of files are counted first and their set is expanded into
    pairs once, so files sent again as a whole cost one pair, not one for each record.
    """
    record = [
        (present(c) if is_floating(df.schema[c].dataType) else F.col(c)).alias(c) for c in FEED_COLUMNS
    ]
    files = df.groupBy("src_file").agg(F.min("received_at").alias("received_at"))
    found = df.select("src_file", *record).groupBy(*FEED_COLUMNS).agg(F.sort_array(F.collect_set("src_file")).alias("files"))
    sets = found.filter(F.size("files") > 1).groupBy("files").agg(F.count("*").alias("n"))
    # A record found in very many files is spread over tasks by its first file.
    firsts = sets.select("n", "files", F.posexplode("files").alias("at", "a"))
    firsts = firsts.select("a", "n", F.expr("slice(files, at + 2, size(files))").alias("others")).repartition("a")
    pairs = firsts.select("a", "n", F.explode("others").alias("b")).groupBy("a", "b").agg(F.sum("n").alias("n_records"))
    arrival = lambda name: files.select(F.col("src_file").alias(name), F.col("received_at").alias(f"{name}_at"))
    # Names are in order already, so a tie leaves the smaller one first.
    swapped = F.col("b_at") < F.col("a_at")
    return pairs.join(arrival("a"), "a").join(arrival("b"), "b").select(
        F.when(swapped, F.col("b")).otherwise(F.col("a")).alias("first_file"),
        F.when(swapped, F.col("a")).otherwise(F.col("b")).alias("later_file"),
        "n_records",
    )


# Reference SQL for tests (DuckDB).
LATE_DELIVERY_REPORT_SQL = f"""
WITH r AS (SELECT src_file, received_at, {present_sql('Time')} AS t FROM feed_deliveries),
f AS (SELECT src_file, min(received_at) AS received_at, max(t) AS latest FROM r GROUP BY src_file),
p AS (SELECT f.src_file, f.received_at, max(e.latest) AS prior_max_time
      FROM f LEFT JOIN f e ON e.received_at < f.received_at GROUP BY ALL)
SELECT p.src_file, p.received_at AT TIME ZONE 'UTC' AS received_at, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE t < prior_max_time)::BIGINT AS n_late, prior_max_time,
       CASE WHEN n_late > 0 THEN prior_max_time - min(t) END AS max_late_seconds
FROM p JOIN r ON r.src_file = p.src_file GROUP BY p.src_file, p.received_at, prior_max_time
"""
_RECORD = ", ".join(f'{present_sql(c)} AS "{c}"' for c in FEED_COLUMNS)
_SAME = " AND ".join(f'a."{c}" IS NOT DISTINCT FROM b."{c}"' for c in FEED_COLUMNS)
FILE_DUPLICATE_OVERLAP_SQL = f"""
WITH f AS (SELECT src_file, min(received_at) AS at FROM feed_deliveries GROUP BY src_file),
r AS (SELECT DISTINCT d.src_file, f.at, {_RECORD} FROM feed_deliveries d JOIN f USING (src_file))
SELECT a.src_file AS first_file, b.src_file AS later_file, count(*)::BIGINT AS n_records
FROM r a JOIN r b ON {_SAME} AND (a.at < b.at OR (a.at = b.at AND a.src_file < b.src_file))
GROUP BY a.src_file, b.src_file
"""
