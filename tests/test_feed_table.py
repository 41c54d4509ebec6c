import random

import pytest
from pyspark.sql import functions as F

from cardlens import jobs
from cardlens.sources import feed_table
from cardlens.sources.store import current_version
from support import ODD, SMALL, assert_same_rows, duck

COLUMNS = "delivery_id long, src_file string, received_at timestamp, " + ", ".join(f"{c} double" for c in feed_table.RECORD) + ", Class long"


def deliveries(spark, rows):
    """Made-up deliveries from (delivery_id, file, arrival in seconds, Time, V1, Class); other values are equal."""
    full = [(i, f, None, t, v, *[1.0] * 28, label) for i, f, _, t, v, label in rows]
    arrivals = spark.createDataFrame([(i, a) for i, _, a, *_ in rows], "delivery_id long, seconds long")
    df = spark.createDataFrame(full, COLUMNS).join(arrivals, "delivery_id")
    return df.withColumn("received_at", F.timestamp_seconds("seconds")).drop("seconds")


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_job_equals_sql_and_repeats_without_change(spark, folder):
    expected = duck(folder, feed_table.INCREMENTAL_LOAD_SQL)
    for _ in range(2):
        assert_same_rows(jobs.incremental_load(spark, folder).toPandas(), expected, ["delivery_id"])


def test_result_does_not_depend_on_how_files_are_spread(spark, scratch):
    r = random.Random(5)
    nan, records = float("nan"), [(r.choice([None, 10.0, 90_000.0, 200_000.0]), float(i)) for i in range(12)] + [(5.0, None)]
    rows = []
    for i in range(150):
        file = r.randrange(9)
        time, value = r.choice(records)
        value = nan if value is None and r.random() < 0.5 else value
        rows.append((i, f"file {file}", file // 2 * 60 + r.randrange(2) * 600, time, value, r.choice([None, 0, 1])))
    df = deliveries(spark, rows).cache()
    whole = feed_table.load_new_files(df, f"{scratch}/whole")
    expected = content(feed_table.read_transactions(spark, f"{scratch}/whole"))
    assert whole == feed_table.LoadReport(9, len(expected), 0) and len(expected) == len({x[:2] for x in [(t, v if v == v else None) for *_, t, v, _ in rows]})

    files = [f"file {i}" for i in range(9)]
    r.shuffle(files)
    added = 0
    for n in (2, 5, 9):  # each load sees the files of the loads before it again
        added += feed_table.load_new_files(df.filter(F.col("src_file").isin(files[:n])), f"{scratch}/parts").added
    assert content(feed_table.read_transactions(spark, f"{scratch}/parts")) == expected and added == len(expected)


def test_load_takes_over_labels_and_rewrites_only_its_days(spark, scratch):
    first = deliveries(spark, [(1, "a", 0, 10.0, 1.0, 0), (2, "a", 0, 90_000.0, 1.0, None)])
    second = deliveries(spark, [(3, "b", 60, 90_000.0, 1.0, 1), (4, "b", 60, 90_000.0, 2.0, 0), (5, "b", 60, 90_000.0, 2.0, None)])
    feed_table.load_new_files(first, scratch)
    before = feed_table._day_folders(spark, scratch)
    assert feed_table.load_new_files(first.union(second), scratch) == feed_table.LoadReport(1, 1, 1)
    after = feed_table._day_folders(spark, scratch)
    assert after["0"] == before["0"] and after["1"] != before["1"]
    rows = {r["delivery_id"]: r["Class"] for r in feed_table.read_transactions(spark, scratch).collect()}
    assert rows == {1: 0, 2: 1, 4: 0}


def test_failed_load_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    first, second = deliveries(spark, [(1, "a", 0, 10.0, 1.0, 0)]), deliveries(spark, [(2, "b", 60, 10.0, 1.0, 1)])
    feed_table.load_new_files(first, scratch)
    version, rows = current_version(spark, scratch), content(feed_table.read_transactions(spark, scratch))

    def stop(*_):
        raise OSError("stopped before the new state is published")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(feed_table, "write_version", stop)
        feed_table.load_new_files(second, scratch)
    assert current_version(spark, scratch) == version and content(feed_table.read_transactions(spark, scratch)) == rows
    assert feed_table.load_new_files(second, scratch) == feed_table.LoadReport(1, 0, 1)


def test_no_deliveries(spark, scratch):
    assert feed_table.load_new_files(deliveries(spark, [(1, "a", 0, 1.0, 1.0, 0)]).limit(0), scratch) == feed_table.LoadReport()
    assert feed_table.read_transactions(spark, scratch).count() == 0
