"""Sources with damage: it is reported, and everything else still loads."""

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cardlens.operators import classifier, distributions, select
from cardlens.plans import ingest
from cardlens.schema import FEED_COLUMNS
from cardlens.sources import archives, csv_text, store

HEADER = ",".join(FEED_COLUMNS)
ROW = ",".join("1" for _ in FEED_COLUMNS)


def lines_frame(spark, lines):
    return spark.createDataFrame([("a.csv", i + 1, x) for i, x in enumerate(lines)], "file_name string, line_no long, line string")


def zipped(member_lines, damage=False):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("data.csv", "\n".join(member_lines))
    content = bytearray(buffer.getvalue())
    if damage:
        content[content.index(ROW.encode()) + 2] ^= 0xFF  # the checksum no longer fits
    return bytes(content)


def test_very_long_lines_are_rejected_and_the_rest_loads(spark):
    junk = ["," * 200_000, '"' + '","' * 100_000, "x" * 300_000]
    classified = csv_text.classify_lines(lines_frame(spark, [HEADER, ROW, *junk, ROW]), ["file_name"]).collect()
    assert [r["status"] for r in sorted(classified, key=lambda r: r["line_no"])] == ["loaded", *["rejected"] * 3, "loaded"]
    assert {r["reason"] for r in classified if r["status"] == "rejected"} == {"cell_count"}


def test_quoted_commas_do_not_separate_cells(spark):
    row = spark.createDataFrame([('"a,b", c ,"d"',), ("a,,b",), ("",)], "t string")
    cells = [r[0] for r in row.select(csv_text.split_cells(row["t"])).collect()]
    assert cells == [["a,b", "c", "d"], ["a", "", "b"], [""]]
    counts = [r[0] for r in row.select(csv_text._count_cells(row["t"])).collect()]
    assert counts == [3, 3, 1]


def test_unreadable_archives_and_damaged_members_are_reported(spark):
    now = datetime(2024, 1, 1)
    rows = [("good.zip", now, zipped([HEADER, ROW])), ("bad.zip", now, b"no archive"), ("torn.zip", now, zipped([HEADER, ROW], damage=True))]
    landed = spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")
    assert {r["path"] for r in archives.zip_csv_ingest(landed).collect()} >= {"good.zip"}
    assert "bad.zip!" not in {r["source"] for r in ingest.quarantine(None, landed).collect()}
    report = archives.unreadable_sources(archives.zip_classified(landed), archives.archive_source()).collect()
    assert {r["source"] for r in report} == {"bad.zip!", "torn.zip!data.csv"}


def test_members_of_one_archive_are_unpacked_once_and_by_several_tasks(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        for i in range(40):
            z.writestr(f"{i}.csv", "\n".join([HEADER, *[ROW] * i]))
    landed = spark.createDataFrame([("many.zip", bytearray(buffer.getvalue()))], "path string, content binary")
    # Adaptive execution would join partitions as small as these.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        runs = archives.archive_runs(landed).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(int(r["member"][:-4]) for r in runs) == list(range(40))
    assert all(len(r["lines"]) == int(r["member"][:-4]) + 1 for r in runs)
    assert len({r["task"] for r in runs}) > 1


def test_an_empty_load_keeps_the_table(spark, scratch):
    roots = (f"{scratch}/table", f"{scratch}/quarantine")
    ingest.ingest_load(spark, lines_frame(spark, [HEADER, ROW]), None, *roots, f"{scratch}/one")
    with pytest.raises(ingest.NoValidRows):
        ingest.ingest_load(spark, lines_frame(spark, [HEADER, "junk"]), None, *roots, f"{scratch}/two")
    assert ingest.read_current(spark, roots[0]).count() == 1


def test_histogram_edges_follow_their_formula(spark):
    cents = [i / 100 for i in range(501)]
    df = spark.createDataFrame([(x,) for x in cents], "Amount double")
    edges = [0.0 + i * (5.0 - 0.0) / 50 for i in range(51)]
    expected = [sum(a <= x < b or (i == 49 and x == b) for x in cents) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    got = sorted(distributions.histogram(df, "Amount").collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in got] == expected


def test_row_ids_stay_when_run_again(spark):
    first = select.assign_row_id(spark.createDataFrame([(1.0,), (1.0,)], "Amount double")).checkpoint()
    assert sorted(select.assign_row_id(first).collect()) == sorted(first.collect())


def test_classifier_scores_with_one_class_or_an_empty_input(spark, scratch):
    rows = [(i, float(i), None, 1.0, 0) for i in range(20)]
    schema = "txn_id long, Time double, V1 double, Amount double, Class long"
    scored = classifier.fraud_classifier(spark.createDataFrame(rows, schema), f"{scratch}/one").scored
    assert [r["fraud_score"] for r in scored.collect()] == [0.0] * 4
    rows = [(i, float(i), None, float(i % 3), int(i % 3 == 0)) for i in range(40)]
    scored = classifier.fraud_classifier(spark.createDataFrame(rows, schema), f"{scratch}/two").scored
    assert scored.count() == 8


@pytest.mark.parametrize("fault", ["altered", "swapped"])
def test_a_row_that_changes_on_its_way_stops_the_load(spark, scratch, monkeypatch, fault):
    roots = (f"{scratch}/table", f"{scratch}/quarantine")
    lines = lines_frame(spark, [HEADER, ROW, ROW, ROW])
    ingest.ingest_load(spark, lines, None, *roots, f"{scratch}/one")
    before = store.current_version(spark, roots[0])
    write = ingest.clustered_write

    def faulty(rows, *args, **options):
        if fault == "altered":
            rows = rows.withColumn("Amount", F.when(F.col("line_no") == 3, F.col("Amount") + 0.01).otherwise(F.col("Amount")))
        else:  # one row lost, another one twice
            rows = rows.withColumn("line_no", F.when(F.col("line_no") == 3, 2).otherwise(F.col("line_no")).cast("long"))
        return write(rows, *args, **options)

    monkeypatch.setattr(ingest, "clustered_write", faulty)
    with pytest.raises(ValueError, match="not replaced"):
        ingest.ingest_load(spark, lines, None, *roots, f"{scratch}/two")
    assert store.current_version(spark, roots[0]) == before


def test_damaged_archives_add_no_source_lines(spark, scratch):
    rows = [("good.zip", datetime(2024, 1, 1), zipped([HEADER, ROW])), ("bad.zip", datetime(2024, 1, 1), b"no archive")]
    landed = spark.createDataFrame(rows, "path string, modified_at timestamp, content binary")
    result = ingest.ingest_load(spark, None, landed, f"{scratch}/table", f"{scratch}/quarantine", f"{scratch}/work")
    assert result.summary.first()["n_source_rows"] == 1
