"""CSV and zip ingest against a plain-Python parser of the same rules, the table store's
replace and rollback behaviour, CSV export round trips and the streaming jobs with
restarts. Input files here are made up for the tests."""

import io
import os
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from cardlens.plans import ingest
from cardlens.schema import FEED_COLUMNS
from cardlens.sources import archives as zips
from cardlens.sources import csv_text, store
from cardlens.streaming.class_counts import class_count_stream, latest_class_counts
from cardlens.streaming.ingest import CSV_LINES_SCHEMA, archive_stream, inbox_stream, read_batches
from support import ODD, SMALL

NUMBER = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def split_outside_quotes(text: str) -> list[str]:
    cells, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    return cells


def clean(cell: str) -> str:
    t = cell.strip(" ")
    if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
        t = t[1:-1].replace('""', '"')
    return t


def plain_parse(lines: list[tuple[str, int, str]]):
    """(loaded rows, rejects, blanks) by the same rules, one line at a time."""
    by_file: dict[str, dict[int, str]] = {}
    for f, n, text in lines:
        by_file.setdefault(f, {})[n] = text
    loaded, rejected, blank = {}, {}, set()
    for f, file_lines in by_file.items():
        header = [clean(c) for c in split_outside_quotes(file_lines.get(1, "").removesuffix("\r"))]
        for n, raw in file_lines.items():
            if n == 1:
                continue
            text = raw.removesuffix("\r")
            if text == "":
                blank.add((f, n))
                continue
            cells = [clean(c) for c in split_outside_quotes(text)]
            if len(cells) != len(header):
                rejected[(f, n)] = "cell_count"
                continue
            if not all(c in ("", "NA", "NaN") or NUMBER.match(c) for c in cells):
                rejected[(f, n)] = "bad_value"
                continue
            row = {}
            for c in FEED_COLUMNS:
                v = cells[header.index(c)] if c in header else ""
                row[c] = None if v in ("", "NA", "NaN") else float(v)
            lab = row["Class"]
            if lab is not None and lab != int(lab):
                rejected[(f, n)] = "bad_value"
                continue
            row["Class"] = None if lab is None else int(lab)
            loaded[(f, n)] = row
    return loaded, rejected, blank


HEADER = ",".join(FEED_COLUMNS)
REORDERED = ",".join(["Class", "Amount"] + [c for c in FEED_COLUMNS if c not in ("Class", "Amount")])


def _row(time_cell: str, amount: str, klass: str, v: str = "0.5") -> list[str]:
    return [time_cell] + [v] * 28 + [amount, klass]


# Made-up inbox files with the feed's known kinds of dirt.
MADE_UP = {
    "in/a.csv": [HEADER, ",".join(_row("1", "10.5", "0")), ",".join(_row("1.2e+04", " 12.5 ", '"1"')), "",
                 ",".join(_row("3", "NA", "0")), ",".join(_row("3", "NA", "0")), ",".join(_row("4", "oops", "0")),
                 ",".join(_row("5", '"12,50"', "0")), ",".join(_row("6", "7", "0"))[:40]],
    "in/B (2).CSV": ['"' + HEADER.replace(",", '","') + '"\r', ",".join(_row("7", "$12.50", "0")) + "\r",
                     ",".join(_row("8", "NaN", "")) + "\r", ",".join(_row("9", "3", "0.5")) + "\r"],
    "in/reordered.csv": [REORDERED, ",".join(["1", "99.99", "10"] + ["0.25"] * 28)],
    "in/header_only.csv": [HEADER],
}


def _lines_df(spark, files: dict):
    rows = [(f, i + 1, text) for f, ls in files.items() for i, text in enumerate(ls)]
    return spark.createDataFrame(rows, CSV_LINES_SCHEMA), rows


def _check_against_plain_parser(spark, lines_df, rows):
    loaded, rejected, blank = plain_parse(rows)
    got = {(r["file_name"], r["line_no"]): r.asDict() for r in csv_text.csv_ingest(lines_df).collect()}
    assert set(got) == set(loaded)
    for key, exp in loaded.items():
        for c in FEED_COLUMNS:
            assert got[key][c] == exp[c], (key, c)
    rej = {(r["source"], r["line_no"]): r["reason"] for r in csv_text.inbox_rejects(lines_df).collect()}
    assert rej == rejected
    recon = {r["file_name"]: r for r in csv_text.reconciliation(lines_df).collect()}
    for f, r in recon.items():
        assert r["n_lines"] == r["n_header"] + r["n_blank"] + r["n_loaded"] + r["n_rejected"]
        assert r["n_blank"] == sum(1 for k in blank if k[0] == f)


def test_made_up_inbox_matches_plain_parser(spark):
    df, rows = _lines_df(spark, MADE_UP)
    _check_against_plain_parser(spark, df, rows)
    got = {(r["file_name"], r["line_no"]): r for r in csv_text.csv_ingest(df).collect()}
    row = got[("in/reordered.csv", 2)]
    assert (row["Class"], row["Amount"], row["Time"]) == (1, 99.99, 10.0)
    assert got[("in/a.csv", 3)]["Time"] == 12000.0 and got[("in/a.csv", 3)]["Class"] == 1
    counts = {r["file_name"]: r["n_rows"] for r in csv_text.source_row_count(df).collect()}
    assert counts["in/header_only.csv"] == 0


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_given_inbox_matches_plain_parser(spark, folder):
    df = spark.read.parquet(f"{folder}/csv_lines.parquet")
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in df.collect()]
    _check_against_plain_parser(spark, df, rows)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_archives_read_every_csv_member(spark):
    part = (HEADER + "\r\n" + ",".join(_row("1", "2", "0")) + "\r\n" + ",".join(_row("2", "x", "0")) + "\r\n").encode()
    bundle = _zip({"data/part-00.csv": part, "data/part-01.CSV": part, "README.txt": b"made up", "__MACOSX/._part-00.csv": b"\x00\x01"})
    empty = _zip({"README.txt": b"no data here"})
    df = spark.createDataFrame(
        [("land/bundle.zip", bundle), ("land/empty.zip", empty)], "path string, content binary"
    ).withColumn("modified_at", F.current_timestamp())
    rows = zips.zip_csv_ingest(df).collect()
    assert sorted((r["member"], r["line_no"]) for r in rows) == [("data/part-00.csv", 2), ("data/part-01.CSV", 2)]
    rej = zips.zip_rejects(df).collect()
    assert {r["source"] for r in rej} == {"land/bundle.zip!data/part-00.csv", "land/bundle.zip!data/part-01.CSV"}
    assert [r["path"] for r in zips.archives_without_csv(df).collect()] == ["land/empty.zip"]
    manifest = {r["member"]: r["n_bytes"] for r in zips.source_manifest(df).collect()}
    assert manifest == {"data/part-00.csv": len(part), "data/part-01.CSV": len(part)}


def test_replace_is_atomic_and_keeps_one_copy(spark, scratch):
    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    root = f"{scratch}/t"
    store.replace_table(df, root)
    store.replace_table(df, root)
    assert store.read_current(spark, root, like=df).count() == df.count()
    with pytest.raises(ValueError):
        store.replace_table(df.limit(10), root, expected_rows=11)
    back = store.read_current(spark, root, like=df)
    assert back.count() == df.count() and back.schema == df.schema


def test_clustered_layout_prunes_by_class(spark, scratch):
    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    root = f"{scratch}/c"
    store.clustered_write(df, root)
    back = store.read_current(spark, root, like=df)
    assert back.columns == df.columns and back.count() == df.count()
    plan = back.where((F.col("Class") == 1) & (F.col("Amount") > 100))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Class" in plan and "PushedFilters: [IsNotNull(Amount), GreaterThan(Amount,100.0)]" in plan
    stats = {r["Class"]: r for r in store.storage_stats(spark, root, like=df).collect()}
    assert sum(r["n_rows"] for r in stats.values()) == df.count()
    assert all(r["n_files"] >= 1 and r["n_bytes"] > 0 for r in stats.values())


def test_csv_export_round_trip(spark, scratch):
    df = spark.read.parquet(f"{ODD}/card_txns.parquet")
    out = f"{scratch}/export"
    res = store.export_csv(df, out)
    assert res.rows == df.count() and res.n_bytes > 0
    back = store.read_csv_export(spark, out, like=df)
    assert back.schema == df.schema
    from cardlens.functions.missing import nan_to_null

    assert back.exceptAll(nan_to_null(df)).count() == 0 and nan_to_null(df).exceptAll(back).count() == 0


def test_ingest_load_and_verify(spark, scratch):
    lines = spark.read.parquet(f"{ODD}/csv_lines.parquet")
    archives = spark.read.parquet(f"{ODD}/landed_archives.parquet")
    res = ingest.ingest_load(spark, lines, archives, f"{scratch}/tx", f"{scratch}/q", f"{scratch}/work")
    n_inbox = csv_text.csv_ingest(lines).count()
    n_zip = zips.zip_csv_ingest(archives).count()
    assert res.table.count() == n_inbox + n_zip == res.rows_written
    assert res.table.select("txn_id").distinct().count() == res.table.count()
    s = res.summary.first()
    assert s["n_rows"] == n_inbox + n_zip and s["n_rejected"] == res.quarantine.count()
    assert s["first_feature"] == "V1" and s["last_feature"] == "V28" and s["n_features"] == 28
    assert s["n_source_rows"] == ingest.source_line_total(lines, zips.archive_runs(archives))


def test_inbox_stream_with_restarts_equals_batch(spark, scratch):
    lines = spark.read.parquet(f"{SMALL}/csv_lines.parquet")
    files = sorted(r["file_name"] for r in lines.select("file_name").distinct().collect())
    landing, table, q, ck = (f"{scratch}/{n}" for n in ("landing", "table", "q", "ck"))
    for f in files:
        lines.where(F.col("file_name") == f).coalesce(1).write.mode("append").parquet(landing)
        inbox_stream(spark, landing, table, q, ck, files_per_batch=1).awaitTermination()
    got = read_batches(spark, table, csv_text.csv_ingest(lines).schema)
    expected = csv_text.csv_ingest(lines)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


def test_archive_stream_equals_batch(spark, scratch):
    archives = spark.read.parquet(f"{SMALL}/landed_archives.parquet")
    landing, table, q, ck = (f"{scratch}/{n}" for n in ("landing", "table", "q", "ck"))
    archives.write.parquet(landing)
    for _ in range(2):
        src = spark.readStream.schema(archives.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        archive_stream(src, table, q, ck).awaitTermination()
    expected = zips.zip_csv_ingest(archives)
    got = read_batches(spark, table, expected.schema)
    assert got.count() == expected.count() and got.exceptAll(expected).count() == 0


def test_class_count_stream_restarts(spark, scratch):
    txns = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for w in range(3):
        txns.where(F.pmod(F.col("txn_id"), F.lit(3)) == w).write.mode("append").parquet(landing)
        src = spark.readStream.schema(txns.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        class_count_stream(src, out, ck).awaitTermination()
    got = {r["Class"]: r["n"] for r in latest_class_counts(spark, out, txns.schema["Class"].dataType).collect()}
    expected = {r["Class"]: r["count"] for r in txns.groupBy("Class").count().collect()}
    assert got == expected
    assert os.path.isdir(ck)


def test_zip_drop_folder_stream(spark, scratch):
    from cardlens.streaming.ingest import landed_zip_stream

    # Made-up archives dropped into a landing folder, one with a space in its name.
    part = (HEADER + "\n" + ",".join(_row("1", "2", "0")) + "\n" + ",".join(_row("3", "4", "1")) + "\n").encode()
    landing = f"{scratch}/drop"
    os.makedirs(f"{landing}/day 1")
    for i, name in enumerate(["day 1/a.zip", "b.zip"]):
        with open(f"{landing}/{name}", "wb") as fh:
            fh.write(_zip({f"data/part-{i:02d}.csv": part, "README.txt": b"made up"}))
    src = landed_zip_stream(spark, landing, files_per_batch=1)
    table, q, ck = f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck"
    archive_stream(src, table, q, ck).awaitTermination()
    rows = read_batches(spark, table, zips.zip_csv_ingest(spark.createDataFrame([], "path string, content binary")).schema).collect()
    assert sorted((r["path"], r["member"], r["line_no"]) for r in rows) == [
        ("b.zip", "data/part-01.csv", 2),
        ("b.zip", "data/part-01.csv", 3),
        ("day 1/a.zip", "data/part-00.csv", 2),
        ("day 1/a.zip", "data/part-00.csv", 3),
    ]


@pytest.mark.parametrize("folder", [SMALL, ODD], ids=["sf0.01", "odd"])
def test_first_source_prefers_archives(spark, scratch, folder):
    lines = spark.read.parquet(f"{folder}/csv_lines.parquet")
    archives = spark.read.parquet(f"{folder}/landed_archives.parquet")
    name, res = ingest.ingest_first_source(
        spark, [("archives", None, archives), ("inbox", lines, None)], f"{scratch}/tx", f"{scratch}/q", f"{scratch}/work"
    )
    assert name == "archives"
    assert res.table.count() == zips.zip_csv_ingest(archives).count() == res.summary.first()["n_rows"]


def test_first_source_falls_back_when_archives_hold_no_csv(spark, scratch):
    # A made-up archive without any CSV member, then the made-up inbox.
    empty = spark.createDataFrame([("land/empty.zip", _zip({"README.txt": b"made up"}))], "path string, content binary")
    empty = empty.withColumn("modified_at", F.current_timestamp())
    lines, _ = _lines_df(spark, MADE_UP)
    name, res = ingest.ingest_first_source(
        spark,
        [("missing", None, None), ("archives", None, empty), ("inbox", lines, None)],
        f"{scratch}/tx",
        f"{scratch}/q",
        f"{scratch}/work",
    )
    assert name == "inbox"
    assert res.table.count() == csv_text.csv_ingest(lines).count()
    with pytest.raises(ValueError, match="missing"):
        ingest.ingest_first_source(spark, [("missing", None, None), ("archives", None, empty)], f"{scratch}/t2", f"{scratch}/q2", f"{scratch}/w2")
