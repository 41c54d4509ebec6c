from cardlens import jobs
from cardlens.operators import select
from cardlens.sources import layout, store
from support import ODD, SMALL, assert_same_rows, duck


def test_table_keeps_its_rows(spark):
    assert_same_rows(jobs.multi_column_layout(spark, ODD).toPandas(), duck(ODD, select.TABLE_SCAN_SQL), ["txn_id"])


def test_filters_on_any_column_read_fewer_files(spark, scratch):
    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    layout.multi_column_write(df, f"{scratch}/curve")
    store.write_version(df.repartitionByRange(layout.LEAST_FILES, "Amount", "txn_id"), f"{scratch}/sorted")
    share = {}
    for name in ("curve", "sorted"):
        rows = layout.skipped_by_filters(spark, f"{scratch}/{name}").collect()
        share[name] = {r["column_name"]: r["mean_files_read"] / r["n_files"] for r in rows}
    assert set(share["curve"]) == set(layout.SEARCHED)
    for column in ("Time", "V1", "V2", "V3", "V4", "V5"):
        assert share["curve"][column] < 0.75 and share["sorted"][column] > 0.75, (column, share)
    assert share["curve"]["Amount"] < 0.75


def test_missing_values_and_empty_tables(spark, scratch):
    df = spark.read.parquet(f"{SMALL}/card_txns.parquet").limit(0)
    assert layout.multi_column_write(df, scratch).rows == 0
    assert layout.rank_bounds(df, ["V1"]) == {"V1": []}


def test_input_is_read_three_times(spark, scratch):
    """Once for the bounds and the number of rows, once to deal out ranges, once to write."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    df = spark.read.parquet(f"{SMALL}/card_txns.parquet")
    written = layout.multi_column_write(df.mapInArrow(counted, df.schema), scratch)
    assert written.rows == df.count()
    assert read.value == 3 * written.rows


def test_known_bounds_give_the_same_report(spark, scratch):
    # Few enough rows for exact bounds: those of larger tables depend a little on the order of rows.
    df = spark.read.parquet(f"{ODD}/card_txns.parquet").orderBy("txn_id").limit(500)
    written = layout.multi_column_write(df, scratch)
    known = layout.skipped_by_filters(spark, scratch, bounds=written.bounds).toPandas()
    assert_same_rows(known, layout.skipped_by_filters(spark, scratch).toPandas(), ["column_name"])
