import random

from cardlens.operators.ranks import with_ranks


def test_ranks_follow_the_order_within_each_group(spark):
    r = random.Random(4)
    rows = [(r.choice([None, "a", "a", "a", "b"]), r.choice([None, *range(50)]), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "kind string, x int, id int").repartition(7)
    ranked = with_ranks(df, ["x", "id"], ["kind"])
    assert ranked.columns == ["kind", "x", "id", "rank", "group_rows"]
    got = {(row["kind"], row["rank"]): (row["x"], row["id"], row["group_rows"]) for row in ranked.collect()}
    for kind in (None, "a", "b"):
        own = sorted(((x, i) for k, x, i in rows if k == kind), key=lambda v: (v[0] is not None, v[0] or 0, v[1]))
        assert [got.pop((kind, n)) for n in range(len(own))] == [(x, i, len(own)) for x, i in own]
    assert not got


def test_ranks_without_groups_or_rows(spark):
    df = spark.range(1000).repartition(5)
    assert with_ranks(df, ["id"]).filter("rank <> id OR group_rows <> 1000").count() == 0
    assert with_ranks(df.limit(0), ["id"]).count() == 0
