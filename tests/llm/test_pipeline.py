"""The whole corpus pipeline over a small table; all texts are made up for the test."""

import random

import corpus_pipeline


def test_stages_filter_and_pack(spark, scratch):
    r = random.Random(6)
    texts = [" ".join(f"w{r.randrange(4000)}" for _ in range(40)) for _ in range(120)]
    rows = [(i, t + (" vilkest gromp" if i % 4 == 0 else "") + "\nsent from my old telephone\n" + f"end {i} x{i}", "s", len(t)) for i, t in enumerate(texts)]
    rows += [(500, rows[1][1], "s", 1), (501, None, "s", None), (502, "", None, 0), (503, "mail ann.b7@mail.example.com", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(80)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        after.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        assert docs.columns == ["doc_id", "text", "source", "n_chars"]
    left = {x["doc_id"]: x["text"] for x in docs.collect()}
    assert set(left) == {i for i in range(120) if i % 4} | {501, 502, 503}
    assert not any("telephone" in (t or "") for t in left.values()) and "ann.b7" not in left[503]
    packed = corpus_pipeline.run(spark, scratch)
    assert {x["doc_id"] for x in packed.collect()} == set(left)
