"""Text operators against brute-force versions, on small rows with odd ones among them.

All texts and the personal data in them are made up for the tests.
"""

import math
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm import bpe, language_model, licenses, line_templates, near_duplicates, packing, pseudonyms, toxicity

SCHEMA = "doc_id long, text string, ids string, severity string, block int, kept int"


def documents(spark, texts, ids=None):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "x", "y", 7, 8) for i, t in zip(ids, texts)], SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    return [" ".join(f"w{r.randrange(3000)}" for _ in range(r.randrange(5, 60))) for _ in range(n)]


ODD = [None, "", " ", "\n\n", "a", "a", "  two  spaces\t\ttabs \n x", "<|endoftext|>mid<|endoftext|>", "naïve café  x　y 日本語 😀 é",
       "don't I'LL it's 12,345.67", "x" * 50_000, "\x1c!\x1c a\u0085 b", "end with blank \n "]


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, scratch):
    texts = ODD + prose(1, 30)
    ids = [None, 5, 5, *range(100, 97 + len(texts))]
    out = bpe.decode(bpe.encode(documents(spark, texts, ids), f"{scratch}/coded")).collect()
    exact = Tokenizer.from_file(bpe.default_vocabulary())
    expected = Counter((i, np.array(exact.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes(), t or "") for i, t in zip(ids, texts))
    assert Counter((r["doc_id"], bytes(r["ids"]), r["text"]) for r in out) == expected
    assert all(r["n_tokens"] * 4 == len(r["ids"]) for r in out)


def test_encoding_shuffles_words_and_ids_but_not_the_texts(spark, scratch, capsys):
    bpe.encode(documents(spark, prose(4, 50)), f"{scratch}/coded").explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("encoding_")]


def test_packing_keeps_every_token_in_full_sequences(spark, scratch):
    texts = ODD + prose(2, 60) + [" ".join(prose(3, 80))]
    cut = packing.pieces(documents(spark, texts), capacity=128)
    rows = packing.pack(cut, capacity=128, work_folder=f"{scratch}/packed").collect()
    exact = Tokenizer.from_file(bpe.default_vocabulary())
    for i, text in enumerate(texts):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(math.ceil(len(ids) / 128)))
        assert all(r["length"] == 128 for r in own[1:])
        for r in own:
            data = np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes()
            assert zlib.crc32(data) == r["ids_crc32"]
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert by_sequence.get(r["sequence_id"], 0) == r["offset"]
        by_sequence[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(by_sequence.values()) <= 128
    assert len(by_sequence) <= math.ceil(sum(r["length"] for r in rows) / 128) + 1


def test_local_search_empties_a_bin_that_best_fit_leaves():
    lengths = np.array([4, 4, 4, 3, 3, 3, 3, 3, 3])  # three bins of 4 + 3 + 3
    start = [[0, 1], [2, 3, 4], [5, 6, 7], [8]]
    bins = packing.drain(start, lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(9))


@pytest.mark.parametrize("low, high", [(520, 700), (200, 700), (1, 1024)])
def test_local_search_is_fast_and_never_adds_bins(low, high):
    lengths = np.random.default_rng(low).integers(low, high, 30_000)
    start = packing.best_fit(lengths, 1024)
    began = time.process_time()
    bins = packing.drain([list(b) for b in start], lengths, 1024)
    assert time.process_time() - began < 60
    assert len(bins) <= len(start) and max(lengths[b].sum() for b in bins) <= 1024
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_components_equal_brute_force(spark, scratch, width, percent):
    r = random.Random(width)
    texts = ODD + prose(4, 20)
    base = prose(5, 1)[0] + " " + " ".join(prose(6, 4))
    for _ in range(60):  # copies with changed words, many of them just around the threshold
        words = base.split()
        for _ in range(r.randrange(8)):
            words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
        texts.append(" ".join(words))
    out = {x["doc_id"]: x for x in near_duplicates.components(documents(spark, texts), f"{scratch}/{width}", width, percent).collect()}
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:  # let the smallest id spread until nothing changes
        for a, b in ((a, b) for a in range(len(texts)) for b in range(a)):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    assert {i: x["component_id"] for i, x in out.items()} == dict(enumerate(root))
    assert all(x["n_shingles"] == len(sets[i]) and x["kept"] == (i == root[i]) for i, x in out.items())


def test_rows_without_an_id_are_kept(spark, scratch):
    rows = near_duplicates.components(documents(spark, ["a b c d e f", "a b c d e f", "a b c d e f"], [None, 4, 4]), f"{scratch}/n").collect()
    assert Counter((r["component_id"], r["kept"]) for r in rows) == {(None, True): 1, (4, True): 2}


def test_signatures_estimate_similarity():
    r = np.random.default_rng(1)
    common, own = r.integers(0, 2**63, 300).astype(np.uint64), r.integers(0, 2**63, (2, 100)).astype(np.uint64)
    sets = [np.unique(np.concatenate((common, x))) for x in own]
    a, b = near_duplicates.super_minhash(np.concatenate(sets), np.cumsum([len(s) for s in sets]), 1000)
    assert abs((a == b).mean() - 0.6) < 0.05


def test_language_model_counts_are_exact_and_context_helps(spark, scratch):
    r = random.Random(3)
    follows = {f"v{i}": [f"v{r.randrange(60)}" for _ in range(3)] for i in range(60)}
    texts = list(ODD)
    for _ in range(300):
        words = ["v0"]
        for _ in range(r.randrange(5, 60)):
            words.append(r.choice(follows[words[-1]]))
        texts.append(" ".join(words))
    held = F.col("doc_id") % 7 == 2
    rows = language_model.score(documents(spark, texts), held, f"{scratch}/model").collect()
    tokens = [[*(t or "").encode().lower().split(), None] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 7 != 2 for w in t)
    total, smooth = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    assert len(rows) == len(texts)
    for x in rows:
        own = tokens[x["doc_id"]]
        assert (x["n_tokens"], x["n_known"], x["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
        assert x["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / smooth) for w in own))
        assert x["score"] < 0
    fresh = [x for x in rows if x["doc_id"] % 7 == 2 and x["doc_id"] >= len(ODD)]
    assert sum(x["score"] for x in fresh) > 0.6 * sum(x["base_score"] for x in fresh)


def test_word_probabilities_add_up_to_one(spark):
    """After every context, frequent or rare, over several shards and the unknown word."""
    texts = [f"the {t} {'common pair ' * 20}" for t in prose(5, 200)] + ODD
    model = language_model.counts(documents(spark, texts), 3).cache()
    steering = language_model.restaurant_totals(model, None)[0]
    samples = language_model.restaurant_totals(model, steering)
    used = np.flatnonzero(steering["customers"])
    contexts = np.concatenate((used[np.argsort(steering["customers"][used])][[0, 1, -2, -1]], np.flatnonzero(steering["customers"] == 0)[:1]))
    total = np.zeros((len(samples), len(contexts)))
    for row in model.collect():
        shard = language_model.Shard(row.asDict(), steering, row["shard"])
        words = np.arange(len(shard.words))
        for i in shard.samples():
            for j, context in enumerate(contexts):
                pair = np.full(len(words), -1)
                here = np.flatnonzero(shard.context == context)
                pair[shard.word[here]] = here
                total[i, j] += shard.probability(samples[i], words, pair, np.full(len(words), context)).sum()
                if row["shard"] == 0:
                    total[i, j] += shard.probability(samples[i], np.array([-1]), np.array([-1]), np.array([context]))[0]
    assert total == pytest.approx(1)


def test_toxicity_finds_held_out_texts_and_inflected_markers(spark):
    r = random.Random(4)
    clean = prose(7, 400)
    toxic = [t + f" gromp{r.choice(['', 'en', 'est'])}! vilk" for t in prose(8, 200)]
    labels = spark.createDataFrame([(i, int(i >= 400) * (1 + i % 2)) for i in range(600) if i % 3] + [(None, 1), (7, None)], "doc_id long, grade int")
    docs = documents(spark, clean + toxic + [None, "", "GROMPING"])
    found = {x["doc_id"]: x["s"] for x in docs.select("doc_id", toxicity.severity(toxicity.fit(docs, labels)).alias("s")).collect()}
    assert all((found[i] >= 0.5) == (i >= 400) for i in range(600))
    assert found[600] == found[601] < 0.5 < found[602]
    nothing = toxicity.fit(docs, labels.limit(0))
    assert {x[0] for x in docs.select(toxicity.severity(nothing)).collect()} == {0.0}


def test_pseudonyms_keep_formats_and_links(spark):
    card, mail = "4111 1111 1111 1111", "ann.b7@mail.example.com"
    texts = [f"pay {card} or {mail}", f"{card.replace(' ', '-')} / {mail}", "10.1.2.3 999.1.1.1 2024-02-29 2024-02-31", "4111 1111 1111 1112 v1.2.3", None, "", "a," * 30_000 + "1"]
    rows = {r["doc_id"]: r for r in pseudonyms.pseudonymise(documents(spark, texts), "key").collect()}
    first, second = rows[0]["text"], rows[1]["text"]
    new_card = first[4:23]
    assert new_card != card and new_card[4] == " " and new_card.replace(" ", "-") == second[:19]
    digits = [int(c) for c in new_card if c != " "][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert first.split()[-1] == second.split()[-1] != mail and first.endswith("@mail.example.com")
    address, wrong, day, no_day = rows[2]["text"].split()
    assert address != "10.1.2.3" and all(int(x) < 256 for x in address.split(".")) and len(day) == 10 and day != "2024-02-29"
    assert (wrong, no_day) == ("999.1.1.1", "2024-02-31")
    assert [rows[i]["text"] for i in (3, 4, 5, 6)] == texts[3:]
    assert [rows[i]["replaced_values"] for i in range(7)] == [2, 2, 2, 0, 0, 0, 0]


def test_only_valid_values_get_pseudonyms(spark):
    # Made-up numbers and secrets; the account is the usual example with right check digits.
    account, secret = "DE89 3704 0044 0532 0130 00", "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567"
    texts = [
        "stock AB12 CDEF GHIJ, 12 345 678 901 pieces, DE88 3704 0044 0532 0130 00, token = get_the_token_from_somewhere",
        f"to {account}",
        f'token = "{secret}"',
        "+1 (826) 555-4081 190.137.10.20",
        "030 1234 5678",
    ]
    out = pseudonyms.pseudonymise(documents(spark, texts).withColumn("values", F.lit(1)), "key")
    rows = {r["doc_id"]: r["text"] for r in out.collect()}
    assert rows[0] == texts[0]
    new = rows[1][3:].replace(" ", "")
    assert rows[1][:5] == "to DE" and new != account.replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1
    assert rows[2].startswith('token = "') and rows[2].endswith('"') and len(rows[2]) == len(texts[2]) and secret not in rows[2]
    assert "555-4081" not in rows[3] and "190.137.10.20" not in rows[3] and rows[4] != texts[4]
    assert pseudonyms.pseudonymise(out, "key").columns == out.columns
    with pytest.raises(ValueError, match="empty"):
        pseudonyms.pseudonymise(out, "")


def test_permutations_are_one_to_one(spark):
    numbers = spark.range(35).select(pseudonyms.permuted_number(F.col("id"), 5, 7, "k"))
    assert {r[0] for r in numbers.collect()} == set(range(35))
    texts = spark.range(1000).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "k"))
    assert {r[0] for r in texts.collect()} == {f"{i:03}" for i in range(1000)}


def test_boilerplate_goes_and_copies_stay(spark, scratch):
    own = prose(9, 60)
    texts = [f"{a}\nPage {i} of 99 all rights here\n{b}" for i, (a, b) in enumerate(zip(own[:30], own[30:]))]
    copies = ["one line of a text\nthat was copied many times\nword for word"] * 30
    rest = [None, "", "\n", "Page 7 of 99 all rights here"]
    rows = {r["doc_id"]: r for r in line_templates.drop_boilerplate(documents(spark, texts + copies + rest), f"{scratch}/lines").collect()}
    assert all(rows[i]["text"] == f"{own[i]}\n{own[30 + i]}" and rows[i]["dropped_lines"] == 1 for i in range(30))
    assert [rows[i]["text"] for i in range(30, 64)] == copies + rest


def test_inner_lines_of_a_recurring_block_go(spark, scratch):
    own = prose(11, 30)
    block = "first line of the notice\nsecond line of the notice\nthird line of the notice"
    texts = [f"{a}\n{block}" for a in own[:15]] + [f"{block}\n{a}" for a in own[15:]]
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(spark, texts), f"{scratch}/lines").collect()}
    assert [rows[i] for i in range(30)] == own


def test_many_copies_do_not_keep_a_line_that_recurs_elsewhere(spark, scratch):
    own, line = prose(12, 12), "shared line of many texts"
    long = [f"{a}\n{b}" for a, b in zip(prose(13, 6), prose(14, 6))]
    copied = "\n".join(long)
    # Near copies: each has a last line of its own.
    texts = [f"{a}\n{line}" for a in own] + [f"{copied}\n{line}\nversion {a}" for a in "abcdefghijklmnopqrstuvwxyz" * 4]
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(spark, texts), f"{scratch}/lines").collect()}
    assert [rows[i] for i in range(len(texts))] == [t.replace(f"\n{line}", "") for t in texts]


def test_common_openings_are_no_templates(spark, scratch):
    # Words without digits, which would make a variable field of each.
    own = [p.translate(str.maketrans("0123456789", "abcdefghij")) for p in prose(15, 240)]
    word = random.Random(16)
    plain = [" ".join(["at the end of", *(f"v{chr(97 + i % 26)}{word.choice('abcdefgh')}x{chr(97 + word.randrange(26))}" for _ in range(4 + i % 20))]) for i in range(220)]
    names = [f"this story was written by {a} {a}son junior" for a in "abcdefghijklmnopqrst"]
    texts = [f"{a}\n{b}" for a, b in zip(own, plain + names)]
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(spark, texts), f"{scratch}/lines").collect()}
    assert [rows[i] for i in range(240)] == texts[:220] + own[220:]


def test_a_long_passage_goes_from_two_unrelated_documents(spark, scratch):
    own = ["\n".join(prose(seed, 8)) for seed in range(20, 24)]
    passage, kept = (" ".join(f"{kind}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(55)) for kind in ("passage", "kept"))
    # The last two are near copies of one text, so their long line is no repeated passage.
    texts = [f"{own[0]}\n{passage}", f"{passage}\n{own[1]}", f"{own[2]}\n{kept}\nfirst version", f"{own[2]}\n{kept}\nsecond version", own[3]]
    rows = {r["doc_id"]: r["text"] for r in line_templates.drop_boilerplate(documents(spark, texts), f"{scratch}/lines").collect()}
    assert [rows[i] for i in range(5)] == [own[0], own[1], *texts[2:]]


def test_time_grows_with_the_lines_of_a_document_and_not_with_their_square(spark, scratch):
    line = "all rights to this made up text are reserved"
    own = [f"v{i} w{i * 7} x" for i in range(80_000)]
    texts = [f"{t}\n{line}" for t in prose(11, 12)] + ["\n".join([*own, line])]
    start = time.time()
    rows = {r["doc_id"]: r for r in line_templates.drop_boilerplate(documents(spark, texts), f"{scratch}/lines").collect()}
    assert time.time() - start < 40
    assert rows[12]["text"] == "\n".join(own) and rows[12]["dropped_lines"] == 1


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "text"), ("a/b/own.txt", "text\nLicensed under the Apache License, Version 2.0."),
             ("a/b/c/COPYING", "All rights reserved."), ("a/b/c/y.txt", None), ("z/no.txt", "a driving licence is needed"), (None, "Released under the MIT License."), ("top.txt", "")]
    df = spark.createDataFrame([(*f, "old") for f in files], "path string, text string, license string")
    found = {r["path"]: (r["license"], r["found_in"]) for r in licenses.scan(df).collect()}
    assert found == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.txt": ("MIT", "a/LICENSE"), "a/b/own.txt": ("Apache-2.0", "a/b/own.txt"),
                     "a/b/c/COPYING": ("all-rights-reserved", "a/b/c/COPYING"), "a/b/c/y.txt": ("all-rights-reserved", "a/b/c/COPYING"),
                     "z/no.txt": (None, None), None: (None, None), "top.txt": (None, None)}


def test_whole_licence_texts_and_wrapped_notices_are_found(spark):
    full = {name: (licenses.TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-3.0")}
    owner = "Copyright (c) 2020, A Made-up Person\nAll rights reserved.\n\n"
    files = [(f"{name}/LICENSE", owner + " ".join(text.split())) for name, text in full.items()]
    files += [(f"{name}/src/code.py", "x = 1") for name in full]
    header = "".join(f"# {line}\n" for line in (owner + full["BSD-3-Clause"]).split("\n"))
    files += [("MIT/bsd.py", header + "x = 1"), ("MIT/wrapped.py", "# Copyright A. All rights reserved.\nx = 1\n# Licensed under the Apache\n# License, Version 2.0\ny = 2")]
    df = spark.createDataFrame([(*f, 1) for f in files], "path string, text string, _folder int")
    scanned = licenses.scan(df)
    found = {r["path"]: r["license"] for r in scanned.collect()}
    expected = {f"{name}/{file}": name for name in full for file in ("LICENSE", "src/code.py")}
    assert found == expected | {"MIT/bsd.py": "BSD-3-Clause", "MIT/wrapped.py": "Apache-2.0"}
    assert licenses.scan(scanned.withColumn("text", F.lit("x"))).columns == scanned.columns


def test_empty_tables_stay_empty(spark, scratch):
    none = documents(spark, ["x"]).limit(0)
    assert bpe.decode(bpe.encode(none, f"{scratch}/a")).count() == 0
    assert packing.pack(packing.pieces(none), work_folder=f"{scratch}/b").count() == 0
    assert near_duplicates.components(none, f"{scratch}/c").count() == 0
    assert language_model.score(none, F.lit(False), f"{scratch}/d").count() == 0
    assert line_templates.drop_boilerplate(none, f"{scratch}/e").count() == 0
    assert pseudonyms.pseudonymise(none, "k").count() == 0
    assert licenses.scan(spark.createDataFrame([], "path string, text string")).count() == 0
