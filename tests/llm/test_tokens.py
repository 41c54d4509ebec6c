"""Token alignment, token counts and the manifest against brute-force versions.

All texts are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm import manifest, token_counts

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, words string, hash string, tree int, root int"
ODD = [None, "", " ", "\n\n", "a", "a", "  two  spaces\t\ttabs \n x", "<|endoftext|> mid<|startoftext|> <s> </s> <0x41>", "naïve café  x　y 日本語 😀 é é ́x",
       "don't I'LL it's 12,345.67", "x" * 30_000, "\x1c!\x1c a\u0085 b", "end with blank \n ", "a space sign ▁ in a text", "nul \0 byte", " leading"]


def documents(spark, texts, ids=None, sources=("a",)):
    """Documents with extra columns whose names the operators use themselves."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, sources[k % len(sources)], "en", len(t or ""), "x", "y", 7, 8) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    words = ["the", "training", "Wörter", "of", "naming", "tokens,", "(again)", "3.14", "re-aligned", "überall.", "\nnext"]
    return [" ".join(r.choice(words) + r.choice(["", "", "s", "ed"]) for _ in range(r.randrange(1, 60))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    texts = ODD + prose(1, 40)
    ids = [None, 5, 5, *range(100, 97 + len(texts))]
    exact = Tokenizer.from_file(token_counts.default_vocabulary())
    expected = []
    for i, text in zip(ids, texts):
        n = len(exact.encode(text or "", add_special_tokens=False))
        expected.append((i, len((text or "").encode()), n, n > 20))
    out = token_counts.token_counts(documents(spark, texts, ids), 20)
    assert out.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert Counter(map(tuple, out.collect())) == Counter(expected)
    assert token_counts.token_counts(documents(spark, []), 20).count() == 0


def token_bytes(first, second):
    """Bytes of the ids of both vocabularies."""
    shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def of_second(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    return lambda i: bytes(byte_of[c] for c in first.id_to_token(i)), of_second


def hashed(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hashed_row(*values):
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(hashes):
    """The root over runs of 16, and per hash the hashes before and behind it on each level."""
    proofs, at = [[] for _ in hashes], list(range(len(hashes)))
    while len(hashes) > 1:
        for proof, i in zip(proofs, at):
            start = i - i % 16
            proof.append(("".join(hashes[start:i]), "".join(hashes[i + 1 : start + 16])))
        at = [i // 16 for i in at]
        hashes = [hashed(*hashes[i : i + 16]) for i in range(0, len(hashes), 16)]
    return hashes[0], proofs


def manifest_by_brute_force(rows):
    """``rows`` of doc_id, source, lang, n_chars, text and received text."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append((hashed_row(*row[:5]), row))
    ordered = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    for own in sources.values():
        own.sort(key=lambda x: (x[1][0] is not None, x[1][0] or 0, x[0]))
    trees = [tree([leaf for leaf, _ in sources[s]]) for s in ordered]
    root, tops = tree([subroot for subroot, _ in trees])
    for source, (subroot, proofs), top in zip(ordered, trees, tops):
        for (leaf, row), proof in zip(sources[source], proofs):
            folded = hashed_row(*row[:4], row[5])
            for before, behind in proof + top:
                folded = hashed(before, folded, behind)
            yield row[0], leaf, subroot, root, hashed(*(a + b for a, b in proof + top)), folded, folded == root


@pytest.mark.parametrize("n", [1, 2, 700])
def test_manifest_equals_brute_force(spark, scratch, n):
    r = random.Random(n)
    # One source has most rows, more than one block; others have one row or no name.
    sources = [*["big"] * 40, None, "", "ä", *(f"s{i}" for i in range(20))]
    texts = (ODD + prose(3, 40)) * (n // 50 + 1)
    ids = [r.choice([None, *range(n)]) for _ in range(n)]
    docs = documents(spark, texts[:n], ids, sources).repartition(5)
    docs = docs.withColumn("received", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    rows = [tuple(x) for x in docs.select("doc_id", "source", "lang", "n_chars", "text", "received").collect()]
    out = manifest.verify_copy(docs, "received", f"{scratch}/leaves").collect()
    assert Counter(map(tuple, out)) == Counter(manifest_by_brute_force(rows))


def test_manifest_of_no_rows(spark, scratch):
    assert manifest.verify_copy(documents(spark, []), "text", f"{scratch}/leaves").count() == 0


def test_proofs_keep_the_columns_of_the_leaves(spark):
    leaves = documents(spark, prose(4, 30)).withColumn("leaf", manifest.leaf(F.col("text")))
    out = manifest.with_proofs(leaves, "source", ["doc_id"])
    assert out.columns == [*(c for c in leaves.columns if c != "root"), "subroot", "root", "proof"]
    assert out.filter(manifest.folded(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 30
