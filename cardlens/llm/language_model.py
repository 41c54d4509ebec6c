"""Score texts with a hierarchical Pitman-Yor language model.

Every token is a customer in the restaurant of its context, the word before it; each table
there sends one customer to the root restaurant, the parent that all contexts share. Tables
are resampled by Gibbs sweeps, and the predictive probabilities of several sweeps are
averaged; each uses the totals of that very sweep, so the probabilities of all words add up to 1. The previous word is hashed into ``CONTEXTS`` restaurants: a frequent word has
one practically to itself, rare ones share.

The counts of a word lie in one shard, whichever context it follows. Shards are resampled
in parallel, steered by the restaurants' totals before the first sweep (approximate
distributed Gibbs).
A shard with very frequent words is scored in several parts, each with the shard's counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrow import ascii_words, mixed, slices_by_length

CONTEXTS = 65_536
BURN_IN = 3
SAMPLES = 4

#: Characters of text per shard of words; bounds a task's memory.
SHARD_CHARS = 12_000_000
SLICE_CHARS = 6_000_000

#: The token that ends each text; no word has this hash but by chance.
END = np.uint64(0x0E0D)

COUNTED = "shard int, words binary, sizes binary, contexts binary, counts binary"
TOKENS = "shard int, part int, slice long, rows binary, sizes binary, words binary, word_no binary, contexts binary"

SUMS = "slice long, rows binary, sums binary"


def _tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes with the end token last; word number, context and text number of
    every token."""
    distinct, codes, ends = ascii_words(text)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()] + [END], np.uint64)
    tokens = np.insert(codes.astype(np.int64), ends, len(hashes) - 1)
    context = (mixed(hashes) % np.uint64(CONTEXTS)).astype(np.uint16)
    before = np.concatenate(([len(hashes) - 1], tokens[:-1])) if len(tokens) else tokens
    owner = np.repeat(np.arange(len(text)), np.diff(ends, prepend=0) + 1)
    return hashes, tokens, context[before], owner


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and stops of the runs of equal values."""
    cuts = np.flatnonzero(np.diff(keys)) + 1
    return (np.concatenate(([0], cuts)), np.concatenate((cuts, [len(keys)]))) if len(keys) else (cuts, cuts)


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(1)) % np.uint64(shards)).astype(np.int64)


def _rows(columns: list[list], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = {"int": pa.int32(), "binary": pa.binary(), "long": pa.int64(), "double": pa.float64()}
    columns = list(zip(*columns)) if columns else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], list(names))


def _joined(values: pa.ChunkedArray, kind) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind)


def counts(docs: DataFrame, shards: int) -> DataFrame:
    """How often each word follows each context, by shard; a row for each shard and slice of
    documents, so that frequent words are summed up before they are shuffled."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "text", SLICE_CHARS):
                hashes, tokens, contexts, _ = _tokens(part.column(0))
                order = np.lexsort((hashes, _shard(hashes, shards)))
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                pairs, n = np.unique(place[tokens] * CONTEXTS + contexts, return_counts=True)
                words = pairs // CONTEXTS
                shard = _shard(hashes, shards)[order]
                rows = []
                for a, b in zip(*_groups(shard[words])):
                    first, last = words[a], words[b - 1] + 1
                    sizes = np.bincount(words[a:b] - first, minlength=last - first)
                    data = (hashes[order][first:last], sizes.astype("<u4"), (pairs[a:b] % CONTEXTS).astype("<u2"), n[a:b].astype("<u4"))
                    rows.append((shard[first], *(x.tobytes() for x in data)))
                yield _rows(rows, COUNTED)

    def merged(table: pa.Table) -> pa.Table:
        words = np.repeat(_joined(table["words"], np.uint64), _joined(table["sizes"], "<u4"))
        contexts, n = _joined(table["contexts"], "<u2"), _joined(table["counts"], "<u4")
        order = np.lexsort((contexts, words))
        words, contexts = words[order], contexts[order]
        starts = np.flatnonzero(np.concatenate(([True], (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1]))))
        total = np.add.reduceat(n[order].astype(np.uint64), starts)
        distinct, sizes = np.unique(words[starts], return_counts=True)
        data = (distinct, sizes.astype("<u4"), contexts[starts], total.astype("<u8"))
        return pa.Table.from_batches([_rows([(table["shard"][0].as_py(), *(x.tobytes() for x in data))], COUNTED)])

    return docs.select("text").mapInArrow(counted, COUNTED).groupBy("shard").applyInArrow(merged, COUNTED)


def seated(customers: np.ndarray, new: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers have sat down one by one. ``new`` is the
    weight of a new table. From 32 customers on they come in parties of a thirty-second of
    those seated, with binomial draws, so a dish takes time by the logarithm of its count."""
    tables = np.minimum(customers, 1).astype(float)
    going = np.flatnonzero(customers > 1)
    seats = 1
    while len(going):
        party = np.minimum(max(1, seats // 32), customers[going] - seats)
        chance = new[going] / (seats - discount * tables[going] + new[going])
        tables[going] += random.binomial(party.astype(np.int64), np.clip(chance, 0, 1))
        seats += max(1, seats // 32)
        going = going[customers[going] > seats]
    return tables


class Shard:
    """The counts of one shard's words, and the tables at which they sit.

    ``totals`` steer the sweeps: customers and tables by context, and for the root customers,
    tables, words and the two discounts. The same seed gives the same tables again."""

    def __init__(self, row: dict, totals: dict, seed: int):
        self.words = np.frombuffer(row["words"], np.uint64)
        sizes = np.frombuffer(row["sizes"], "<u4")
        self.word = np.repeat(np.arange(len(sizes)), sizes)
        self.context = np.frombuffer(row["contexts"], "<u2").astype(np.int64)
        self.count = np.frombuffer(row["counts"], "<u8").astype(np.int64)
        self.totals, self.random = totals, np.random.default_rng(seed)
        self.tables = np.ones(len(self.count))
        self._seat_root()

    def _seat_root(self) -> None:
        """Each table of a context sends a customer to the root."""
        self.root = np.bincount(self.word, self.tables, minlength=len(self.words))
        new = np.full(len(self.root), _unseen(self.totals))
        self.root_tables = seated(self.root.astype(np.int64), new, self.totals["root_discount"], self.random)

    def samples(self) -> Iterator[int]:
        """Gibbs sweeps; stops at each sample after the burn-in."""
        t = self.totals
        for i in range(-BURN_IN, SAMPLES):
            new = (1 + t["discount"] * t["tables"][self.context]) * self._parent(t)[self.word]
            self.tables = seated(self.count, new, t["discount"], self.random)
            self._seat_root()
            if i >= 0:
                yield i

    def _parent(self, t: dict) -> np.ndarray:
        """The root's probability of each word, and last that of any unknown word."""
        seen = np.append(self.root - t["root_discount"] * self.root_tables, 0)
        return (seen + _unseen(t)) / (1 + t["root_customers"])

    def probability(self, t: dict, word: np.ndarray, pair: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Predictive probabilities; -1 stands for a word or a pair without counts. If ``t`` are
        the totals of all shards' present tables, those of all words add up to 1."""
        own = np.append(self.count - t["discount"] * self.tables, 0)[pair]
        return (own + (1 + t["discount"] * t["tables"][context]) * self._parent(t)[word]) / (1 + t["customers"][context])


def _unseen(t: dict) -> float:
    """What the root gives to a word for a new table: all words and the unknown one are alike."""
    return (1 + t["root_discount"] * t["root_tables"]) / (t["vocabulary"] + 1)


def restaurant_totals(model: DataFrame, steering: dict | None) -> list[dict]:
    """The totals of all restaurants at each sample of the sweeps that ``steering`` steers; without
    it, those of one table for each pair. At most ``CONTEXTS`` + 1 rows come to the driver."""
    tables = [f"tables{i}" for i in range(SAMPLES if steering else 1)]
    names = ["context", "customers", *tables, "ones", "twos", "root_ones", "root_twos"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n = np.frombuffer(row["counts"], "<u8").astype(np.int64)
                context = np.frombuffer(row["contexts"], "<u2").astype(np.int64)
                sizes = np.frombuffer(row["sizes"], "<u4")
                customers = np.bincount(context, n, minlength=CONTEXTS)
                some = np.flatnonzero(customers)
                columns = [np.append(some, -1), np.append(customers[some], len(sizes))]
                if steering:
                    shard = Shard(row, steering, row["shard"])
                    for _ in shard.samples():
                        columns.append(np.append(np.bincount(context, shard.tables, minlength=CONTEXTS)[some], shard.root_tables.sum()))
                else:
                    columns.append(np.append(np.bincount(context, minlength=CONTEXTS)[some], len(sizes)))
                for value in ((n == 1).sum(), (n == 2).sum(), (sizes == 1).sum(), (sizes == 2).sum()):
                    columns.append(np.append(np.zeros(len(some)), value))
                yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.float64()) for c in columns[1:])], names)

    schema = "context int, " + ", ".join(f"{n} double" for n in names[1:])
    total = model.mapInArrow(summed, schema).groupBy("context").agg(*(F.sum(n).alias(n) for n in names[1:])).toArrow().to_pydict()
    context = np.array(total["context"], np.int64)
    root = {n: float(np.array(total[n])[context < 0].sum()) for n in names[1:]}

    def by_context(name: str) -> np.ndarray:
        out = np.zeros(CONTEXTS)
        out[context[context >= 0]] = np.array(total[name])[context >= 0]
        return out

    # The usual estimate from how many counts are one and two.
    share = lambda one, two: min(0.95, max(0.05, one / max(1.0, one + 2 * two)))
    same = {
        "customers": by_context("customers"),
        "vocabulary": root["customers"],
        "discount": share(root["ones"], root["twos"]),
        "root_discount": share(root["root_ones"], root["root_twos"]),
    }
    return [same | {"tables": (t := by_context(name)), "root_customers": t.sum(), "root_tables": root[name]} for name in tables]


def score(docs: DataFrame, held_out: Column, work_folder: str) -> DataFrame:
    """Scores of all documents by a model of those for which ``held_out`` is not true.

    Returns ``doc_id``, ``n_tokens`` and ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word frequencies) and ``score`` (log10
    probability by the model). A null or empty text is its end token alone. Repeated rows
    stay repeated; other columns are not read. ``work_folder`` must be new and shared by the
    cluster; the counts lie there.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.coalesce(held_out, F.lit(False)).alias("_held_out"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = math.ceil(chars / SHARD_CHARS) or 1
    counts(rows.filter(~F.col("_held_out")), shards).write.option("compression", "zstd").parquet(work_folder)
    model = spark.read.parquet(work_folder)
    totals = restaurant_totals(model, None)[0]
    samples = restaurant_totals(model, totals)
    trained = totals["customers"].sum()
    # Very frequent words make a shard long; it is scored in as many parts as it needs.
    sizes = {r["shard"]: r["n"] for r in model.select("shard", F.octet_length("contexts").alias("n")).collect()}
    usual = sorted(sizes.values())[len(sizes) // 2] if sizes else 0
    parts = np.array([max(1, round(sizes.get(s, 0) / max(usual, 1))) for s in range(shards)])

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices_by_length(batch, "text", SLICE_CHARS):
                ids = piece.column(0).to_numpy()
                hashes, tokens, contexts, owner = _tokens(piece.column(1))
                shard = _shard(hashes, shards)[tokens]
                name = xxhash.xxh3_64_intdigest(ids.tobytes()) >> 1
                part = owner % parts[shard]
                group = shard * (parts.max() + 1) + part
                order = np.argsort(group, kind="stable")
                rows = []
                for a, b in zip(*_groups(group[order])):
                    at = order[a:b]
                    own, sizes = np.unique(owner[at], return_counts=True)
                    words, word_no = np.unique(tokens[at], return_inverse=True)
                    data = (ids[own], sizes.astype("<u4"), hashes[words], word_no.astype("<u4"), contexts[at])
                    rows.append((shard[at[0]], part[at[0]], name, *(x.tobytes() for x in data)))
                yield _rows(rows, TOKENS)

    def scored(model_rows: pa.Table, table: pa.Table) -> pa.Table:
        empty = {"words": b"", "sizes": b"", "contexts": b"", "counts": b"", "shard": 0}
        row = model_rows.to_pylist()[0] if len(model_rows) else empty
        shard = Shard(row, totals, row["shard"])
        pair_key = shard.word * CONTEXTS + shard.context
        asked_rows = table.to_pylist()
        word, context, ids, size = [], [], [], []
        for r in asked_rows:
            hashes = np.frombuffer(r["words"], np.uint64)
            found = np.searchsorted(shard.words, hashes)
            known = np.append(shard.words, 0)[found] == hashes if len(shard.words) else np.zeros(len(hashes), bool)
            known &= found < len(shard.words)
            word.append(np.where(known, found, -1)[np.frombuffer(r["word_no"], "<u4")])
            context.append(np.frombuffer(r["contexts"], "<u2").astype(np.int64))
            ids.append(np.frombuffer(r["rows"], np.int64))
            size.append(np.frombuffer(r["sizes"], "<u4"))
        word, context, ids, size = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (word, context, ids, size))
        # One look-up and one average for each different pair, however often it occurs.
        key, back = np.unique((word + 1) * CONTEXTS + context, return_inverse=True)
        word, context = key // CONTEXTS - 1, key % CONTEXTS
        pair = np.searchsorted(pair_key, word * CONTEXTS + context)
        hit = (word >= 0) & (np.append(pair_key, -1)[pair] == word * CONTEXTS + context)
        pair = np.where(hit, pair, -1)
        count = np.append(np.bincount(shard.word, shard.count, minlength=len(shard.words)), 0)[word]
        # The same sweeps as for the totals, so both belong to the same tables.
        mean = sum(shard.probability(samples[i], word, pair, context) for i in shard.samples()) / SAMPLES
        base = np.log10((count + 1) / (trained + totals["vocabulary"] + 1))
        ends = np.cumsum(size.astype(np.int64)) - size
        sums = [np.add.reduceat(x[back], ends) if len(ends) else x[:0] for x in ((count > 0).astype(np.int64), base, np.log10(mean))]
        # One row for each slice of documents; a row for each document would be far more.
        values = np.column_stack([size, *sums]).astype(float)
        cuts = np.cumsum([len(r["rows"]) // 8 for r in asked_rows])[:-1]
        packed = [(r["slice"], r["rows"], v.tobytes()) for r, v in zip(asked_rows, np.split(values, cuts))]
        return pa.Table.from_batches([_rows(packed, SUMS)])

    def summed(table: pa.Table) -> pa.Table:
        rows, back = np.unique(_joined(table["rows"], np.int64), return_inverse=True)
        values = _joined(table["sums"], float).reshape(-1, 4)
        totals = [np.bincount(back, v, minlength=len(rows)) for v in values.T]
        counts = [np.rint(t).astype(np.int64) for t in totals[:2]]
        return pa.table({"row": rows, "n_tokens": counts[0], "n_known": counts[1], "base_score": totals[2], "score": totals[3]})

    # Rows are matched by content, so null and repeated ids need no special case.
    row_key = F.xxhash64("doc_id", "text")
    keyed = rows.select(row_key.alias("row"), "text")
    part_counts = F.create_map(*(F.lit(int(x)) for s in range(shards) for x in (s, parts[s])))
    copies = model.withColumn("part", F.explode(F.sequence(F.lit(0), part_counts[F.col("shard")] - 1)))
    keys = ["shard", "part"]
    sums = (
        copies.groupBy(*keys)
        .cogroup(keyed.mapInArrow(asked, TOKENS).groupBy(*keys))
        .applyInArrow(scored, SUMS)
        .groupBy("slice")
        .applyInArrow(summed, "row long, n_tokens long, n_known long, base_score double, score double")
        .groupBy("row")
        .agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    )
    ids = rows.groupBy(row_key.alias("row"), "doc_id").agg(F.count("*").alias("copies"))
    each = lambda c: (F.col(c) / F.col("copies")).cast("long" if c.startswith("n_") else "double").alias(c)
    return (
        sums.join(ids, "row")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
        .select("doc_id", each("n_tokens"), each("n_known"), F.lit(int(trained)).cast("long").alias("train_tokens"), each("base_score"), each("score"))
    )
