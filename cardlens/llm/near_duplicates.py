"""Group near-duplicate documents by SuperMinHash signatures.

Every distinct word shingle of a document deals out the signature's places in an order of
its own (a permutation), so the ranks within one element are correlated and estimates vary
less than with independent hashes; the walk stops once no later rank can lower a place.
Bands of signature values bring candidates together, each link is confirmed on the full
shingle sets, and linked documents are merged by a union-find that runs as joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrow import ascii_words, mixed, slices_by_length

#: Signature values per band.
BAND_ROWS = 5

#: Chance that a pair just at the threshold shares no band.
MISS = 1e-6

SLICE_CHARS = 4_000_000

#: Documents compared at a time on either side, and shingles per matrix product.
TILE = 2_000
TILE_COLUMNS = 4_096

_STEP = 0x9E3779B97F4A7C15
_RANK_BITS = np.uint64(48)


def band_count(percent: int) -> int:
    """Bands needed so that a pair at the threshold is missed with chance ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def shingle_hashes(text: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit hashes, and where each text's end.

    Words are runs between ASCII white space, with A-Z lower-cased. A text of fewer than
    ``width`` words has its whole word sequence as one shingle, an empty one has none.
    """
    distinct, codes, ends = ascii_words(text)
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in distinct.to_pylist()], np.uint64)
    word = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
    rolled = mixed(word + np.uint64(width))
    for i in range(1, width):
        rolled[: len(word) - i] = mixed(rolled[: len(word) - i] * np.uint64(_STEP) + word[i:])
    sets, start = [], 0
    for end in ends.tolist():
        n = end - start
        if n >= width:
            sets.append(np.unique(rolled[start : end - width + 1]))
        elif n:
            sets.append(np.array([xxhash.xxh3_64_intdigest(word[start:end].tobytes())], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = end
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum([len(s) for s in sets], dtype=np.int64)


def super_minhash(shingles: np.ndarray, ends: np.ndarray, places: int) -> np.ndarray:
    """One signature row per set. A value holds the rank in its upper 16 bits and a random
    fraction below; sets agree at a place with a chance equal to their Jaccard similarity."""
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    signature = np.full((len(ends), places), np.iinfo(np.uint64).max)
    order = None
    for rank in range(places):
        random = mixed(shingles + np.uint64((rank + 1) * _STEP % 2**64))
        swap = rank + ((random >> _RANK_BITS) * np.uint64(places - rank) >> np.uint64(16)).astype(np.int64)
        at = np.arange(len(shingles))
        place = swap if order is None else order[at, swap]
        value = (np.uint64(rank) << _RANK_BITS) | (random & np.uint64(2**48 - 1))
        np.minimum.at(signature.reshape(-1), owner * places + place, value)
        # A later rank can only lower a place that holds a higher one.
        open_sets = signature.max(axis=1) >= np.uint64(rank + 1) << _RANK_BITS
        going = open_sets[owner]
        if not going.any():
            break
        if order is None:
            shingles, owner, swap = shingles[going], owner[going], swap[going]
            order = np.tile(np.arange(places, dtype=np.uint16), (len(shingles), 1))
            order[np.arange(len(shingles)), swap] = 0
        else:
            order[at, swap] = order[:, rank]
            if going.mean() < 0.7:
                shingles, owner, order = shingles[going], owner[going], order[going]
    return signature


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a 128-bit hash of the whole set and the band hashes."""
    bands = band_count(percent)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "text", SLICE_CHARS):
                shingles, ends = shingle_hashes(part.column(1), width)
                totals = []
                for salt in (1, 2):  # sums do not depend on the order of the shingles
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(salt * _STEP % 2**64)), dtype=np.uint64)))
                    totals.append(np.diff(sums[np.concatenate(([0], ends))]).view(np.int64))
                values = super_minhash(shingles, ends, bands * BAND_ROWS).reshape(part.num_rows, bands, BAND_ROWS)
                band = mixed(np.arange(bands, dtype=np.uint64) + np.uint64(1)) + np.zeros((part.num_rows, 1), np.uint64)
                for i in range(BAND_ROWS):
                    band = mixed(band * np.uint64(_STEP) + values[:, :, i])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(part.num_rows + 1) * bands, pa.int32()), pa.array(band.reshape(-1).view(np.int64)))
                counts = pa.array(np.diff(ends, prepend=0), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), counts, *map(pa.array, totals), lists], ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return _texts(docs).mapInArrow(signed, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def _shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "text", SLICE_CHARS):
                shingles, ends = shingle_hashes(part.column(1), width)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "shingles"])

    return _texts(docs).mapInArrow(sets, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets reach the threshold."""
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = _shingle_sets(docs.join(members, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"])
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return both.filter(100 * common >= percent * union).select("a", "b")


def merged(links: DataFrame) -> DataFrame:
    """``doc_id`` and ``root`` of every linked document: the smallest id it can reach.

    ``links`` has pairs ``a`` < ``b``. Each turn hooks a document under its smallest parent,
    links its other parents to that one, and follows parents one step up, which halves the
    paths; all of it are joins and aggregates, so no component meets in one task.
    """
    edges = links.select(F.col("b").alias("node"), F.col("a").alias("parent")).distinct().checkpoint()
    while True:
        hooks = edges.groupBy("node").agg(F.min("parent").alias("root"))
        unions = edges.join(hooks, "node").filter(F.col("parent") != F.col("root")).select(F.col("parent").alias("node"), F.col("root").alias("parent"), F.lit(True).alias("open"))
        up = hooks.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        found = hooks.join(up, "root", "left").select("node", F.coalesce("higher", "root").alias("parent"), F.col("higher").isNotNull().alias("open"))
        turn = unions.unionByName(found).groupBy("node", "parent").agg(F.max("open").alias("open")).checkpoint()
        edges = turn.drop("open")
        if turn.filter("open").isEmpty():
            return edges.select(F.col("node").alias("doc_id"), F.col("parent").alias("root"))


def missing_links(clusters: DataFrame, roots: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between different components of one cluster: the exact rest.

    ``clusters`` has the documents that buckets connect, ``roots`` those that links connect
    so far. Documents outside a cluster's largest component are compared with all others of
    the cluster, tile by tile as a matrix product. Only links leave a tile, one for each
    document and component, never all pairs.
    """
    whole = clusters.unionByName(clusters.select(F.col("root").alias("doc_id"), "root").distinct()).withColumnRenamed("root", "cluster")
    own = roots.withColumnRenamed("root", "component")
    placed = whole.join(own, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).checkpoint()
    sizes = placed.groupBy("cluster", "component").count().groupBy("cluster")
    sizes = sizes.agg(F.sum("count").alias("n"), F.max(F.struct("count", "component")).alias("main")).filter(F.col("n") > F.col("main.count"))
    tiles = lambda n: F.ceil(n / TILE).cast("int")
    placed = placed.join(
        sizes.select("cluster", F.col("main.component").alias("main"), tiles(F.col("n") - F.col("main.count")).alias("rows"), tiles(F.col("n")).alias("columns")),
        "cluster",
    ).checkpoint()
    sets = _shingle_sets(docs.join(placed.select("doc_id"), "doc_id", "left_semi"), width).dropDuplicates(["doc_id"])
    placed = placed.join(sets, "doc_id")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        mine = F.pmod(F.xxhash64("doc_id"), F.col(f"{own}s")).cast("int")
        return side.select("cluster", "doc_id", "component", "shingles", mine.alias(own), spread.alias(other))

    rest = dealt(placed.filter(F.col("component") != F.col("main")), "row", "column")
    everyone = dealt(placed, "column", "row")
    rest = rest.toDF(*rest.columns)  # new column identities: both sides stem from one table

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        flat = [t["shingles"].combine_chunks() for t in (left, right)]
        sizes = [np.diff(f.offsets.to_numpy()) for f in flat]
        values = [f.flatten().to_numpy() for f in flat]
        shared = np.intersect1d(*values)
        entries = []
        for value, size in zip(values, sizes):
            at = np.searchsorted(shared, value)
            hit = np.append(shared, 0)[at] == value if len(shared) else np.zeros(len(value), bool)
            hit &= at < len(shared)
            entries.append((np.repeat(np.arange(len(size)), size)[hit], at[hit]))
        common = np.zeros((len(left), len(right)), np.float32)
        for start in range(0, len(shared), TILE_COLUMNS):
            dense = []
            for (row, column), size in zip(entries, sizes):
                now = (column >= start) & (column < start + TILE_COLUMNS)
                has = np.zeros((len(size), min(TILE_COLUMNS, len(shared) - start)), np.float32)
                has[row[now], column[now] - start] = 1
                dense.append(has)
            common += dense[0] @ dense[1].T
        components = [t["component"].to_numpy() for t in (left, right)]
        linked = 100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)
        i, j = np.nonzero(linked & (components[0][:, None] != components[1]))
        _, once = np.unique(np.column_stack([i, components[1][j]]), axis=0, return_index=True)
        a, b = left["doc_id"].to_numpy()[i[once]], right["doc_id"].to_numpy()[j[once]]
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    keys = ["cluster", "row", "column"]
    return rest.groupBy(*keys).cogroup(everyone.groupBy(*keys)).applyInArrow(compared, "a long, b long")


def components(docs: DataFrame, work_folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Documents are linked when 100 * common shingles >= ``percent`` * all shingles of both;
    a component is what links connect, and its smallest id is the one kept. Documents
    without words are linked with nothing. Rows with a null id have a null component and
    are kept; repeated rows of one id share its component. Other columns are not read.
    ``work_folder`` must be new and shared by the cluster.
    """
    spark = docs.sparkSession
    signatures(docs, width, percent).write.parquet(f"{work_folder}/signatures")
    signed = spark.read.parquet(f"{work_folder}/signatures")
    # Equal sets are one class; only its smallest id goes on, however many copies there are.
    whole = ["n_shingles", "set_a", "set_b"]
    classes = (
        signed.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*whole)
        .agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands"))
    )
    classes.write.parquet(f"{work_folder}/classes")
    classes = spark.read.parquet(f"{work_folder}/classes")
    members = classes.select("class_id", F.explode("bands").alias("band"))
    by_chance = F.struct(F.xxhash64("band", "class_id"), "class_id")
    shared = members.groupBy("band").agg(F.min(by_chance)["class_id"].alias("leader"), F.count("*").alias("n")).filter("n > 1")
    members.join(shared.select("band", "leader"), "band").write.parquet(f"{work_folder}/buckets")
    buckets = spark.read.parquet(f"{work_folder}/buckets")

    # First every document against one member of each of its buckets, another one for each
    # band. That joins nearly all of a group without comparing its members with each other.
    stars = (
        buckets.filter(F.col("leader") != F.col("class_id"))
        .select(F.least("leader", "class_id").alias("a"), F.greatest("leader", "class_id").alias("b"))
        .distinct()
        .checkpoint()
    )
    links = confirmed(stars, docs, width, percent).checkpoint()
    more = missing_links(merged(stars), merged(links), docs, width, percent).checkpoint()
    roots = merged(links.unionByName(more))

    class_of = classes.join(roots, classes["class_id"] == roots["doc_id"], "left").select(*whole, F.coalesce("root", "class_id").alias("component"))
    out = signed.drop("bands").join(class_of, whole, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )
