"""A dataset manifest as a tree of hashes, with a proof for every row.

Rows hash to leaves. The leaves of a group, in order, are hashed in runs of 16, the hashes of
the runs likewise, until one is left: the group's root. The group roots give the dataset's
root in the same way. A row's proof holds the hashes beside its path, level by level, so
anyone who knows the root can check a single row without the rest of the dataset.

The position of a node, written in base 16, is its path. Blocks of up to 256 nodes are rolled up
by grouping the digits away one after the other, so that each node holds its children as
nested structs; proofs are read off the finished block. The blocks' hashes are the nodes of the
next, far smaller table, whose proofs are joined to the blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.ranks import with_ranks

#: Nodes that are hashed together, as a number of bits, and levels of a block.
RUN_BITS = 4
BLOCK_LEVELS = 2
BLOCK_BITS = RUN_BITS * BLOCK_LEVELS

#: Hexadecimal digits of a hash.
HASH = 64

PROOF = "array<struct<before: string, behind: string>>"

#: Columns of a document that its leaf covers.
DOCUMENT = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*values: Column) -> Column:
    """Hash of a row's values: each as its length in bytes, a colon and its text; null as '-'."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(start: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, start, lambda node, level: F.sha2(F.concat(level["before"], node, level["behind"]), 256))


def proof_hash(proof: Column) -> Column:
    """Digest of all hashes of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["behind"])), ""), 256)


def with_proofs(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with the columns ``subroot``, ``root`` and ``proof``; columns that had these
    names are replaced.

    ``leaves`` has a column ``leaf`` (see the function) and should hold keys and hashes rather
    than texts, in types that can be sorted. Groups are ordered by the UTF-8 bytes of ``group``;
    rows without a group form the first one. The leaves of a group ascend by ``order``, nulls
    first, then by ``leaf``; equal rows may take each other's place. An empty table gives an
    empty one.
    """
    # Rows without a group sort before all others, those of an empty name included.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    item = F.struct(*(F.col(f"`{c}`") for c in leaves.columns if c not in ("subroot", "root", "proof")))
    rows = leaves.select(tree.alias("tree"), *keys, F.col("leaf").alias("hash"), F.monotonically_increasing_id().alias("row"), item.alias("item"))
    nodes = with_ranks(rows, [*(f"key{i}" for i in range(len(order))), "hash", "row"], ["tree"])

    above = _above(nodes).checkpoint()
    subroots = above.filter("rank = 0").select("tree", "subroot")
    tops = with_ranks(subroots, ["tree"]).select(F.lit("").alias("tree"), "rank", "group_rows", F.col("subroot").alias("hash"), F.col("tree").alias("item"))
    tops = _opened(tops, _above(tops)).select(F.col("item").alias("tree"), F.col("subroot").alias("root"), F.col("proof").alias("further"))
    above = above.join(tops, "tree").select("tree", "rank", "subroot", "root", F.concat("proof", "further").alias("proof"))
    return _opened(nodes, above).select("item.*", "subroot", "root", "proof")


def verify_copy(docs: DataFrame, received: str, work_folder: str) -> DataFrame:
    """Check received texts against the manifest of the documents as they were published.

    ``docs`` has the columns of ``DOCUMENT`` and the received text in column ``received``. Per
    row: ``doc_id``, its ``leaf``, the ``subroot`` of its source, the ``root``, the digest of its
    proof, the root that follows from the received text and that proof, and whether the two
    roots are equal. Nulls are values of their own, repeated rows keep a leaf each, and other
    columns are not read. The hashes are kept in ``work_folder``, which must be new and shared by
    the cluster, so that the texts are read once.
    """
    arrived = leaf(*(F.col(received if c == "text" else c) for c in DOCUMENT))
    docs.select("doc_id", "source", leaf(*map(F.col, DOCUMENT)).alias("leaf"), arrived.alias("arrived")).write.parquet(work_folder)
    proofs = with_proofs(docs.sparkSession.read.parquet(work_folder), "source", ["doc_id"])
    out = proofs.select(
        *("doc_id", "leaf", "subroot", "root"),
        proof_hash(F.col("proof")).alias("proof_sha256"),
        folded(F.col("arrived"), F.col("proof")).alias("folded_root"),
    )
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))


def _hashed(level: int) -> Column:
    """Whether a tree of ``group_rows`` nodes still has several of them at this level."""
    return F.col("group_rows") > 1 << RUN_BITS * level


def _blocks(nodes: DataFrame) -> DataFrame:
    """One row for each block of nodes: its hash, and its nodes nested by the digits of their rank."""
    digits = [F.shiftright("rank", RUN_BITS * i).bitwiseAND((1 << RUN_BITS) - 1).alias(f"digit{i}") for i in range(BLOCK_LEVELS)]
    block = F.shiftright("rank", BLOCK_BITS).alias("block")
    # Dealt out by block once; the groupings below need no further shuffle.
    out = nodes.select("tree", "group_rows", block, *digits, "hash", F.col("item").alias("inner")).repartition("tree", "block")
    for level in range(BLOCK_LEVELS):
        left = [f"digit{i}" for i in range(level + 1, BLOCK_LEVELS)]
        children = F.sort_array(F.collect_list(F.struct(f"digit{level}", "hash", "inner")))
        out = out.groupBy("tree", "group_rows", "block", *left).agg(children.alias("inner"))
        run = F.sha2(F.array_join("inner.hash", ""), 256)
        out = out.withColumn("hash", F.when(_hashed(level), run).otherwise(F.col("inner")[0]["hash"]))
    return out


def _above(nodes: DataFrame) -> DataFrame:
    """For every block (``tree``, ``rank``): the root of its tree and the proof from the block up."""
    most = nodes.agg(F.max("group_rows")).first()[0] or 0
    size = F.ceil(F.col("group_rows") / (1 << BLOCK_BITS)).alias("group_rows")
    blocks = _blocks(nodes.withColumn("item", F.lit(0))).select("tree", F.col("block").alias("rank"), size, "hash")
    if most <= 1 << BLOCK_BITS:
        return blocks.select("tree", "rank", F.col("hash").alias("subroot"), F.array().cast(PROOF).alias("proof"))
    blocks = blocks.checkpoint()
    found = _opened(blocks.withColumn("item", F.col("rank")), _above(blocks))
    return found.select("tree", F.col("item").alias("rank"), "subroot", "proof")


def _opened(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Every node's ``item`` with its proof: the hashes beside its path within its block, then
    those of ``above``, whose other columns stay too."""
    roots = [c for c in above.columns if c not in ("tree", "rank", "proof")]
    out = _blocks(nodes).join(above.withColumnRenamed("rank", "block"), ["tree", "block"])
    for level in reversed(range(BLOCK_LEVELS)):
        run = F.array_join("inner.hash", "").alias("run")
        out = out.select("tree", "group_rows", *roots, "proof", run, F.posexplode("inner").alias("at", "node"))
        beside = F.struct(
            F.left("run", F.col("at") * HASH).alias("before"),
            F.substr("run", (F.col("at") + 1) * HASH + 1).alias("behind"),
        )
        proof = F.concat(F.array_compact(F.array(F.when(_hashed(level), beside))), F.col("proof"))
        out = out.select("tree", "group_rows", *roots, proof.alias("proof"), F.col("node.inner").alias("inner"))
    return out.withColumnRenamed("inner", "item")
