"""Byte-level BPE encoding and decoding of whole texts through a distinct-word table.

Spark splits every text into words, each distinct word is encoded once for the whole table,
and the ids are joined back to the places of the word. Decoding joins ids to their pieces.
The ids equal those of the ``tokenizers`` library for the same vocabulary file.
"""

from __future__ import annotations

import json
import math
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm.arrow import joined_rows, slices_by_length

#: Splits before white space that follows a visible character. The vocabulary's own split
#: pattern always splits there too, so the words of a text can be encoded one by one.
WORD_START = r"(?<=[^\s\x1c-\x1f\x85\p{Z}])(?=[ \t\n\r])"

#: The published split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words that are encoded alone by the ``tokenizers`` library: characters whose class can
#: differ between Unicode versions, white space at the end, special tokens, and the empty word.
ODD_WORD = r"[^\t\n\r -~\x{A1}-\x{52F}]|[\t\n\r ]$|<\||^$"

#: Words per block of documents; bounds what a task holds.
BLOCK_WORDS = 3_000_000

#: Characters of text for each group of distinct words; a group is encoded in one task.
GROUP_CHARS = 16_000_000

#: Spark takes no table with more buckets than this, unless it is told to.
MOST_BUCKETS = 100_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(text: str = "text") -> Column:
    """The words of a text, white space included; a null text is empty."""
    return F.split(F.coalesce(F.col(text), F.lit("")), WORD_START)


class WordEncoder:
    """Encodes many distinct words at once. ``pieces`` holds the bytes of every id."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        self.exact.no_truncation()
        self.exact.no_padding()
        shown = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.fast = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        by_id = {i: p for p, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        self.pieces = pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())
        self.piece_length = pc.binary_length(self.pieces).to_numpy().astype(np.int64)

    def encode(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word, as little-endian 32-bit integers in one binary value."""
        odd = pc.match_substring_regex(distinct, ODD_WORD).to_numpy(zero_copy_only=False)
        plain = distinct.filter(pa.array(~odd)).to_pylist()
        # The words go through the encoder as one text. A line end before a word that starts
        # with a visible character keeps it apart from its predecessor; its own id is dropped.
        parts = [w if w[:1] in " \t\n\r" else "\n" + w for w in plain]
        ids = self.fast.encode_to_numpy("".join(parts), disallowed_special=()).astype("<u4")
        ends = np.cumsum([len(p.encode()) for p in parts], dtype=np.int64)
        stops = np.searchsorted(np.cumsum(self.piece_length[ids]), ends, side="left") + 1 if len(parts) else ends
        starts = np.concatenate(([0], stops[:-1])) + np.array([p != w for p, w in zip(parts, plain)], bool)
        raw = ids.tobytes()
        encoded = [raw[4 * a : 4 * b] for a, b in zip(starts.tolist(), stops.tolist())]
        slow = self.exact.encode_batch(distinct.filter(pa.array(odd)).to_pylist(), add_special_tokens=False)
        out = np.empty(len(distinct), object)
        out[~odd] = encoded
        out[odd] = [np.array(x.ids, "<u4").tobytes() for x in slow]
        return pa.array(out, pa.large_binary())


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker."""
    return WordEncoder(path)


def encode(docs: DataFrame, work_folder: str, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (binary, little-endian 32-bit) and ``n_tokens`` of every document.

    A null or empty text has no ids. Repeated rows stay repeated; a null ``doc_id`` stays
    null; other columns are not read. ``work_folder`` must be new and shared by the cluster:
    the documents lie there by block, as word numbers beside the block's distinct words.
    The session's catalog must allow new tables: one is created there for a moment.
    """
    path = vocabulary or default_vocabulary()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), words().alias("words"), F.length("text").alias("chars"))
    groups = math.ceil((rows.agg(F.sum("chars")).first()[0] or 0) / GROUP_CHARS) or 1

    def block(part: pa.RecordBatch) -> pa.RecordBatch:
        lists = part.column(1)
        coded = lists.flatten().dictionary_encode()
        ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), dtype=np.int64)
        # Frequent words get small numbers: their upper bytes are zero and compress away.
        codes = coded.indices.to_numpy(zero_copy_only=False)
        order = np.argsort(-np.bincount(codes, minlength=len(coded.dictionary)), kind="stable")
        rank = np.empty(len(order), np.uint32)
        rank[order] = np.arange(len(order))
        distinct = coded.dictionary.take(pa.array(order))
        group = np.array([xxhash.xxh3_64_intdigest(w) % groups for w in distinct.to_pylist()], np.uint32)
        by_group = np.argsort(group, kind="stable")
        starts = np.searchsorted(group[by_group], np.arange(groups + 1))
        grouped = distinct.take(pa.array(by_group))
        sizes = pc.binary_length(grouped).to_numpy(zero_copy_only=False)
        data = joined_rows(grouped.cast(pa.binary()), starts[1:]).to_pylist()
        packed = [{"sizes": _planes(n), "data": zstandard.compress(x)} if len(n) else None for n, x in zip(np.split(sizes, starts[1:-1]), data)]
        columns = [uuid.uuid4().int >> 65, part.column(0).to_pylist(), ends, _places(rank[codes], len(order)), _planes(group), packed]
        types = (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.list_(pa.struct({"sizes": pa.binary(), "data": pa.binary()})))
        return pa.RecordBatch.from_arrays(
            [pa.array([c], t) for c, t in zip(columns, types)], names=["block", "doc_ids", "ends", "codes", "groups", "words"]
        )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "words", BLOCK_WORDS):
                out = block(part)
                pa.default_memory_pool().release_unused()  # workers are reused and would keep it
                yield out

    def encode_once(table: pa.Table) -> pa.Table:
        lengths = [_unplaned(x.as_py()) for x in table["sizes"]]
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths), dtype=np.int64)))
        data = b"".join(zstandard.decompress(x.as_py()) for x in table["data"])
        words = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        ids = encoder(path).encode(coded.dictionary).take(coded.indices)
        ends = np.cumsum([len(x) for x in lengths], dtype=np.int64)
        sizes = (pc.binary_length(ids).to_numpy(zero_copy_only=False) // 4).astype("<u4")
        sizes = [_planes(x) for x in np.split(sizes, ends[:-1])]
        # Each block gets the ids of its words in one value, small planes of bytes again.
        joined_ids = [_planes(np.frombuffer(x.as_py(), "<u4")) for x in joined_rows(ids, ends)]
        return pa.table({"block": table["block"], "word_group": table["word_group"], "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(joined_ids, pa.binary())})

    def joined(coded: pa.Table, word_ids: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the block before took
        row = coded.to_pylist()[0]
        found = word_ids.sort_by("word_group").to_pylist()
        sizes = np.concatenate([_unplaned(x["sizes"]) for x in found] or [np.zeros(0, np.uint32)]).astype(np.int64)
        ids = np.concatenate([_unplaned(x["ids"]) for x in found] or [np.zeros(0, np.uint32)])
        offsets = 4 * np.concatenate(([0], np.cumsum(sizes)))
        by_group = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4").tobytes())])
        # Back from the order of the groups to the block's own numbers.
        place = np.empty(len(sizes), np.int64)
        place[np.argsort(_unplaned(row["groups"]), kind="stable")] = np.arange(len(sizes))
        texts = joined_rows(by_group.take(pa.array(place[_unplaced(row["codes"], len(sizes))])), np.array(row["ends"], np.int64))
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "ids": texts.cast(pa.binary())})

    # Kept in buckets by block, so that the long rows of places need no shuffle when the ids
    # come back. Only a table can have buckets; its name is needed no longer once it is read.
    name = f"encoding_{uuid.uuid4().hex}"
    (
        rows.drop("chars")
        .mapInArrow(blocks, "block long, doc_ids array<long>, ends array<long>, codes binary, groups binary, words array<struct<sizes: binary, data: binary>>")
        .write.bucketBy(min(groups, MOST_BUCKETS), "block")
        .option("compression", "zstd")
        .option("path", work_folder)
        .saveAsTable(name, format="parquet")
    )
    coded = docs.sparkSession.table(name)
    docs.sparkSession.sql(f"DROP TABLE {name}")
    # Equal words of all blocks meet in one group, so each is encoded once.
    word_ids = (
        coded.select("block", F.posexplode("words").alias("word_group", "words"))
        .filter(F.col("words").isNotNull())
        .select("block", "word_group", "words.*")
        .groupBy("word_group")
        .applyInArrow(encode_once, "block long, word_group int, sizes binary, ids binary")
    )
    out = (
        coded.drop("words")
        .groupBy("block")
        .cogroup(word_ids.groupBy("block"))
        .applyInArrow(joined, "doc_id long, ids binary")
    )
    return out.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with a column ``text``: each id joined to its piece. Bytes that are not
    valid UTF-8 (possible only for ids that no text gives) become replacement characters."""
    path = vocabulary or default_vocabulary()
    schema = encoded.select("*", F.lit("").alias("text")).schema

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "ids", 4 * BLOCK_WORDS):
                values = part.column(part.schema.get_field_index("ids"))
                ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
                ids = np.frombuffer(b"".join(v for v in values.to_pylist() if v), "<u4")
                data = joined_rows(encoder(path).pieces.take(pa.array(ids)), ends // 4)
                try:
                    text = data.cast(pa.large_string()).cast(pa.string())
                except pa.ArrowInvalid:
                    text = pa.array([x.decode("utf-8", "replace") for x in data.to_pylist()], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], names=[*part.schema.names, "text"])

    return encoded.mapInArrow(texts, schema)


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers as four runs of bytes, compressed: most upper bytes are zero."""
    planes = np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.compress(planes.tobytes())


def _unplaned(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _places(codes: np.ndarray, n_words: int) -> bytes:
    """Word numbers, packed. Words that occur once have the last numbers, in order, so a zero
    stands for the next of them."""
    repeated = np.count_nonzero(np.bincount(codes, minlength=n_words) > 1)
    return _planes(np.where(codes < repeated, codes + 1, 0))


def _unplaced(data: bytes, n_words: int) -> np.ndarray:
    codes = _unplaned(data).astype(np.int64) - 1
    once = codes < 0
    n = np.count_nonzero(once)
    codes[once] = np.arange(n_words - n, n_words)
    return codes
