"""Small Arrow helpers shared by the operators that run NumPy inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flat(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """One contiguous array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def slices_by_length(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Split ``batch`` so that a slice holds about ``most`` characters or list items in
    ``column``; a row longer than that gets a slice of its own. Bounds a task's memory."""
    values = batch.column(batch.schema.get_field_index(column))
    size = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(pc.fill_null(size(values), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def joined_rows(values: pa.Array, ends: np.ndarray) -> pa.Array:
    """Binary rows that each join a run of consecutive ``values``; row i ends before value
    ``ends[i]``. The bytes are taken over as they lie, without a copy per value."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    cuts = offsets[np.concatenate(([0], ends))] if len(values) else np.zeros(len(ends) + 1, np.int64)
    data = values.buffers()[2] or pa.py_buffer(b"")
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(cuts.astype(np.int64)), data])


def ascii_words(text: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts (A-Z lower-cased, split at ASCII white space), the
    word number of every token, and where each text's tokens end. Null texts are empty."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(text, "")))
    tokens = lists.flatten()
    real = pc.binary_length(tokens).to_numpy(zero_copy_only=False) > 0
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64))
    kept = np.concatenate(([0], np.cumsum(real)))
    coded = tokens.filter(pa.array(real)).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), kept[ends].astype(np.int64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each output bit depends on every input bit."""
    x = x.astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
