"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; everything else stays whole. Groups of pieces are
packed in parallel: a best-fit start, then a local search that moves documents between
underfull sequences or exchanges one for one and two for one. Each step raises the sum of
squared fills, so the emptiest sequences drain and vanish. Sequences that are not full are
then dealt out anew, whole, and the search goes on among them.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.llm.arrow import joined_rows, slices_by_length
from cardlens.llm.bpe import BLOCK_WORDS, default_vocabulary, encoder, words

#: Pieces per group. Each group can leave one sequence partly empty, so a larger number
#: packs a little tighter; it bounds a task's memory (about 100 bytes a piece).
GROUP_PIECES = 30_000

PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_COLUMNS = PIECE_COLUMNS + ", sequence_id long, offset long"


def pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut from the end into runs of
    ``capacity``, so that the first piece is the short one. A null or empty text has the end
    id alone. Only ``doc_id`` and ``text`` are read; repeated rows give repeated pieces."""
    path = vocabulary or default_vocabulary()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "words", BLOCK_WORDS):
                lists = part.column(1)
                coded = lists.flatten().dictionary_encode()
                ends = np.asarray(lists.offsets)[1:].astype(np.int64) - lists.offsets[0].as_py()
                ids = joined_rows(encoder(path).encode(coded.dictionary).take(coded.indices), ends)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), ids):
                    data = text.as_py() + end_id.to_bytes(4, "little")
                    n = len(data) // 4
                    first = (n - 1) % capacity + 1
                    for i, start in enumerate([0, *range(first, n, capacity)]):
                        stop = first + i * capacity
                        rows.append((doc_id, i, start, stop - start, zlib.crc32(data[4 * start : 4 * stop])))
                columns = zip(*rows)
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), words().alias("words")).mapInArrow(cut, PIECE_COLUMNS)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Item numbers by bin: longest first, each into the bin that it fills most."""
    bins: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit g is set while some bin has room for exactly g more
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if room := gaps >> size:
            gap = size + (room & -room).bit_length() - 1
            b = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
        else:
            gap, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        by_gap[gap - size].append(b)
        if gap > size:
            gaps |= 1 << (gap - size)
    return bins


class OpenSequences:
    """Underfull sequences by their free room and by the lengths that they hold, so that a
    partner for an exchange is found without looking at every document."""

    def __init__(self):
        self.rooms = 0  # bit r is set while some sequence has room for exactly r more
        self.at: dict[int, dict[int, None]] = {}  # room: its sequences, oldest first
        self.sizes: dict[int, int] = {}  # room: a bit for every length held there
        self.holders: dict[tuple[int, int], dict[int, None]] = {}  # (room, length): sequences

    def add(self, b: int, room: int, lengths: set[int]) -> None:
        self.rooms |= 1 << room
        self.at.setdefault(room, {})[b] = None
        for length in lengths:
            self.holders.setdefault((room, length), {})[b] = None
            self.sizes[room] = self.sizes.get(room, 0) | 1 << length

    def remove(self, b: int, room: int, lengths: set[int]) -> None:
        del self.at[room][b]
        if not self.at[room]:
            self.rooms &= ~(1 << room)
        for length in lengths:
            holders = self.holders[room, length]
            del holders[b]
            if not holders:
                self.sizes[room] &= ~(1 << length)

    def tightest(self, size: int) -> int | None:
        """The fullest sequence with room for ``size`` more."""
        fits = self.rooms >> size
        return next(iter(self.at[size + (fits & -fits).bit_length() - 1])) if fits else None

    def exchange(self, size: int, more_than: int) -> tuple[int, int, int] | None:
        """(gain, sequence, length taken back) of the exchange that adds most to a sequence
        when it gets ``size``, if that is ``more_than`` the best so far."""
        best, rooms = None, self.rooms
        while (room := rooms.bit_length() - 1) > more_than:
            low = max(size - room, 1)
            held = self.sizes[room] >> low & ((1 << max(size - low, 0)) - 1)
            if held:
                length = low + (held & -held).bit_length() - 1
                if size - length > more_than:
                    more_than = size - length
                    best = more_than, next(iter(self.holders[room, length])), length
            rooms ^= 1 << room
        return best


def drain(bins: list[list[int]], lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Empty underfull bins by moves and exchanges, until the count cannot fall or no step
    raises the sum of squared fills."""
    size = lengths.tolist()
    # No two items of over half a bin share one.
    least = max(math.ceil(sum(size) / capacity), sum(2 * x > capacity for x in size))
    fill = {b: sum(size[i] for i in items) for b, items in enumerate(bins)}
    held = lambda b: {size[i] for i in bins[b]}
    changed = True
    while changed and len(fill) > least:  # a step can open room for a bin that was given up before
        changed = False
        targets = OpenSequences()
        queue = [(f, b) for b, f in fill.items() if f < capacity]
        for f, b in queue:
            targets.add(b, capacity - f, held(b))
        heapq.heapify(queue)
        while queue and len(fill) > least:
            f, source = heapq.heappop(queue)
            if fill.get(source) != f:
                continue  # it has changed since, and stands in the queue again
            targets.remove(source, capacity - f, held(source))
            while bins[source] and (step := _step(bins[source], size, targets)):
                target, out, back = step
                targets.remove(target, capacity - fill[target], held(target))
                taken = [next(i for i in bins[target] if size[i] == length) for length in back]
                bins[source] = [i for i in bins[source] if i not in out] + taken
                bins[target] = [i for i in bins[target] if i not in taken] + out
                gain = sum(size[i] for i in out) - sum(back)
                fill[source] -= gain
                fill[target] += gain
                if fill[target] < capacity:
                    targets.add(target, capacity - fill[target], held(target))
                    heapq.heappush(queue, (fill[target], target))
                changed = True
            if not bins[source]:
                del fill[source]
    return [items for items in bins if items]


def _step(source: list[int], size: list[int], targets: OpenSequences) -> tuple[int, list[int], list[int]] | None:
    """The best step from ``source`` into a fuller bin: (bin, items given, lengths taken)."""
    for i in sorted(source, key=size.__getitem__, reverse=True):  # move one document
        if (target := targets.tightest(size[i])) is not None:
            return target, [i], []
    given = {size[i]: [i] for i in source}  # one for one, two for one
    for n, i in enumerate(source):
        for j in source[:n]:
            given.setdefault(size[i] + size[j], [i, j])
    gain, best = 0, None
    for total, out in given.items():
        if found := targets.exchange(total, gain):
            gain, best = found[0], (found[1], out, [found[2]])
    return best


def pack(cut: DataFrame, capacity: int = 1024, work_folder: str | None = None) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; sequences have no gaps.

    ``cut`` is the result of :func:`pieces`, or any table with its columns. With
    ``work_folder`` (new, shared by the cluster) the pieces and the first packing are
    written there, so that texts are tokenised once. An empty table stays empty.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        if work_folder is None:
            return df.checkpoint()
        df.write.parquet(f"{work_folder}/{name}")
        return df.sparkSession.read.parquet(f"{work_folder}/{name}")

    columns = PACKED_COLUMNS + ", fill long"

    def packed(df: DataFrame, turn: int) -> DataFrame:
        groups = math.ceil(df.count() / GROUP_PIECES) or 1

        def one_group(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy()
            start = list(rows.groupby("sequence_id").indices.values()) if turn else best_fit(lengths, capacity)
            bins = drain([list(b) for b in start], lengths, capacity)
            order = np.concatenate(bins).astype(int)
            out = rows.iloc[order].copy()
            number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
            out["sequence_id"] = ((number * groups + int(rows["part"].iloc[0])) << 1) + turn
            ends = out["length"].cumsum() - out["length"]
            out["offset"] = ends - ends.groupby(out["sequence_id"]).transform("first")
            out["fill"] = out["length"].groupby(out["sequence_id"]).transform("sum")
            return out[[c.split()[0] for c in columns.split(", ")]]

        key = ["sequence_id"] if turn else ["doc_id", "piece"]
        part = F.pmod(F.xxhash64(*key, F.lit(turn)), F.lit(groups)).cast("int")
        names = [c.split()[0] for c in PIECE_COLUMNS.split(", ")] + key[:turn]
        return df.select(*names, part.alias("part")).groupBy("part").applyInPandas(one_group, columns)

    first = kept(packed(kept(cut, "pieces"), 0), "packed")
    full = F.col("fill") == capacity
    return first.filter(full).unionByName(packed(first.filter(~full), 1)).drop("fill")
