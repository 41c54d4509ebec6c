"""Token counts of whole texts, without returning the tokens themselves.

Texts are split where no token can reach across, so a text of any length is counted from
small parts. Each distinct part of a block of texts goes through the ``tokenizers`` library
once, in batches of about equal bytes, and only its number of tokens comes back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm.arrow import slices_by_length
from cardlens.llm.bpe import words

#: Words of a block of texts, and bytes that one call of the tokenizer takes. They bound
#: what a task holds.
BLOCK_WORDS = 1_000_000
BATCH_BYTES = 500_000


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def lengths(parts: pa.Array, vocabulary: str) -> np.ndarray:
    """Number of tokens of each string, from batches of about ``BATCH_BYTES`` bytes."""
    ends = np.cumsum(pc.binary_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.searchsorted(ends, np.arange(BATCH_BYTES, ends[-1] if len(ends) else 0, BATCH_BYTES))
    counts = [np.zeros(0, np.int64)]
    for start, stop in zip([0, *cuts], [*cuts, len(parts)]):
        encoded = _tokenizer(vocabulary).encode_batch_fast(parts[start:stop].to_pylist(), add_special_tokens=False)
        counts.append(np.fromiter(map(len, encoded), np.int64, stop - start))
    return np.concatenate(counts)


def token_counts(docs: DataFrame, limit: int, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row.

    ``vocabulary`` is a file of the ``tokenizers`` library that splits texts at white space.
    A null or empty text has 0 bytes and tokens. Repeated rows stay repeated, a null ``doc_id``
    stays null, an empty table gives an empty one, and no other column is read.
    """
    path = vocabulary or default_vocabulary()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_length(batch, "words", BLOCK_WORDS):
                coded = part.column(2).flatten().dictionary_encode()
                ends = np.cumsum(pc.list_value_length(part.column(2)).to_numpy(zero_copy_only=False), dtype=np.int64)
                numbers = coded.indices.to_numpy(zero_copy_only=False)
                upto = np.concatenate(([0], np.cumsum(lengths(coded.dictionary, path)[numbers])))[ends]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(np.diff(upto, prepend=0))], names=["doc_id", "n_bytes", "n_tokens"]
                )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_bytes"), words().alias("words"))
    out = rows.mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)
