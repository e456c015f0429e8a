"""Packing token ids into training sequences by power-of-two decomposition.

Each document is cut into pieces whose lengths are powers of two, the largest first:
as many of the longest length as fit, then the binary digits of the rest. Every piece
is a sequence of its own, so no sequence crosses documents and none needs padding.
Sequences of equal length form a bucket, from which batches of equal shape are drawn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.bpe import codec, vocabulary_path
from roomwise.llm.common import read_table

LONGEST = 2048
# Closes every document.
END_ID = 1


def piece_lengths(tokens: int, longest: int = LONGEST) -> list[int]:
    """Powers of two, falling, that add up to ``tokens``; only ``longest`` can repeat."""
    rest = tokens % longest
    digits = [1 << i for i in reversed(range(longest.bit_length() - 1)) if rest >> i & 1]
    return [longest] * (tokens // longest) + digits


def pack(
    docs: DataFrame, path: str | None = None, longest: int = LONGEST, end_id: int = END_ID
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (binary, little-endian unsigned 32-bit),
    doc_tokens, sequence_id, offset.

    ``longest`` is a power of two. A null or empty text is the end id alone. Repeated rows
    are packed each. A piece fills its sequence, so ``offset`` is 0; ``length`` is its bucket.
    ``sequence_id`` numbers pieces inside each input partition.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, end = codec(vocabulary_path(path)), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                ids, start = own.encode(text) + end, 0
                for length in piece_lengths(len(ids) // 4, longest):
                    rows.append((doc_id, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4))
                    start += length
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens"],
            )

    pieces = docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
    )
    return pieces.withColumns(
        {"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")}
    )


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write sequences as Parquet, one folder per length, for loaders that draw equal shapes."""
    pieces.write.partitionBy("length").parquet(path)


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    return pack(read_table(spark, source, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
