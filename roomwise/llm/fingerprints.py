"""Document fingerprints from Lempel-Ziv phrases.

A document is parsed as a compressor would: each phrase is the longest one known so far and
one more word, and joins the dictionary. Documents that share much text build much the same
dictionary. Its phrases are hashed, and the smallest values under several hash functions make
the fingerprint. The share of equal values estimates the Jaccard similarity of two
dictionaries.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import Memory, read_table, text_key

HASHES = 64
# Longer words are parsed in parts, so that texts without blanks have phrases too.
WORD = re.compile(r"\S{1,16}")
MASK = (1 << 64) - 1
STEP = 0x9E3779B97F4A7C15  # odd and without pattern: 2^64 by the golden ratio

word_hashes = Memory(lambda w: xxhash.xxh64_intdigest(w), 300_000)


def phrases(text: str) -> set[int]:
    """Hashes of the phrases of a text's Lempel-Ziv parse; an unfinished last one counts."""
    known: set[int] = set()
    phrase = 0
    for word in map(word_hashes.__getitem__, WORD.findall(text)):
        phrase = (phrase ^ word) * STEP & MASK
        if phrase not in known:
            known.add(phrase)
            phrase = 0
    return known


def fingerprint(text: str, hashes: int = HASHES) -> np.ndarray:
    """The smallest value of the phrases under each of ``hashes`` functions; no phrases: all ones."""
    draw = np.random.default_rng(1)
    factors = draw.integers(1 << 62, size=(hashes, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    found = phrases(text)
    values = np.fromiter(found, np.uint64, len(found))
    least = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 4096):
        part = (values[i : i + 4096] * factors >> np.uint64(32)).astype(np.uint32)
        least = np.minimum(least, part.min(axis=1))
    return least


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def as_text(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hex) of every document; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [as_text(fingerprint(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id and text of all documents, dealt out and sorted so that each stands before the next one.

    The order is by falling doc_id, then by text; null ids come last, and after the last
    document comes the first. Ranges of ids (as many as shuffle partitions) are sorted apart.
    The first document of a range follows, marked ``guest``, after the range before it.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / parts for i in range(1, parts)] or [0.5]
    bounds = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] or []))
    within = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b < F.col("doc_id")))
    rows = docs.select("doc_id", "text").withColumn("part", F.when(F.col("doc_id").isNull(), -1).otherwise(within))
    heads = sorted(rows.groupBy("part").agg(F.max("doc_id")).collect(), key=lambda r: -r[0])
    before = [(part, head, heads[i - 1][0]) for i, (part, head) in enumerate(heads)]
    first = F.broadcast(spark.createDataFrame(before, "part int, head bigint, before int"))
    own = F.struct("part", F.lit(False).alias("guest"))
    guest = F.struct(F.col("before").alias("part"), F.lit(True).alias("guest"))
    places = F.when(F.col("doc_id").eqNullSafe(F.col("head")), F.array(own, guest)).otherwise(F.array(own))
    return (
        rows.join(first, "part")
        .select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.part", "place.guest")
        .repartition(parts, "part")
        .sortWithinPartitions("part", "guest", F.desc_nulls_last("doc_id"), text_key(F.col("text")))
    )


EDITED = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last half is taken from the next
    document, with their likeness and that to the next document: what the measure can tell apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # doc_id, text, fingerprint, range
        for batch in batches:
            rows = []
            for doc_id, text, part, guest in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if guest and waiting is None:
                    continue  # one guest is enough
                text = text or ""
                mark = fingerprint(text)
                if waiting and waiting[3] == part:
                    i, own, own_mark, _ = waiting
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    edited_mark = fingerprint(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    near = likeness(own_mark, edited_mark), likeness(own_mark, mark)
                    rows.append((i, len(own), digest, as_text(own_mark), as_text(edited_mark), *near))
                waiting = None if guest else (doc_id, text, mark, part)
            names = [c.split()[0] for c in EDITED.split(", ")]
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names)

    return with_next(docs).mapInArrow(run, EDITED)


def edit_report(spark: SparkSession, source: str) -> DataFrame:
    """How well fingerprints find documents again after half of their text has changed."""
    return compare_with_edits(read_table(spark, source, "documents"))
