"""Exact deduplication with compressed radix tries.

Texts are equal when they are identical after lower-casing A-Z. Every task first enters
the texts that it reads into a trie, whose terminal nodes hold the owner (the largest
identifier) and the number of copies, so a text with many copies leaves each task once.
Texts then meet by length and content hash, where a second trie compares their full
bytes across tasks. What returns to the documents is only the owner of each text.

A trie that holds too many bytes gives up its largest subtree: the owners in it are
handed on and forgotten. Copies that come later are merged in the next step.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import read_table

# Bytes of text that a trie may hold before it spills.
TRIE_BYTES = 64 << 20


class Node:
    """An edge's bytes, the nodes below by their first byte, and (owner, copies) if a text ends here."""

    __slots__ = ("edge", "below", "owner")

    def __init__(self, edge: bytes, below: dict[int, Node] | None = None, owner: tuple | None = None):
        self.edge, self.below, self.owner = edge, below or {}, owner


def joined(a: tuple | None, b: tuple) -> tuple:
    """The larger identifier (null is the smallest) and all copies."""
    if a is None:
        return b
    ids = [x for x in (a[0], b[0]) if x is not None]
    return max(ids, default=None), a[1] + b[1]


class Trie:
    """Full byte strings with path compression."""

    def __init__(self) -> None:
        self.root, self.bytes = Node(b""), 0

    def add(self, text: bytes, owner: tuple) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                node.below[text[at]] = Node(text[at:], owner=owner)
                self.bytes += len(text) - at
                return
            if text.startswith(child.edge, at):
                at += len(child.edge)
            else:
                shared = len(os.path.commonprefix([child.edge, text[at : at + len(child.edge)]]))
                upper = Node(child.edge[:shared], {child.edge[shared]: child})
                child.edge = child.edge[shared:]
                node.below[text[at]] = child = upper
                at += shared
            node = child
        node.owner = joined(node.owner, owner)

    def spill(self, node: Node | None = None, before: bytes = b"") -> Iterator[tuple[bytes, tuple]]:
        """Hand on all texts with their owners, and forget them."""
        stack = [(node or self.root, before)]
        while stack:
            top, head = stack.pop()
            text = head + top.edge
            if top.owner:
                yield text, top.owner
            stack += [(x, text) for x in top.below.values()]
        if node is None:
            self.root, self.bytes = Node(b""), 0

    def spill_largest(self) -> Iterator[tuple[bytes, tuple]]:
        """Spill the subtree below the root that holds most bytes."""

        def held(node: Node) -> int:
            total, stack = 0, [node]
            while stack:
                x = stack.pop()
                total += len(x.edge)
                stack += x.below.values()
            return total

        sizes = {first: held(x) for first, x in self.root.below.items()}
        first = max(sizes, key=sizes.get)
        node = self.root.below.pop(first)
        self.bytes -= sizes[first]
        yield from self.spill(node)


def normalised(text: str | None) -> bytes:
    return (text or "").encode().lower()  # of bytes, only A-Z have a lower case


TEXTS = "content string, length bigint, text binary, owner bigint, copies bigint"


def as_batch(rows: list[tuple[bytes, tuple]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array([hashlib.sha256(t).hexdigest() for t, _ in rows], pa.string()),
            pa.array([len(t) for t, _ in rows], pa.int64()),
            pa.array([t for t, _ in rows], pa.binary()),
            pa.array([o[0] for _, o in rows], pa.int64()),
            pa.array([o[1] for _, o in rows], pa.int64()),
        ],
        ["content", "length", "text", "owner", "copies"],
    )


def batched(found: Iterator[tuple[bytes, tuple]], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    rows, held = [], 0
    for row in found:
        rows.append(row)
        held += len(row[0]) + 64
        if held >= most:
            yield as_batch(rows)
            rows, held = [], 0
    if rows:
        yield as_batch(rows)


def text_owners(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """content (SHA-256), length, owner and copies: one row for each distinct text of doc_id, text."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple[bytes, tuple]]:
            trie = Trie()
            for batch in batches:
                for i, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text")), strict=True):
                    trie.add(normalised(text), (i, 1))
                    while trie.bytes > trie_bytes:
                        yield from trie.spill_largest()
            yield from trie.spill()

        return batched(found())

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by length and hash, so a trie is complete when these change."""

        def found() -> Iterator[tuple[bytes, tuple]]:
            trie, key = Trie(), None
            for batch in batches:
                columns = (batch.column(c).to_pylist() for c in ("length", "content", "text", "owner", "copies"))
                for length, content, text, owner, copies in zip(*columns, strict=True):
                    if key != (length, content):
                        yield from trie.spill()
                        key = length, content
                    trie.add(text, (owner, copies))
            yield from trie.spill()

        for batch in batched(found()):
            yield batch.drop_columns(["text"])

    texts = docs.select("doc_id", "text").mapInArrow(local, TEXTS)
    return (
        texts.repartition("length", "content")
        .sortWithinPartitions("length", "content")
        .mapInArrow(owners, TEXTS.replace("text binary, ", ""))
    )


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, length and SHA-256 of every document's normalised text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [normalised(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                ],
                ["doc_id", "length", "content"],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, length bigint, content string")


def exact_duplicates(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    The row with the largest doc_id stays. A null text counts as empty; all empty texts are
    equal. Rows that repeat text and doc_id all carry ``kept``, since nothing tells them
    apart; a null doc_id is smaller than any other.
    """
    owners = text_owners(docs, trie_bytes)
    return text_digests(docs).join(owners, ["length", "content"]).select(
        "doc_id",
        F.col("owner").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("owner")).alias("kept"),
        F.col("content").alias("text_sha256"),
    )


def duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicates(read_table(spark, source, "documents"))
