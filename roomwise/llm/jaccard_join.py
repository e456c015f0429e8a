"""Joining documents that share most of their word sequences.

Two documents are linked if the Jaccard similarity of their five-word shingles reaches 0.8.
Documents with equal shingles are one class from the start. MinHash bands bring classes
together that could be linked; those that resemble each other form families. Inside a
family, pairs are compared by their MinHash values a few at a time, and dropped as soon as
the posterior probability of reaching the threshold falls below a tolerance. What is left is
verified on the exact shingles. Pairs never leave the task that compares them: documents
get the number of their links and the group that the links connect.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import Memory, read_table, text_key
from roomwise.operators.components import connected_components
from roomwise.sources.snapshot import materialize

WORDS, THRESHOLD = 5, 0.8
# A pair at the threshold shares no band with probability (1 - 0.8^5)^29, which is below TOLERANCE.
BANDS, ROWS = 29, 5
# Values compared at a time, and the probability of a link at which a pair is given up.
STEP, TOLERANCE = 29, 1e-5
# Classes of a bucket that are at least this alike to its least node join that node's family.
FAMILY = 0.5
# Classes of a bucket that one task compares with as many others.
BUCKET = 2_000
# Shingles of a family that one task compares with as many others.
BLOCK = 400_000

WORD = re.compile(r"\w+")
ODD = np.uint64(0x9E3779B97F4A7C15)
word_hashes = Memory(lambda w: xxhash.xxh64_intdigest(w), 300_000)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's different runs of five lower-cased words; a shorter text is one run."""
    words = WORD.findall((text or "").lower())
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(words))
    out = np.full(len(words) - size + 1 if size else 0, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i : i + len(out)]) * ODD
        out ^= out >> np.uint64(29)
    return np.unique(out)


def signature(found: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashes."""
    factors = np.random.default_rng(5).integers(1 << 62, size=(BANDS * ROWS, 1), dtype=np.uint64)
    factors = factors * np.uint64(2) + np.uint64(1)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(found), 2048):
        least = np.minimum(least, (found[i : i + 2048] * factors >> np.uint64(32)).astype(np.uint32).min(axis=1))
    return least


def least_matches(compared: int, threshold: float, tolerance: float) -> int:
    """Fewest equal values among ``compared`` with which a pair still reaches the threshold with
    probability ``tolerance``, if all similarities are as likely beforehand."""
    below = 0.0
    for matches in range(compared + 1):
        below += math.comb(compared + 1, matches) * threshold**matches * (1 - threshold) ** (compared + 1 - matches)
        if below >= tolerance:
            return matches
    return compared


# Values compared, and the fewest equal ones of a pair that could still be linked.
FEWEST = [(n, least_matches(n, THRESHOLD, TOLERANCE)) for n in range(STEP, BANDS * ROWS + 1, STEP)]


def possible(marks: np.ndarray, i: int, others: np.ndarray) -> np.ndarray:
    """Those of the rows ``others`` whose MinHash values allow a link with row i."""
    matches, done = np.zeros(len(others), int), 0
    for upto, fewest in FEWEST:
        matches += (marks[others, done:upto] == marks[i, done:upto]).sum(axis=1)
        others, matches, done = others[matches >= fewest], matches[matches >= fewest], upto
    return others


MARKS = "doc_id bigint, key bigint, digest binary, node bigint, size int, signature binary, bands array<bigint>"


def document_marks(docs: DataFrame) -> DataFrame:
    """For every row: a digest of its shingles, their number, MinHash values and band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.binary(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()))
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                digest, mark = xxhash.xxh3_128_digest(found.tobytes()), signature(found)
                bands = [
                    xxhash.xxh3_64_intdigest(mark[i : i + ROWS].tobytes(), seed=i) - (1 << 63)
                    for i in range(0, len(mark) if len(found) else 0, ROWS)
                ]
                rows.append((digest, int.from_bytes(digest[:8], "big", signed=True), len(found), mark.tobytes(), bands))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = [c.split()[0] for c in MARKS.split(", ")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), *columns], names)

    return docs.select("doc_id", text_key(F.col("text")).alias("key"), "text").mapInArrow(run, MARKS)


def families(classes: DataFrame) -> DataFrame:
    """node and component of all classes that could have a link.

    Each class of a bucket is tied to the bucket's least node if it resembles that. If two
    classes differ in d MinHash values, the numbers of values in which they differ from a third
    are at most d apart. So a class that equals the least node in enough places is settled: whatever could be
    linked with it is tied to the least node too. The others are compared among themselves.
    """
    banded = classes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most")).filter("least != most")
    pairs = banded.join(shared.select("band", "least"), "band").filter("node != least")
    pairs = pairs.groupBy("node", "least").agg(F.collect_list("band").alias("bands"))
    marks = classes.select("node", "signature")
    pairs = pairs.join(marks, "node").join(marks.toDF("least", "other"), "least")
    fewest = least_matches(BANDS * ROWS, FAMILY, TOLERANCE)
    settled = fewest + BANDS * ROWS - FEWEST[-1][1]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS)
                for c in ("signature", "other")
            )
            matches = pa.array((a == b).sum(axis=1), pa.int32())
            columns = [batch.column("node"), batch.column("least"), matches, batch.column("bands")]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "matches", "bands"])

    ties = pairs.mapInArrow(compared, "a bigint, b bigint, matches int, bands array<bigint>")
    bands = F.when(F.col("matches") < settled, F.col("bands"))
    ties = materialize(ties.select("a", "b", (F.col("matches") >= fewest).alias("tied"), bands.alias("bands")), "ties")
    rest = ties.select(F.col("a").alias("node"), "tied", F.explode("bands").alias("band"))
    return connected_components(ties.filter("tied").select("a", "b").union(bucket_ties(rest, marks)))


def bucket_ties(rest: DataFrame, marks: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the classes of each band which could be linked; those ``tied`` are connected already."""
    sizes = rest.groupBy("band").agg(F.count("*").alias("n"), F.every("tied").alias("one")).filter("n > 1 and not one")
    rows = rest.join(sizes.select("band", F.ceil(F.col("n") / BUCKET).cast("int").alias("parts")), "band")
    rows = rows.withColumn("part", F.expr("pmod(xxhash64(node), parts)").cast("int")).join(marks, "node")
    rows = rows.withColumn("cell", F.explode(cells())).select("band", "cell.i", "cell.j", "node", "tied", "part", "signature")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (r for batch in batches for r in batch.to_pylist())
        for (_, i, j), group in groupby(every, key=lambda r: (r["band"], r["i"], r["j"])):
            members = list(group)
            nodes, tied, part = (np.array([r[c] for r in members]) for c in ("node", "tied", "part"))
            values = np.frombuffer(b"".join([r["signature"] for r in members]), np.uint32).reshape(len(members), -1)
            # Rows with the same top are connected and need no comparison.
            top = np.arange(len(members))
            top[tied] = tied.argmax()
            for k in range(len(members)):
                others = k + 1 + np.flatnonzero(top[k + 1 :] != top[k])
                if i != j:
                    others = others[part[others] != part[k]]
                found = possible(values, k, others)
                if len(found):
                    top[np.isin(top, top[found])] = top[k]
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[top])], ["a", "b"])

    edges = rows.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j").mapInArrow(run, "a bigint, b bigint")
    return edges.filter("a != b")


def cells() -> Column:
    """The pairs (i, j) of parts in which a row of ``part`` is compared, if there are ``parts``."""
    return F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda i: F.struct(F.least(i, "part").alias("i"), F.greatest(i, "part").alias("j")),
    )


class Block:
    """Classes of one family that a task compares."""

    def __init__(self, rows: list[dict]):
        self.rows = rows
        self.marks = np.frombuffer(b"".join([r["signature"] for r in rows]), np.uint32).reshape(len(rows), -1)
        found = [r["found"] for r in rows]
        self.sizes = np.array([len(f) for f in found])
        different, ids = np.unique(np.concatenate(found), return_inverse=True)
        self.ids = np.split(ids, np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(different), np.int64)
        self.side = np.array([r["part"] for r in rows])

    def partners(self, i: int, across: bool) -> np.ndarray:
        """Later rows linked with row i; ``across`` leaves out those of its own part."""
        others = np.arange(i + 1, len(self.rows))
        if across:
            others = others[self.side[others] != self.side[i]]
        others = possible(self.marks, i, others)
        if not len(others):
            return others
        self.marked[self.ids[i]] = 1
        starts = np.cumsum([0, *self.sizes[others][:-1]])
        common = np.add.reduceat(self.marked[np.concatenate([self.ids[o] for o in others])], starts)
        self.marked[self.ids[i]] = 0
        either = self.sizes[i] + self.sizes[others] - common
        return others[common >= THRESHOLD * either - 1e-9]

    def links(self, across: bool) -> Iterator[tuple[int, int, int, int]]:
        """node, the smallest node that links connect it with here, linked documents, linked texts."""
        n = len(self.rows)
        root, totals = list(range(n)), np.zeros((n, 2), np.int64)
        weights = np.array([(r["documents"], r["texts"]) for r in self.rows])

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i in range(n):
            found = self.partners(i, across)
            totals[i] += weights[found].sum(axis=0)
            totals[found] += weights[i]
            for j in found.tolist():
                a, b = sorted((top(i), top(j)))
                root[b] = a
        for i, row in enumerate(self.rows):  # rows are in the order of their nodes
            if totals[i, 0]:
                yield row["node"], self.rows[top(i)]["node"], int(totals[i, 0]), int(totals[i, 1])


def family_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """node, least, documents, texts: what each comparison of two parts of a family finds."""
    members = classes.join(families(classes), "node").withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    totals = members.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK).cast("int").alias("parts"))
    members = members.join(totals, "component").withColumn("part", F.expr("pmod(xxhash64(digest), parts)").cast("int"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key"))
    texts = docs.select("doc_id", text_key(F.col("text")).alias("key"), "text")
    columns = ["component", "i", "j", "node", "digest", "part", "signature", "documents", "texts", "text"]
    rows = texts.join(members, same).withColumn("cell", F.explode(cells())).select(
        "component", "cell.i", "cell.j", *columns[3:]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (r for batch in batches for r in batch.to_pylist())
        for (_, i, j), group in groupby(every, key=lambda r: (r["component"], r["i"], r["j"])):
            members = {}
            for row in group:
                # Rows that repeat an id and text come once; so do texts with the same shingles.
                if row["digest"] not in members:
                    members[row["digest"]] = row | {"found": shingles(row.pop("text"))}
            found = list(zip(*Block(list(members.values())).links(i != j), strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["node", "least", "documents", "texts"])

    return (
        rows.repartition("component", "i", "j")
        .sortWithinPartitions("component", "i", "j", "node")
        .mapInArrow(run, "node bigint, least bigint, documents bigint, texts bigint")
    )


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, key, group, class_id, class_size, n_links, n_linked_texts of every document.

    ``class_id`` is the smallest doc_id among all documents that links connect. ``n_links``
    counts the other documents that are similar enough, copies included; ``n_linked_texts``
    counts different texts. Texts without words (null and empty too) are equal to each other.
    Repeated rows are linked like copies. A null doc_id is never a class_id unless all are null;
    where doc_ids repeat or are null, ``group`` still tells the groups apart.
    """
    marks = materialize(document_marks(docs), "marks")
    sizes = marks.groupBy("digest").agg(
        F.count("*").alias("documents"), F.countDistinct("key").alias("texts"), F.min("doc_id").alias("least_id")
    )
    classes = materialize(marks.dropDuplicates(["digest"]).join(sizes, "digest"), "classes")
    links = materialize(family_links(docs, classes), "links")
    totals = links.groupBy("node").agg(F.sum("documents").alias("more"), F.sum("texts").alias("more_texts"))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("least").alias("b")))
    classes = (
        classes.drop("signature", "bands", "doc_id", "key")
        .join(totals, "node", "left")
        .join(groups, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    wholes = classes.groupBy("component").agg(
        F.min("least_id").alias("class_id"), F.sum("documents").alias("class_size")
    )
    classes = classes.join(wholes, "component").select(
        "digest",
        F.col("component").alias("group"),
        "class_id",
        "class_size",
        (F.col("documents") - 1 + F.coalesce("more", F.lit(0))).alias("n_links"),
        (F.col("texts") - 1 + F.coalesce("more_texts", F.lit(0))).alias("n_linked_texts"),
    )
    return marks.select("doc_id", "key", "digest").join(classes, "digest").drop("digest")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents with their own columns; of each group of similar ones only the first stays,
    by doc_id (nulls last), then by text."""
    first = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")
    kept = similar_documents(docs).groupBy("group").agg(F.min(first).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("_id"), F.col("kept.key").alias("_key"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_doc"), text_key(F.col("text")).alias("_text"))
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["_doc", "_text"]).select("row.*")


def similarity_report(spark: SparkSession, source: str) -> DataFrame:
    """The group of similar documents that each document belongs to, and its number of links."""
    return similar_documents(read_table(spark, source, "documents")).drop("key", "group")
