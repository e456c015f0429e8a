"""Clustering of embeddings around centroids, exact to the last integer.

Vectors are turned into integers, and these into Walsh-Hadamard coefficients: sums and
differences of their components, from the coarsest pattern of signs to the finest. Squared
distances between coefficients are 64 times those between vectors, so the nearest centroid
can be searched progressively. Differences are added up block by block; a centroid whose sum
already exceeds the whole distance of the most promising one is strictly worse and drops
out, and the survivors are compared over all coefficients.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomwise.llm.common import read_table
from roomwise.sources.snapshot import materialize

SIZE = 64
CENTROIDS = 16
ROUNDS = 3
# Components are SCALE times the given numbers, rounded down.
SCALE = 64
# Ends of the blocks of coefficients after which centroids are dropped.
BLOCKS = (4, 8, 16, 32, SIZE)
# Up to this size of components, all distances fit 64 bits; larger ones use Python's integers.
SAFE = 2**24
LARGEST = 2**63 - 1


def usable(vector: Column) -> Column:
    """Whether a vector has exactly SIZE components, all of them finite numbers."""
    x = vector.cast("array<double>")
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(x) == SIZE) & finite, F.lit(False))


def integers(vectors: np.ndarray) -> np.ndarray:
    """Components as integers: SCALE times the value, rounded down."""
    scaled = np.floor(vectors.astype(np.float64) * SCALE)
    if np.abs(scaled).max(initial=0) <= SAFE:
        return scaled.astype(np.int64)
    return np.frompyfunc(int, 1, 1)(scaled)


def butterflies(vectors: np.ndarray) -> np.ndarray:
    """Each row's sums under all sign patterns of the Walsh-Hadamard matrix, by repeated sums and differences."""
    half = SIZE // 2
    while half:
        pairs = vectors.reshape(len(vectors), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        vectors = np.stack([a + b, a - b], axis=2).reshape(len(vectors), SIZE)
        half //= 2
    return vectors


# Patterns by their number of sign changes: the first is the sum of all components.
COARSE_TO_FINE = np.argsort((np.diff(butterflies(np.eye(SIZE, dtype=np.int64)), axis=0) != 0).sum(axis=0))


def coefficients(vectors: np.ndarray) -> np.ndarray:
    return butterflies(vectors)[:, COARSE_TO_FINE]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (of ties, the smallest) and their squared distance."""
    x, c = coefficients(vectors), coefficients(centroids)
    end = BLOCKS[0]
    coarse = ((x[:, None, :end] - c[None, :, :end]) ** 2).sum(axis=2)
    best = ((x - c[coarse.argmin(axis=1)]) ** 2).sum(axis=1)
    row, number = np.nonzero(coarse <= best[:, None])
    sums = coarse[row, number]
    for start, end in zip(BLOCKS, BLOCKS[1:], strict=False):
        sums = sums + ((x[row, start:end] - c[number, start:end]) ** 2).sum(axis=1)
        left = sums <= best[row]
        row, number, sums = row[left], number[left], sums[left]
    least = np.minimum.reduceat(sums, np.flatnonzero(np.diff(row, prepend=-1)))
    hit = sums == least[row]
    _, first = np.unique(row[hit], return_index=True)
    return number[hit][first], least // SIZE


def batch_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE))


def first_centroids(kept: DataFrame, k: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest SHA-256, in that order; a null id comes last."""
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    rows = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return integers(np.array([r.vector for r in rows], dtype=np.float64).reshape(-1, SIZE))


def moved_centroids(kept: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays.

    Every task adds up its own vectors first, so that one row per centroid leaves it.
    """

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [[0] * (SIZE + 1) for _ in centroids]
        for batch in batches:
            if batch.num_rows:
                vectors = batch_vectors(batch)
                number, _ = nearest(vectors, centroids)
                for i in np.unique(number):
                    own = vectors[number == i]
                    added = [len(own), *own.sum(axis=0).tolist()]
                    sums[i] = [a + b for a, b in zip(sums[i], added, strict=True)]
        found = [(i, [str(v) for v in s]) for i, s in enumerate(sums) if s[0]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in found], pa.int32()), pa.array([s for _, s in found], pa.list_(pa.string()))],
            ["cluster", "sums"],
        )

    sums = (
        kept.select("vector")
        .mapInArrow(partial_sums, "cluster int, sums array<string>")
        .select("cluster", F.posexplode("sums").alias("at", "part"))
        .groupBy("cluster", "at")
        .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
    )
    total = {(r.cluster, r.at): int(r.total) for r in sums.collect()}
    means = [
        [total[i, at] // total[i, 0] for at in range(1, SIZE + 1)] if (i, 0) in total else old.tolist()
        for i, old in enumerate(centroids)
    ]
    peak = max((abs(v) for mean in means for v in mean), default=0)
    return np.array(means, dtype=np.int64 if peak <= SAFE else object).reshape(-1, SIZE)


def find_centroids(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS) -> np.ndarray:
    """``k`` integer centroids of (vec_id, vector) after ``rounds`` rounds; fewer if there are fewer vectors."""
    kept = vectors.filter(usable(F.col("vector"))).select("vec_id", "vector")
    centroids = first_centroids(kept, k)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(kept, centroids)
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster (from 0) and squared distance of every usable vector of (vec_id, vector).

    Vectors of another length, or with components that are null or not finite, have no row.
    Repeated rows are assigned each. Without centroids there are no rows. A distance beyond
    64 bits is given as the largest long.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and len(centroids):
                number, distance = nearest(batch_vectors(batch), centroids)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("vec_id"),
                        pa.array(number, pa.int32()),
                        pa.array(np.minimum(distance, LARGEST).astype(np.int64)),
                    ],
                    ["vec_id", "cluster", "distance"],
                )

    kept = vectors.filter(usable(F.col("vector"))).select(F.col("vec_id").cast("long").alias("vec_id"), "vector")
    return kept.mapInArrow(run, "vec_id long, cluster int, distance long")


def clustered_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Cluster of every embedding, with how tight its cluster and the whole clustering are."""
    vectors = read_table(spark, source, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    centroids = find_centroids(vectors)
    assigned = materialize(assign(vectors, centroids), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("sum"))
    inertia = {r["cluster"]: int(r["sum"]) for r in sums.collect()}
    whole = min(sum(inertia.values()), LARGEST)
    clusters = [
        (i, min(inertia.get(i, 0), LARGEST), whole, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for i, c in enumerate(centroids.tolist())
    ]
    kinds = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    return assigned.join(F.broadcast(spark.createDataFrame(clusters, kinds)), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
