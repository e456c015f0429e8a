"""Centroid clustering against distances to all centroids. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from roomwise.llm import centroids

KINDS = "vec_id bigint, vector array<float>, cluster string, distance string"


def rows():
    random = np.random.default_rng(3)
    middle = random.normal(size=(5, 64))
    out = [(i, (middle[i % 5] + random.normal(size=64) / 3).tolist()) for i in range(300)]
    out += [(1000 + i, out[7][1]) for i in range(200)] + [out[3], out[3], (None, out[4][1])]
    odd = [None, [], [0.5] * 63, [0.5] * 65, [0.5] * 63 + [None], [0.5] * 63 + [math.nan], [math.inf] * 64]
    return out + [(2000 + i, v) for i, v in enumerate(odd)]


def usable(rows):
    fine = [(i, v) for i, v in rows if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v in fine]


def plain_clusters(rows, k=16, rounds=3):
    """The same clustering by Python's integers, every distance in full."""

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(middles))

    kept = usable(rows)
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    middles = [v for _, v in order[:k]]
    for _ in range(rounds):
        own = [[] for _ in middles]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        middles = [[sum(x) // len(x) for x in zip(*o, strict=True)] if o else m for o, m in zip(own, middles, strict=True)]
    return [(i, *reversed(nearest(v))) for i, v in kept], middles


def frame(spark, rows):
    return spark.createDataFrame([(*r, "clash", None) for r in rows], KINDS)


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_equals_all_distances(spark):
    vectors = frame(spark, rows())
    found = centroids.find_centroids(vectors)
    assigned, middles = plain_clusters(rows())
    assert found.tolist() == middles
    assert by_id(tuple(r) for r in centroids.assign(vectors, found).collect()) == by_id(assigned)


def test_fewer_vectors_than_centroids_and_none(spark):
    few = rows()[:3]
    found = centroids.find_centroids(frame(spark, few))
    assert found.tolist() == plain_clusters(few)[1]
    none = frame(spark, few).limit(0)
    found = centroids.find_centroids(none)
    assert len(found) == 0
    assert centroids.assign(frame(spark, few), found).collect() == []


def test_very_large_components_stay_exact(spark):
    large = [(i, [x * 1e9 for x in v]) for i, v in rows()[:40]]
    assigned, _ = plain_clusters(large, k=4)
    vectors = frame(spark, large)
    found = centroids.assign(vectors, centroids.find_centroids(vectors, k=4)).collect()
    assert by_id((r.vec_id, r.cluster, r.distance) for r in found) == by_id(
        (i, c, min(d, centroids.LARGEST)) for i, c, d in assigned
    )


@pytest.mark.parametrize("ties", [1, 2, 16])
def test_ties_go_to_the_smaller_number(ties):
    x = np.arange(64)[None]
    number, distance = centroids.nearest(x, np.repeat(x + 1, ties, axis=0))
    assert (number.tolist(), distance.tolist()) == ([0], [64])


def test_coefficients_run_from_coarse_to_fine():
    signs = centroids.coefficients(np.eye(64, dtype=int))
    assert (signs @ signs.T == 64 * np.eye(64)).all()
    assert (np.diff(signs, axis=0) != 0).sum(axis=0).tolist() == list(range(64))
