"""Clusters of vectors against a plain version on whole numbers."""

import hashlib
import math

import numpy as np
import pytest

from indexguard.llm import centroids, jobs

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters=16, rounds=3, size=64):
    """(cluster, distance, cluster inertia, inertia, digest) of each (id, vector)."""
    whole = {
        key: tuple(math.floor(64 * float(x)) for x in vector)
        for key, vector in rows
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector)
    }
    order = sorted(whole, key=lambda key: hashlib.sha256(f"1:{key}".encode()).hexdigest())
    centres = [whole[key] for key in order[:clusters]]

    def assigned():
        apart = {key: [sum((a - b) ** 2 for a, b in zip(own, c, strict=True)) for c in centres] for key, own in whole.items()}
        return {key: (min(range(len(centres)), key=lambda k: (far[k], k)), min(far)) for key, far in apart.items()}

    for _ in range(rounds):
        found = assigned()
        for k in range(len(centres)):
            own = [whole[key] for key, (cluster, _) in found.items() if cluster == k]
            if own:
                centres[k] = tuple(sum(xs) // len(own) for xs in zip(*own, strict=True))
    found = assigned()
    inertia = [sum(far for cluster, far in found.values() if cluster == k) for k in range(len(centres))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {key: (k, far, inertia[k], sum(inertia), digests[k]) for key, (k, far) in found.items()}


def by_id(found):
    return {r.vec_id: tuple(r[1:]) for r in found.collect()}


def test_clusters_match_the_plain_version(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    assert by_id(jobs.vector_clusters(spark, sf001)) == plain_clusters(rows)


def test_odd_vectors(spark):
    """Vectors with nulls, ties, repeats and huge numbers, and a column whose name clashes."""
    good = [[float((k * j) % 5 - 2) / 4 for j in range(64)] for k in range(30)]
    rows = [(k, own, "x") for k, own in enumerate(good + good[:10])]
    bad = [None, [], [0.5] * 63, [0.5] * 65, [None] + [0.5] * 63, [math.nan] + [0.5] * 63, [math.inf] + [0.5] * 63]
    found = centroids.clustered(spark.createDataFrame(rows + [(100 + k, v, None) for k, v in enumerate(bad)], SCHEMA))
    assert by_id(found) == plain_clusters([(k, v) for k, v, _ in rows])
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    assert centroids.clustered(spark.createDataFrame([], SCHEMA)).collect() == []
    few = centroids.clustered(spark.createDataFrame([(1, good[1], ""), (1, good[1], ""), (None, good[2], "")], SCHEMA))
    assert sorted(r.distance for r in few.collect()) == [0, 0, 0]
    huge = centroids.clustered(spark.createDataFrame([(k, [3e38 * (-1) ** k] * 64, "") for k in range(50)], SCHEMA), clusters=1)
    assert {r.inertia for r in huge.collect()} == {None} and huge.count() == 50


@pytest.mark.parametrize("seed", range(5))
def test_search_finds_the_nearest_and_the_first_of_ties(seed):
    rng = np.random.default_rng(seed)
    centres, vectors = rng.integers(-2, 3, (20, 4)), rng.integers(-3, 4, (500, 4))
    best, distance = centroids.Orchard(centres).nearest(vectors)
    apart = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()
