"""Clusters of vectors around centroids, by Orchard's search.

Vectors are rounded down to whole numbers, so that sums, means and distances are exact and
a rerun gives the same clusters on any number of machines. Each round is one scan: every task
finds the nearest centroid of its vectors and hands on one sum per centroid, so a cluster that
holds most vectors costs no more than others and no vector is shuffled.

For each centroid there is a list of all centroids by their distance from it. A vector walks
down the list of the best centroid so far and jumps to another list as soon as it meets a
closer one. It ends where the list is more than twice as far away as that best centroid: none
beyond can be closer, or as close.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
SEED = 1
LARGEST_LONG = 2**63 - 1

ASSIGNED = "vec_id long, cluster int, distance long"


def whole_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = COMPONENTS, scale: int = SCALE
) -> DataFrame:
    """``vec_id`` and ``whole``, the components times ``scale``, rounded down, of each vector that
    has the right number of components and none that is null, infinite or not a number.

    Components are held within the range in which every squared distance fits a long, which is
    134 million for 64 components.
    """
    vector = F.col(vector_column).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    largest = math.isqrt(2**62 // components) // 2
    bounded = F.transform(vector, lambda x: F.greatest(F.least(F.floor(x * scale), F.lit(largest)), F.lit(-largest)))
    return vectors.where((F.size(vector) == components) & finite).select(F.col(id_column).cast("long").alias("vec_id"), bounded.alias("whole"))


def first_centroids(whole: DataFrame, clusters: int = CLUSTERS, seed: int = SEED) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    return np.array([r.whole for r in whole.orderBy(digest.asc_nulls_last(), "whole").limit(clusters).collect()], np.int64)


class Orchard:
    """Centroids with each one's list of all centroids by distance."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        apart = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        self.lists = np.argsort(apart, axis=1, kind="stable")
        # A quarter of each squared distance, rounded up: more than d only where the distance is over twice that of d.
        self.quarters = (np.take_along_axis(apart, self.lists, axis=1) + 3) // 4

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first of several, and the squared distance to it."""
        best = np.zeros(len(vectors), np.int64)
        distance = ((vectors - self.centroids[0]) ** 2).sum(axis=1)
        visited = np.zeros((len(vectors), len(self.centroids)), bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        walking = np.arange(len(vectors))
        while len(walking):
            at = best[walking], place[walking]
            going = self.quarters[at] <= distance[walking]
            walking, met = walking[going], self.lists[at][going]
            place[walking] += 1
            new = ~visited[walking, met]
            asking, met = walking[new], met[new]
            visited[asking, met] = True
            found = ((vectors[asking] - self.centroids[met]) ** 2).sum(axis=1)
            closer = (found < distance[asking]) | ((found == distance[asking]) & (met < best[asking]))
            jumping = asking[closer]
            best[jumping], distance[jumping], place[jumping] = met[closer], found[closer], 0
            walking = walking[place[walking] < len(self.centroids)]
        return best, distance


def matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def cluster_sums(whole: DataFrame, centroids: np.ndarray) -> list[tuple[int, int, list[int]]]:
    """For each centroid: how many vectors are nearest to it, the sum of their squared distances
    and the sum of each component. Every task hands on one number for each of these."""
    clusters, components = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        for batch in batches:
            sums = np.zeros((clusters, components + 3), np.int64)
            if batch.num_rows:
                vectors = matrix(batch.column(0))
                best, distance = orchard.nearest(vectors)
                for k in np.unique(best):
                    own = best == k
                    # The sum of distances can outgrow a long, so their halves are summed apart.
                    halves = (distance[own] >> 32).sum(), (distance[own] & 0xFFFFFFFF).sum()
                    sums[k] = [own.sum(), *halves, *vectors[own].sum(axis=0)]
            cells = np.indices(sums.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([*map(pa.array, cells), pa.array(sums.ravel())], names=["cluster", "place", "sum"])

    parts = whole.select("whole").mapInArrow(run, "cluster long, place long, sum long")
    totals = parts.groupBy("cluster", "place").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).collect()
    found = {(r.cluster, r.place): int(r.sum) for r in totals}
    rows = [[found.get((k, place), 0) for place in range(components + 3)] for k in range(clusters)]
    return [(count, (high << 32) + low, own) for count, high, low, *own in rows]


def clustered(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    components: int = COMPONENTS,
    scale: int = SCALE,
    seed: int = SEED,
) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, ``distance`` (squared, of whole-number
    components), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all vectors; null where a sum outgrows a long) and ``centroid_sha256`` (of the centroid's
    components in decimal, joined by commas).

    Vectors that are null, of another length or not finite are left out (see ``whole_vectors``).
    Of equally near centroids the first counts. A centroid without vectors stays where it is. With fewer vectors
    than ``clusters`` each starts a cluster. Repeated rows are each assigned. An empty table
    gives no rows. Only the centroids and their sums come to the driver.
    """
    whole = whole_vectors(vectors, id_column, vector_column, components, scale)
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"{ASSIGNED}, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        sums = cluster_sums(whole, centroids)
        means = [[s // count for s in own] if count else old for (count, _, own), old in zip(sums, centroids.tolist(), strict=True)]
        centroids = np.array(means, np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orchard = Orchard(centroids)
        for batch in batches:
            if batch.num_rows:
                best, distance = orchard.nearest(matrix(batch.column(1)))
                found = [batch.column(0), pa.array(best, pa.int32()), pa.array(distance)]
                yield pa.RecordBatch.from_arrays(found, names=["vec_id", "cluster", "distance"])

    inertias = [distance for _, distance, _ in cluster_sums(whole, centroids)]
    digests = [hashlib.sha256(",".join(map(str, own)).encode()).hexdigest() for own in centroids.tolist()]

    def whole_long(number: int) -> F.Column:
        return F.lit(number if number <= LARGEST_LONG else None).cast("long")

    return whole.mapInArrow(run, ASSIGNED).select(
        "vec_id", "cluster", "distance",
        F.get(F.array(*map(whole_long, inertias)), F.col("cluster")).alias("cluster_inertia"),
        whole_long(sum(inertias)).alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"),
    )
