"""Cluster vectors around centroids, finding each vector's nearest by Orchard's search.

Every centroid has a list of the others, nearest first.  A vector walks the list of the closest
centroid found so far and jumps to another's list as soon as that one is closer.  No centroid is
measured twice, and the walk ends at the first one strictly more than twice as far from the current
centroid as the vector is: by the triangle inequality nothing later can be closer, or as close.

All arithmetic is on whole numbers, so the result doesn't depend on how the vectors are divided.
Vectors that can't be measured are left out (see ``whole_vectors``).  Repeated rows count once each
and share a cluster.  With fewer vectors than centroids asked for, each vector starts one.  A null id
starts a centroid only when too few others exist.  An empty table gives no rows.  Columns other than
``vec_id`` and ``embedding`` are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.storage import read_table
from shelfcast.llm.vectors import as_matrix, squared, whole_vectors
from shelfcast.session import write_table

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
SEED = 2
VECTORS_AT_ONCE = 8192


class NearestCentroid:
    """Orchard's search over a fixed set of centroids; equal distances go to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        between = squared(centroids[:, None] - centroids[None])
        self.centroids = centroids
        self.others = np.argsort(between, axis=1, kind="stable")
        self.reach = np.take_along_axis(between, self.others, 1)

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(number, squared distance) of the nearest centroid of each vector."""
        count, size = len(vectors), len(self.centroids)
        best, place = np.zeros(count, np.int64), np.zeros(count, np.int64)
        distance = squared(vectors - self.centroids[0])
        visited = np.zeros((count, size), bool)
        visited[:, 0] = True
        walking = np.arange(count)
        while len(walking):
            at = best[walking], place[walking]
            near = self.reach[at] <= 4 * distance[walking]
            walking, other = walking[near], self.others[at][near]
            place[walking] += 1
            new = ~visited[walking, other]
            rows, other = walking[new], other[new]
            visited[rows, other] = True
            found = squared(vectors[rows] - self.centroids[other])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (other < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = other[closer], found[closer], 0
            walking = walking[place[walking] < size]
        return best, distance


def _slices(batches, column: int, dimensions: int):
    for batch in batches:
        for first in range(0, batch.num_rows, VECTORS_AT_ONCE):
            part = batch.slice(first, VECTORS_AT_ONCE)
            yield part, as_matrix(part.column(column), dimensions)


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").collect()
    return np.array([r.vector for r in rows], np.int64)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean, rounded down, of the vectors nearest to it; unused ones stay.

    Each task adds up its own vectors, so only sums per task and centroid are shuffled and one number
    per centroid and component reaches the Spark driver.
    """
    size, dimensions = centroids.shape

    def add_up(batches):
        nearest = NearestCentroid(centroids)
        sums, counts = np.zeros((size, dimensions), np.int64), np.zeros(size, np.int64)
        for _, matrix in _slices(batches, 0, dimensions):
            cluster, _ = nearest(matrix)
            np.add.at(sums, cluster, matrix)
            counts += np.bincount(cluster, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    added = (vectors.select("vector").mapInArrow(add_up, "cluster bigint, n bigint, sums array<bigint>")
             .select("cluster", "n", F.posexplode("sums").alias("component", "part"))
             .groupBy("cluster", "component")
             .agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    moved = centroids.copy()
    for row in added.collect():
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(table: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every vector that can be measured, and the final centroids."""
    vectors = write_table(whole_vectors(table, dimensions), "whole-vectors")
    centroids = first_centroids(vectors, count, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)

    def assign(batches):
        nearest = NearestCentroid(centroids)
        for part, matrix in _slices(batches, 1, dimensions):
            cluster, distance = nearest(matrix)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(cluster.astype("i4")), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(assign, f"vec_id {id_type}, cluster int, distance bigint"), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster and squared distance, how tight the clusters are, and a digest of each centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = write_table(assigned, "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(centroids.tolist())]
    clusters = (assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
                .join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster"))
    whole = assigned.agg(F.sum("distance")).scalar()
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", whole.alias("inertia"), "centroid_sha256"))
