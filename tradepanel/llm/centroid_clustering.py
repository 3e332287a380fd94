"""Cluster vectors around centroids in whole numbers, so that every run gives the same clusters.

For vectors x and c of n components, with S the sum of the components and
D = sqrt(n * sum of squares - S^2), which is n times their deviation:
n * |x - c|^2 >= (S(x) - S(c))^2 + (D(x) - D(c))^2.  So the search for the
nearest centroid starts at the one whose mean is closest, goes outward in
both directions, stops once the means alone are too far apart, passes over
centroids that the deviations rule out, and measures the others exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.session import materialize, ship_package

CLUSTERS, ROUNDS, COMPONENTS = 16, 3, 64
SCALE = 64  # a component x counts as the integer floor(SCALE * x)
LARGEST = 1 << 21  # components from this size on could overflow a distance
ROUNDING = 1 - 1e-12


class NearestCentroid:
    """Centroids in the order of their means, for the outward search."""

    def __init__(self, centroids: np.ndarray):
        self.number = np.argsort(centroids.sum(1), kind="stable")
        self.points = centroids[self.number]
        self.sums, self.spreads, _ = self._shape(self.points)
        self.measured = 0  # exact distances computed so far

    @staticmethod
    def _shape(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum and D of every vector, and how far rounding may put D off."""
        sums = points.sum(1)
        squares = points.shape[1] * np.einsum("ij,ij->i", points, points).astype(float)
        return sums, np.sqrt(np.maximum(squares - sums.astype(float) ** 2, 0)), np.sqrt(squares) * 1e-7

    def __call__(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest centroid of every vector, the smaller number on a tie, and the squared distance."""
        sums, spreads, slack = self._shape(points)
        right = np.searchsorted(self.sums, sums)
        left = right - 1
        best = np.full(len(points), np.iinfo(np.int64).max)
        number = np.full(len(points), len(self.number))
        last, n = len(self.number) - 1, points.shape[1]
        active = np.arange(len(points))
        while len(active):
            before, after = left[active], right[active]
            below = np.where(before >= 0, sums[active] - self.sums[before], np.inf)
            above = np.where(after <= last, self.sums[np.minimum(after, last)] - sums[active], np.inf)
            gap, downward = np.minimum(below, above), below <= above
            near = gap * gap * ROUNDING <= n * best[active].astype(float) + 1
            near &= np.isfinite(gap)
            active, gap, downward = active[near], gap[near], downward[near]
            at = np.where(downward, before[near], after[near])
            left[active] -= downward
            right[active] += ~downward

            apart = np.maximum(np.abs(spreads[active] - self.spreads[at]) - 2 * slack[active] - 1e-6 * self.spreads[at], 0)
            possible = (gap * gap + apart * apart) * ROUNDING <= n * best[active].astype(float) + 1
            left_at, at = active[possible], at[possible]
            difference = points[left_at] - self.points[at]
            distance = np.einsum("ij,ij->i", difference, difference)
            self.measured += len(at)
            better = (distance < best[left_at]) | ((distance == best[left_at]) & (self.number[at] < number[left_at]))
            best[left_at[better]], number[left_at[better]] = distance[better], self.number[at[better]]
        return number, best


def usable(vector: str, components: int = COMPONENTS) -> Column:
    """Vectors of the right length without a component that is null, not finite, or 2^21 or more in size."""
    whole = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    return F.coalesce((F.size(vector) == components) & whole, F.lit(False))


def _integers(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return np.floor(SCALE * values).astype(np.int64).reshape(len(vectors), -1)


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The k vectors with the smallest SHA-256 of '<seed>:<vec_id>'; those without an id come last."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "embedding").limit(k).select("embedding").toArrow()
    return _integers(rows["embedding"].combine_chunks()) if rows.num_rows else np.zeros((0, 0), np.int64)


def fit(
    vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1, components: int = COMPONENTS
) -> np.ndarray:
    """Centroids after ``rounds`` of k-means, as integers: one row each.

    ``vectors`` has ``vec_id`` and ``embedding``; vectors that are not
    ``usable`` are ignored.  A centroid becomes the mean of its vectors,
    rounded down; one without vectors stays.  Fewer usable vectors than k
    give as many centroids; repeated rows count each time.  Tasks send sums
    only, so the driver sees k rows a round.
    """
    vectors = vectors.select("vec_id", "embedding").where(usable("embedding", components))
    ship_package(vectors.sparkSession)
    centroids = _first_centroids(vectors, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        nearest = NearestCentroid(centroids)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
            for batch in batches:
                points = _integers(batch["embedding"])
                cluster, _ = nearest(points)
                counts += np.bincount(cluster, minlength=len(counts))
                for c in np.unique(cluster):
                    totals[c] += points[cluster == c].sum(0)
            yield pa.record_batch([pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(totals))], names=["cluster", "n", "total"])

        parts = vectors.select("embedding").mapInArrow(add_up, "cluster bigint, n bigint, total array<bigint>")
        sums = [F.sum(F.get("total", F.lit(i))) for i in range(components)]
        for row in parts.groupBy("cluster").agg(F.sum("n"), *sums).collect():
            if row[1]:
                centroids[row[0]] = [total // row[1] for total in row[2:]]
    return centroids


def assign(vectors: DataFrame, centroids: np.ndarray, components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of every usable vector."""
    vectors = vectors.select("vec_id", "embedding").where(usable("embedding", components))
    if not len(centroids):
        return vectors.where("false").selectExpr("vec_id", "0 as cluster", "0L as distance")
    nearest = NearestCentroid(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_integers(batch["embedding"]))
            columns = [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    ship_package(vectors.sparkSession)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {id_type}, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1, components: int = COMPONENTS
) -> DataFrame:
    """Fit centroids and return every usable vector with its cluster and how tight that is.

    Adds to ``assign``: ``cluster_inertia`` and ``inertia``, the distances
    summed over the cluster and over all vectors (null beyond 64 bits), and
    ``centroid_sha256``, a digest of the cluster's centroid.
    """
    centroids = fit(vectors, k, rounds, seed, components)
    assigned = materialize(assign(vectors, centroids, components))
    sizes = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect())
    fits = lambda total: int(total) if total < 1 << 63 else None
    rows = [
        (int(c), fits(total), fits(sum(sizes.values())), hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
        for c, total in sizes.items()
    ]
    schema = "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    facts = vectors.sparkSession.createDataFrame(rows, schema)  # one row per cluster
    return assigned.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
