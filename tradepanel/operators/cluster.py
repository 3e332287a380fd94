"""Shape clustering of item price series under dynamic time warping.

Series are one row per item (a time-ordered array of scaled prices, bounded
by the history span).  The DTW dynamic programme has no built-in Spark
expression, so it runs in Arrow-batched ``mapInPandas`` tasks over the
series rows, each task vectorising a whole batch against the centroids.
Only the k centroids (k arrays) ever reach the driver; members never do.
Barycenter updates emit per-partition partial sums, which a ``groupBy`` on
(cluster, position) adds up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.functions import dtw
from tradepanel.functions.measures import sample_key
from tradepanel.session import materialize, ship_package

N_CLUSTERS = 5  # clusters of the shape study
MAX_ITER = 5  # assign/update rounds of k-means
BARYCENTER_PASSES = 5  # barycenter averaging passes per update
SEED = 42  # seed of the reproducible choices
MEMBERS_PER_CLUSTER = 7  # members shown per cluster

ASSIGN_SCHEMA = "item_id bigint, cluster int, distance double"
SUMS_SCHEMA = "cluster int, position int, total double, n double"
ROUND_SCHEMA = "item_id bigint, name string, values array<double>, cluster int, distance double, moved boolean"


def series_arrays(scaled: DataFrame, value: str = "price_scaled") -> DataFrame:
    """One row per item: its non-null ``value`` in time order (lengths may differ)."""
    points = scaled.where(F.col(value).isNotNull())
    ordered = F.sort_array(F.collect_list(F.struct("datetime", F.col(value).alias("v"))))
    return points.groupBy("item_id", "name").agg(ordered.alias("_pts")).select(
        "item_id", "name", F.transform("_pts", lambda p: p["v"]).alias("values")
    )


def spread(series: DataFrame) -> DataFrame:
    """Spread series rows over all task slots: DTW work is CPU-heavy per row.

    An explicit partition count is kept by adaptive execution, which would
    otherwise merge these few small rows into a single task.
    """
    ship_package(series.sparkSession)
    return series.repartition(series.sparkSession.sparkContext.defaultParallelism)


def _arrays(values) -> list[np.ndarray]:
    return [np.asarray(v, dtype=np.float64) for v in values]


def _assigner(centroids: list[np.ndarray]):
    def assign(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            best, distance, _ = dtw.nearest(_arrays(pdf["values"]), centroids)
            yield pd.DataFrame(
                {
                    "item_id": pdf["item_id"].astype("int64"),
                    "cluster": best.astype("int32"),
                    "distance": distance,
                }
            )

    return assign


def _centroid_list(centroids: DataFrame) -> list[np.ndarray]:
    """The k centroid arrays ordered by cluster (k rows reach the driver)."""
    rows = centroids.orderBy("cluster").collect()
    return [np.asarray(r["values"], dtype=np.float64) for r in rows]


def assign_to(series: DataFrame, centroids: list[np.ndarray]) -> DataFrame:
    """Nearest centroid and its DTW distance for every series."""
    return series.select("item_id", "values").mapInPandas(_assigner(centroids), ASSIGN_SCHEMA)


def standin_centroids(series: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """The series of the k smallest item ids as clusters 0 .. k-1."""
    first = series.orderBy("item_id").limit(k)
    return first.select(
        (F.row_number().over(Window.orderBy("item_id")) - 1).cast("int").alias("cluster"), "values"
    )


def dtw_assign(series: DataFrame, centroids: DataFrame | None = None) -> DataFrame:
    """Label every series with its nearest centroid (default: the stand-in centroids)."""
    centroids = standin_centroids(series) if centroids is None else centroids
    return assign_to(spread(series), _centroid_list(centroids))


def dtw_distance_to_item(series: DataFrame, item_id: int) -> DataFrame:
    """DTW distance from every item's series to the series of ``item_id``."""
    target = series.where(F.col("item_id") == F.lit(int(item_id))).select("values").limit(1).collect()
    if not target:
        return series.sparkSession.createDataFrame([], "item_id bigint, dtw double")
    y = np.asarray(target[0]["values"], dtype=np.float64)

    def distances(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            yield pd.DataFrame({"item_id": pdf["item_id"].astype("int64"), "dtw": dtw.dtw_distances(_arrays(pdf["values"]), y)})

    return spread(series).select("item_id", "values").mapInPandas(distances, "item_id bigint, dtw double")


ALIGN_BATCH = 128  # most members aligned together
ALIGN_BYTES = 256 << 20  # budget of the costs kept for a batch, at most one byte per cell of a matrix of diagonals


def align_batch(length: int) -> int:
    """Members aligned together to a centroid of ``length`` points, within ALIGN_BYTES.

    A member's costs are kept for some of its 2 x length diagonals, in less
    than one byte for every cell of all of them, so long histories align
    fewer members at once (at least one).
    """
    return max(1, min(ALIGN_BATCH, ALIGN_BYTES // max(1, (2 * length + 1) * (length + 1))))


def _summer(centroids: list[np.ndarray]):
    """Per (cluster, centroid point): sums and counts of the member values aligned to it, per task.

    The task aligns its members in batches whatever their clusters; a
    flat index (cluster offset + point) collects the sums of all clusters.
    """
    offsets = np.cumsum([0] + [len(c) for c in centroids])
    slots = int(offsets[-1])
    step = align_batch(max((len(c) for c in centroids), default=0))

    def partial_sums(batches):
        sums, counts = np.zeros(slots), np.zeros(slots)
        for pdf in batches:
            clusters = pdf["cluster"].to_numpy(dtype=np.int64)
            values = _arrays(pdf["values"])
            for at in range(0, len(values), step):
                mine = clusters[at : at + step]
                owner, point, value = dtw.aligned_points([centroids[c] for c in mine], values[at : at + step])
                flat = offsets[mine[owner]] + point
                sums += np.bincount(flat, weights=value, minlength=slots)
                counts += np.bincount(flat, minlength=slots)
        for cluster in range(len(centroids)):
            lo, hi = offsets[cluster], offsets[cluster + 1]
            used = np.nonzero(counts[lo:hi])[0]
            if len(used):
                yield pd.DataFrame(
                    {"cluster": np.int32(cluster), "position": used.astype("int32"), "total": sums[lo:hi][used], "n": counts[lo:hi][used]}
                )

    return partial_sums


def barycenter_update(
    members: DataFrame, centroids: list[np.ndarray], passes: int = BARYCENTER_PASSES, tol: float = 0.0
) -> list[np.ndarray]:
    """Refine centroids by up to ``passes`` rounds of DTW barycenter averaging.

    Stops early once no centroid point moves by more than ``tol``; with the
    default 0 that is only when a pass changed nothing, whose repeats would
    change nothing either, so the result equals that of all passes.

    ``members`` has item_id, cluster and values, spread over the task slots
    (see ``spread``) and best checkpointed.  Each round aligns every
    member to its centroid in parallel, adds the aligned values per
    (cluster, position) with a ``groupBy``, and brings back k arrays.  A
    centroid without members stays as it is; lengths never change.
    """
    current = [c.copy() for c in centroids]
    for _ in range(passes):
        sums = members.select("cluster", "values").mapInPandas(_summer(current), SUMS_SCHEMA)
        totals = sums.groupBy("cluster", "position").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        updated = [c.copy() for c in current]
        for r in totals.collect():
            updated[r["cluster"]][r["position"]] = r["total"] / r["n"]
        moved = max((float(np.max(np.abs(u - c))) for u, c in zip(updated, current) if len(c)), default=0.0)
        current = updated
        if moved <= tol:
            break
    return current


def centroid_rows(spark, centroids: list[np.ndarray]) -> DataFrame:
    """Centroids as rows (cluster, position, value)."""
    rows = [(c, p, float(v)) for c, arr in enumerate(centroids) for p, v in enumerate(arr)]
    return spark.createDataFrame(rows, "cluster int, position int, value double")


def dba_centroids(series: DataFrame, passes: int = BARYCENTER_PASSES) -> DataFrame:
    """Stand-in centroids refined by barycenter averaging over their fixed members."""
    start = _centroid_list(standin_centroids(series))
    unlabelled = spread(series.select("item_id", "name", "values")).withColumn("cluster", F.lit(None).cast("int"))
    members = materialize(unlabelled.mapInPandas(_relabeler(start), ROUND_SCHEMA))
    return centroid_rows(series.sparkSession, barycenter_update(members, start, passes))


def _uniform(seed: int, round_no: int) -> F.Column:
    """A reproducible uniform (0, 1) draw per item for one seeding round."""
    h = F.xxhash64(F.lit(seed), F.lit(round_no), F.col("item_id"))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def kmeans_plus_plus(series: DataFrame, k: int, seed: int = SEED) -> list[np.ndarray]:
    """k-means++ seeds under DTW, drawn reproducibly and without collecting the series.

    The first seed is the item first in the seeded hash order; each next one
    is drawn with probability proportional to the squared distance to the
    nearest seed so far, by an exponential race (the smallest
    -ln(u) / weight wins), a top-1 over all items.  A round measures the
    newest seed only and keeps the distances to it for the later ones.
    """
    first = series.orderBy(sample_key(F.col("item_id"), seed), "item_id").select("values").limit(1).collect()
    if not first:
        return []
    seeds = [np.asarray(first[0]["values"], dtype=np.float64)]
    measured = None
    for round_no in range(1, k):
        latest = materialize(assign_to(series, seeds[-1:]).select("item_id", "distance"))
        measured = measured.union(latest) if measured else latest
        nearest = measured.groupBy("item_id").agg(F.min("distance").alias("distance"))
        nearest = nearest.withColumn("_w", F.col("distance") * F.col("distance"))
        race = F.when(F.col("_w") > 0, -F.log(_uniform(seed, round_no)) / F.col("_w"))
        chosen = (
            nearest.withColumn("_key", race)
            .where(F.col("_key").isNotNull())
            .orderBy("_key", "item_id")
            .limit(1)
            .join(series.select("item_id", "values"), "item_id")
            .collect()
        )
        if not chosen:  # every series equals a seed already
            break
        seeds.append(np.asarray(chosen[0]["values"], dtype=np.float64))
    return seeds


def _relabeler(centroids: list[np.ndarray]):
    """Nearest centroid per series, carried with the series and whether its label changed."""

    def relabel(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            before = pd.to_numeric(pdf["cluster"], errors="coerce").to_numpy(dtype=np.float64)
            best, distance, _ = dtw.nearest(_arrays(pdf["values"]), centroids, before)
            yield pd.DataFrame(
                {
                    "item_id": pdf["item_id"].astype("int64"),
                    "name": pdf["name"],
                    "values": pdf["values"],
                    "cluster": best.astype("int32"),
                    "distance": distance,
                    "moved": np.isnan(before) | (before != best),
                }
            )

    return relabel


def fit_dtw_kmeans(
    series: DataFrame,
    k: int = N_CLUSTERS,
    max_iter: int = MAX_ITER,
    passes: int = BARYCENTER_PASSES,
    seed: int = SEED,
) -> tuple[DataFrame, list[np.ndarray]]:
    """k-means under DTW with barycenter centroids: one cluster label per item, and the centroids.

    Rounds of (assign, barycenter update) stop early when no label changes.
    A cluster left empty is re-seeded with the series farthest from its
    centroid.

    Each round relabels the series where they lie: the task that finds a
    series' nearest centroid also emits the series and whether its label
    moved, and that result is checkpointed once.  The barycenter passes read
    it as is, so a round needs no join and no repartition; one aggregate of
    k rows gives the cluster sizes and the number of moved labels.
    """
    data = materialize(spread(series.select("item_id", "name", "values"))).withColumn(
        "cluster", F.lit(None).cast("int")
    )
    centroids = kmeans_plus_plus(data, k, seed)
    final = None
    for round_no in range(max_iter):
        labelled = materialize(data.mapInPandas(_relabeler(centroids), ROUND_SCHEMA))
        stats = labelled.groupBy("cluster").agg(F.sum(F.col("moved").cast("long")).alias("moved")).collect()
        sizes = {r["cluster"] for r in stats}
        empty = [c for c in range(len(centroids)) if c not in sizes]
        far = labelled.orderBy(F.desc("distance"), "item_id").select("values").limit(len(empty)).collect() if empty else []
        for c, row in zip(empty, far):  # a series of its own for each
            centroids[c] = np.asarray(row["values"], dtype=np.float64)
        if round_no > 0 and sum(r["moved"] for r in stats) == 0:
            final = None if empty else labelled
            break
        centroids = barycenter_update(labelled, centroids, passes)
        data = labelled.select("item_id", "name", "values", "cluster")
    if final is None:
        final = data.select("item_id", "name", "values", "cluster").mapInPandas(_relabeler(centroids), ROUND_SCHEMA)
    return final.select("item_id", "name", "cluster", "distance"), centroids


def dtw_kmeans(series: DataFrame, k: int = N_CLUSTERS) -> DataFrame:
    """The cluster of every item, by ``fit_dtw_kmeans``."""
    return fit_dtw_kmeans(series, k)[0]


def centroid_distances(spark: SparkSession, centroids: list[np.ndarray]) -> DataFrame:
    """DTW distance between every two of the few centroids of a clustering."""
    rows = [
        (a, b, float(dtw.dtw_distances([centroids[a]], centroids[b])[0]), centroids[a].tolist(), centroids[b].tolist())
        for a in range(len(centroids)) for b in range(a + 1, len(centroids))
    ]
    columns = "cluster_a int, cluster_b int, distance double, centroid_a array<double>, centroid_b array<double>"
    return spark.createDataFrame(rows, columns)


def cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Items per cluster, largest first."""
    return assignment.groupBy("cluster").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), "cluster")


def sample_per_cluster(assignment: DataFrame, n: int = MEMBERS_PER_CLUSTER, seed: int = SEED) -> DataFrame:
    """Up to ``n`` members per cluster, first in the seeded hash order.

    A two-stage top-n: first within (cluster, hash slice) groups, then over
    the at most n x slices survivors per cluster, so a large cluster never
    lands in a single task.
    """
    slices = 64
    key = sample_key(F.col("item_id"), seed)
    ranked = assignment.select("item_id", "cluster", key.alias("_key"), F.pmod(F.xxhash64("item_id"), F.lit(slices)).alias("_slice"))
    local = ranked.withColumn(
        "_r", F.row_number().over(Window.partitionBy("cluster", "_slice").orderBy("_key", "item_id"))
    ).where(F.col("_r") <= n)
    final = local.withColumn("_r", F.row_number().over(Window.partitionBy("cluster").orderBy("_key", "item_id")))
    return final.where(F.col("_r") <= n).select("item_id", "cluster")


def cluster_series(scaled: DataFrame, sampled: DataFrame, cluster: int | None = None) -> DataFrame:
    """Scaled series of the sampled members, labelled with their cluster (joined on item_id)."""
    chosen = sampled if cluster is None else sampled.where(F.col("cluster") == F.lit(int(cluster)))
    return scaled.join(F.broadcast(chosen.select("item_id", "cluster")), "item_id").select(
        "item_id", "name", "datetime", "price_scaled", "cluster"
    )
