"""DTW kernels against a brute-force recurrence, and clustering on planted shapes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tradepanel.functions import dtw
from tradepanel.operators import cluster


def brute_force(x, y) -> float:
    n, m = len(x), len(y)
    d = np.full((n + 1, m + 1), np.inf)
    d[0, 0] = 0.0
    for i in range(1, n + 1):
        for j in range(1, m + 1):
            d[i, j] = (x[i - 1] - y[j - 1]) ** 2 + min(d[i - 1, j], d[i, j - 1], d[i - 1, j - 1])
    return float(np.sqrt(d[n, m]))


series = st.lists(st.floats(-1e3, 1e3, allow_nan=False), min_size=1, max_size=12)


@settings(max_examples=60, deadline=None)
@given(xs=st.lists(series, min_size=1, max_size=5), y=series)
def test_batch_distances_match_the_recurrence(xs, y):
    got = dtw.dtw_distances([np.array(x) for x in xs], np.array(y))
    assert got == pytest.approx([brute_force(x, y) for x in xs], rel=1e-9, abs=1e-9)


@settings(max_examples=40, deadline=None)
@given(x=series, y=series)
def test_distance_is_symmetric_and_zero_on_itself(x, y):
    assert dtw.dtw_distance(x, y) == pytest.approx(dtw.dtw_distance(y, x), rel=1e-9, abs=1e-9)
    assert dtw.dtw_distance(x, x) == 0.0


def test_hand_computed_distances():
    assert dtw.dtw_distance([0, 1, 2], [0, 0, 1, 2]) == 0.0
    assert dtw.dtw_distance([0, 0], [3, 4]) == 5.0


@settings(max_examples=40, deadline=None)
@given(x=series, y=series)
def test_warping_path_is_optimal_and_monotone(x, y):
    path = dtw.warping_path(np.array(x), np.array(y))
    assert path[0] == (0, 0) and path[-1] == (len(x) - 1, len(y) - 1)
    for (i0, j0), (i1, j1) in zip(path, path[1:]):
        assert (i1 - i0, j1 - j0) in {(1, 1), (1, 0), (0, 1)}
    cost = sum((x[i] - y[j]) ** 2 for i, j in path)
    assert np.sqrt(cost) == pytest.approx(brute_force(x, y), rel=1e-9, abs=1e-9)


def test_barycenter_of_two_members():
    s1, n1 = dtw.barycenter_sums(np.array([0.0, 10.0]), np.array([0.0, 10.0]))
    s2, n2 = dtw.barycenter_sums(np.array([0.0, 10.0]), np.array([2.0, 12.0]))
    assert list((s1 + s2) / (n1 + n2)) == [1.0, 11.0]


small_ints = st.lists(st.integers(0, 2).map(float), min_size=1, max_size=8)


@settings(max_examples=80, deadline=None)
@given(centroid=small_ints, members=st.lists(small_ints, min_size=1, max_size=5))
def test_batched_barycenter_sums_equal_the_sum_over_members(centroid, members):
    # Values from {0, 1, 2} make ties between steps common.
    c = np.array(centroid)
    sums, counts = np.zeros(len(c)), np.zeros(len(c))
    for m in members:
        s, n = dtw.barycenter_sums(c, np.array(m))
        sums, counts = sums + s, counts + n
    got_sums, got_counts = dtw.batch_barycenter_sums(c, [np.array(m) for m in members])
    assert list(got_counts) == list(counts)
    assert got_sums == pytest.approx(sums, abs=1e-12)


@settings(max_examples=60, deadline=None)
@given(pairs=st.lists(st.tuples(st.lists(st.integers(0, 2).map(float), max_size=7), small_ints), min_size=1, max_size=5))
def test_aligned_points_follow_each_pairs_warping_path(pairs):
    # Each pair has its own x, as members of different clusters do; an empty x has no path.
    xs = [np.array(x) for x, _ in pairs]
    ys = [np.array(y) for _, y in pairs]
    owner, point, value = dtw.aligned_points(xs, ys)
    expected = [
        (b, i, float(ys[b][j])) for b in range(len(pairs)) if len(xs[b]) for i, j in dtw.warping_path(xs[b], ys[b])
    ]
    assert sorted(zip(owner.tolist(), point.tolist(), value.tolist())) == sorted(expected)


def test_distances_in_memory_bounded_chunks_are_unchanged(monkeypatch):
    rng = np.random.default_rng(3)
    xs = [rng.standard_normal(int(k)) for k in rng.integers(0, 25, 40)]
    y = rng.standard_normal(17)
    whole = dtw.dtw_distances(xs, y)
    monkeypatch.setattr(dtw, "DISTANCE_BYTES", 40 * 26 * 3)  # three rows per chunk
    assert np.array_equal(dtw.dtw_distances(xs, y), whole)


def test_paths_cross_kept_diagonals_and_batches_unchanged(monkeypatch):
    rng = np.random.default_rng(5)
    xs, ys = ([rng.integers(0, 4, int(k)).astype(float) for k in rng.integers(1, 150, 30)] for _ in range(2))
    monkeypatch.setattr(dtw, "DISTANCE_BYTES", 40 * 150 * 7)  # about seven pairs per batch
    found = sorted(zip(*(a.tolist() for a in dtw.aligned_points(xs, ys))))
    assert found == sorted((b, i, ys[b][j]) for b in range(30) for i, j in dtw.warping_path(xs[b], ys[b]))


def test_distances_of_many_series_need_a_few_megabytes():
    """Batches that leave the processor's cache made every distance slower the more series a task had."""
    xs = [np.linspace(0, i, 100) for i in range(8_000)]
    tracemalloc.start()
    dtw.dtw_distances(xs, np.linspace(0, 5, 10))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 << 20


def test_few_long_series_are_aligned_without_spare_columns():
    assert [dtw._columns(pairs) for pairs in (1, 7, 9, 61, 64)] == [1, 8, 9, 64, 64]


def test_alignment_batches_shrink_with_the_history():
    assert cluster.align_batch(800) == cluster.ALIGN_BATCH
    assert cluster.align_batch(20_000) == 1
    assert cluster.align_batch(3_000) * (2 * 3_000 + 1) * 3_001 <= cluster.ALIGN_BYTES


def _planted(spark, n_each=6, length=40):
    """Shifted copies of a peak and of a trough (invented shapes)."""
    t = np.arange(length)
    rows = []
    for k in range(n_each):
        peak = np.exp(-((t - 10 - k) ** 2) / 8.0)
        rows.append((k, f"peak {k}", [float(v) for v in peak]))
        rows.append((100 + k, f"trough {k}", [float(-v) for v in peak]))
    return spark.createDataFrame(rows, "item_id bigint, name string, values array<double>")


def test_kmeans_recovers_planted_clusters(spark):
    labels = {r["item_id"]: r["cluster"] for r in cluster.dtw_kmeans(_planted(spark), k=2).collect()}
    peaks = {labels[k] for k in range(6)}
    troughs = {labels[100 + k] for k in range(6)}
    assert len(peaks) == 1 and len(troughs) == 1 and peaks != troughs


def test_assignment_matches_brute_force_and_breaks_ties_low(spark):
    data = _planted(spark)
    got = {r["item_id"]: (r["cluster"], r["distance"]) for r in cluster.dtw_assign(data).collect()}
    rows = data.orderBy("item_id").collect()
    centroids = [np.array(r["values"]) for r in rows[:5]]
    for r in rows:
        d = [brute_force(np.array(r["values"]), c) for c in centroids]
        assert got[r["item_id"]][0] == int(np.argmin(d))
        assert got[r["item_id"]][1] == pytest.approx(min(d), abs=1e-9)


def test_distance_to_an_absent_item_is_empty(spark):
    assert cluster.dtw_distance_to_item(_planted(spark), 999).count() == 0


def test_sample_per_cluster_keeps_small_clusters_whole(spark):
    rows = [(i, 0, 0.0) for i in range(3)] + [(10 + i, 1, 0.0) for i in range(20)]
    assignment = spark.createDataFrame(rows, "item_id bigint, cluster int, distance double")
    sizes = {}
    for r in cluster.sample_per_cluster(assignment).collect():
        sizes[r["cluster"]] = sizes.get(r["cluster"], 0) + 1
    assert sizes == {0: 3, 1: 7}


def test_series_arrays_leave_out_nulls_in_time_order(spark):
    from datetime import datetime

    rows = [(1, "a", datetime(2022, 1, 1, h), v) for h, v in [(2, 3.0), (0, 1.0), (1, None)]]
    scaled = spark.createDataFrame(rows, "item_id bigint, name string, datetime timestamp, price_scaled double")
    out = cluster.series_arrays(scaled).collect()
    assert [list(r["values"]) for r in out] == [[1.0, 3.0]]


def test_barycenter_centroids_match_a_plain_computation(spark):
    # Invented series of unequal lengths; the five smallest ids start the clusters.
    rng = np.random.default_rng(11)
    rows = [(i, f"s{i}", [float(v) for v in rng.standard_normal(int(rng.integers(5, 12)))]) for i in range(20)]
    series = spark.createDataFrame(rows, "item_id bigint, name string, values array<double>")
    got = {}
    for r in cluster.dba_centroids(series, passes=3).collect():
        got.setdefault(r["cluster"], {})[r["position"]] = r["value"]

    values = {i: np.array(v) for i, _, v in rows}
    centroids = [values[i].copy() for i in range(5)]
    labels = {i: int(np.argmin([dtw.dtw_distance(v, c) for c in centroids])) for i, v in values.items()}
    for _ in range(3):
        updated = [c.copy() for c in centroids]
        for k, c in enumerate(centroids):
            sums, counts = np.zeros(len(c)), np.zeros(len(c))
            for i, v in values.items():
                if labels[i] == k:
                    s, n = dtw.barycenter_sums(c, v)
                    sums, counts = sums + s, counts + n
            updated[k][counts > 0] = sums[counts > 0] / counts[counts > 0]
        centroids = updated
    for k, c in enumerate(centroids):
        assert [got[k][p] for p in range(len(c))] == pytest.approx(list(c), rel=1e-9, abs=1e-12)


def test_centroid_distances(spark):
    """[0, 1] and [0, 1, 1] warp onto each other; [3] lies 3 and 2 from the points of [0, 1]."""
    centroids = [np.array(x, float) for x in ([0, 1], [0, 1, 1], [3])]
    found = {(r.cluster_a, r.cluster_b): r.distance for r in cluster.centroid_distances(spark, centroids).collect()}
    assert found == {(0, 1): 0.0, (0, 2): pytest.approx(13**0.5), (1, 2): pytest.approx(17**0.5)}


def test_nearest_centroid_skips_distances_without_changing_labels():
    """Made-up series around three shapes of different range, with a tie, an empty one and uneven lengths."""
    draw = np.random.default_rng(4)
    shapes = [np.sin(np.linspace(0, 9, 90)), 3 * np.cos(np.linspace(0, 5, 70)), np.linspace(-6, 9, 120)]
    xs = [shapes[i % 3][: 50 + i % 40] + draw.normal(0, 0.2, len(shapes[i % 3][: 50 + i % 40])) for i in range(60)]
    xs += [shapes[2].copy(), np.zeros(0)]
    centroids = [*shapes, shapes[2].copy(), draw.normal(0, 2, 80)]
    every = np.vstack([dtw.dtw_distances(xs, c) for c in centroids])
    cluster, distance, finished = dtw.nearest(xs, centroids)
    assert np.array_equal(cluster, every.argmin(0)) and np.array_equal(distance, every.min(0))
    assert finished < 0.6 * len(xs) * len(centroids)
    again, same_distance, fewer = dtw.nearest(xs, centroids, cluster.astype(float))
    assert np.array_equal(again, cluster) and np.array_equal(same_distance, distance) and fewer < finished
    wrong = np.where(np.arange(len(xs)) % 2, np.nan, (cluster + 1) % len(centroids))
    again, same_distance, _ = dtw.nearest(xs, centroids, wrong)
    assert np.array_equal(again, cluster) and np.array_equal(same_distance, distance)


def test_cluster_sizes_and_series_of_the_sampled_members(spark):
    labels = spark.createDataFrame([(i, 2 if i < 12 else 0) for i in range(15)], "item_id bigint, cluster int")
    assert [tuple(r) for r in cluster.cluster_sizes(labels).collect()] == [(2, 12), (0, 3)]
    sampled = cluster.sample_per_cluster(labels)
    chosen = {r.item_id: r.cluster for r in sampled.collect()}
    assert list(chosen.values()).count(2) == 7 and list(chosen.values()).count(0) == 3
    scaled = labels.selectExpr("item_id", "'n' as name", "timestamp_seconds(item_id) as datetime", "item_id / 2 as price_scaled")
    series = cluster.cluster_series(scaled, sampled).collect()
    assert {r.item_id: r.cluster for r in series} == chosen and all(r.price_scaled == r.item_id / 2 for r in series)
    assert {r.cluster for r in cluster.cluster_series(scaled, sampled, cluster=0).collect()} == {0}
