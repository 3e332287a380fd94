"""Vector clusters against a plain version that measures every centroid."""

import hashlib

import numpy as np

from tradepanel.llm import centroid_clustering as clustering


def plain(vectors: dict, k: int, rounds: int):
    points = {i: np.floor(64 * np.array(v, float)).astype(int) for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:k]
    centroids = [points[i].tolist() for i in first]
    for turn in range(rounds + 1):
        found = {}
        for i, x in points.items():
            distances = [sum((a - b) ** 2 for a, b in zip(x.tolist(), c)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        if turn == rounds:
            return found, centroids
        for c in range(len(centroids)):
            own = [points[i].tolist() for i in points if found[i][0] == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own)]


def test_clusters_equal_the_plain_method(spark):
    """Made-up vectors with ties, repeats, and ones that do not count."""
    draw = np.random.default_rng(1)
    centres = draw.normal(0, 1, (5, 64))
    vectors = {i: (centres[i % 5] + draw.normal(0, 0.3, 64)).astype(np.float32).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0], 302: [0.0] * 64, 303: [-1e6, *[0.0] * 63]}
    odd = [(400, None), (401, []), (402, [1.0] * 63), (403, [None, *[1.0] * 63]), (404, [float("nan")] * 64), (405, [float("inf")] * 64)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>").selectExpr("*", "1 as cluster", "2 as n")
    expected, centroids = plain(vectors, 16, 3)
    rows = clustering.cluster_vectors(table.repartition(3)).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in rows} == expected and len(rows) == len(vectors)
    total = sum(d for _, d in expected.values())
    for r in rows:
        assert r.inertia == total and r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(None, [1.0, 2.0]), (7, [1.0, 2.0]), (7, [9.0, 2.0])], "vec_id bigint, embedding array<double>")
    found = clustering.cluster_vectors(table, k=2, components=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (7, 0), (7, 0)]
    assert clustering.cluster_vectors(table.where("false")).count() == 0


def test_most_centroids_are_ruled_out_unmeasured():
    draw = np.random.default_rng(3)
    centroids = np.floor(draw.normal(0, 40, (64, 16)) + 40 * np.arange(64)[:, None]).astype(np.int64)
    points = centroids[draw.integers(0, 64, 500)] + draw.integers(-9, 10, (500, 16))
    search = clustering.NearestCentroid(centroids)
    number, distance = search(points)
    exact = ((points[:, None] - centroids[None]) ** 2).sum(2)
    assert (number == exact.argmin(1)).all() and (distance == exact.min(1)).all()
    assert search.measured < 500 * 64 / 8
