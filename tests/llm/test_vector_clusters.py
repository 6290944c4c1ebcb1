"""Clusters of vectors against plain k-means over all distances."""

import hashlib
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from vaultline.llm import vector_clusters


def plain(ids, x, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda i: (hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    c = x[order[:clusters]]
    nearest = lambda: ((x[:, None] - c) ** 2).sum(axis=2)
    for _ in range(rounds):
        own = nearest().argmin(axis=1)
        c = np.array([x[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c[k] for k in range(len(c))])
    d = nearest()
    return d.argmin(axis=1), d.min(axis=1), c


@pytest.mark.parametrize("rows, size, clusters", [(400, 8, 5), (3, 4, 16), (300, 1, 4)])
def test_equals_plain_k_means(spark, rows, size, clusters):
    rng = np.random.default_rng(1)
    x = rng.integers(-40, 40, (rows, size)) + 100 * rng.integers(0, 3, (rows, 1))
    x[: rows // 4] = x[0]
    ids = [i // 2 for i in range(rows)]
    table = spark.createDataFrame([(i, v.tolist(), 1, "x") for i, v in zip(ids, x)],
                                  "vec_id long, vector array<int>, cluster int, `row` string")
    found, centroids = vector_clusters.cluster_vectors(table, clusters)
    own, distance, c = plain(ids, x, clusters, 3)
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, own.tolist(), distance.tolist()))
    assert (centroids == c).all()


def test_cells_never_leave_out_the_nearest_centroid():
    rng = np.random.default_rng(2)
    x, c = rng.integers(-2 ** 27, 2 ** 27, (500, 64)), rng.integers(-2 ** 27, 2 ** 27, (16, 64))
    cells = vector_clusters.Cells(x[:50], x.min(axis=0), x.max(axis=0))
    left = cells.candidates(cells.pack(x), c)
    assert left[np.arange(500), ((x[:, None] - c) ** 2).sum(axis=2).argmin(axis=1)].all() and left.mean() < 1


def test_embeddings_with_odd_rows(spark):
    out = vector_clusters.embedding_clusters(spark, data_dir("odd"))
    rows = out.collect()
    kept = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").collect()
            if r.embedding and len(r.embedding) == 64 and all(v is not None and math.isfinite(v) for v in r.embedding)]
    x = np.array([[math.floor(64 * v) for v in e] for _, e in kept])
    own, distance, c = plain([i for i, _ in kept], x, 16, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == sorted(
        zip([i for i, _ in kept], own.tolist(), distance.tolist()))
    for r in rows[:50]:
        assert r.inertia == distance.sum() and r.cluster_inertia == distance[own == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, c[r.cluster].tolist())).encode()).hexdigest()


def test_vectors_that_are_left_out(spark):
    # Made-up vectors with a null, an infinite and a missing component, and one beyond the largest size.
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.51]), (2, [None, 1.0]), (3, [nan, 1.0]), (4, [-inf, 1.0]), (5, [1.0]), (6, None), (7, [1e30, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = table.select("vec_id", vector_clusters.whole_components(table.embedding, 2, 64).alias("v")).where("v is not null")
    assert {r.vec_id: r.v for r in whole.collect()} == {1: [32, -33], 7: [2 ** 27, 0]}
    assert vector_clusters.cluster_vectors(whole.limit(0).withColumnRenamed("v", "vector"))[0].count() == 0
