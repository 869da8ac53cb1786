"""Clusters against plain k-means that measures every distance, on vectors made up for the tests."""

import random

import numpy as np
import pytest

from bazaarflow.llm.clustering import LIMIT, cluster_vectors, embedding_clusters, integer_vectors


def plain_kmeans(vectors, centroids, rounds):
    centroids = [list(c) for c in centroids]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(v)[1] for v in vectors]
        for i in range(len(centroids)):
            own = [v for v, k in zip(vectors, found) if k == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own)]
    return [(i, d) for d, i in map(nearest, vectors)], centroids


@pytest.mark.parametrize(("clusters", "spread", "width"), [(1, 9, 3), (2, 3, 1), (7, 4, 2), (12, 60, 3), (12, 1, 2)])
def test_equals_plain_kmeans(spark, clusters, spread, width):
    draw = random.Random(clusters * spread)
    vectors = [[draw.randint(-spread, spread) + 40 * draw.randint(0, 2) for _ in range(width)] for _ in range(400)]
    first = [vectors[0], *vectors[: clusters - 1]]  # one centroid twice: ties, and an empty cluster
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, vector array<int>").repartition(3)
    found, centroids = cluster_vectors(rows, np.array(first, dtype=np.int64), 4)
    expected, means = plain_kmeans(vectors, first, 4)
    assert centroids.tolist() == means
    assert [(r.cluster, r.distance) for r in found.orderBy("vec_id").collect()] == expected


def test_vectors_that_count(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, -0.001]), (2, [0.5]), (3, None), (4, [nan, 0.0]), (5, [inf, 0.0]), (6, [None, 0.0]), (None, [1e300, -1e300]), (1, [0.5, 2.0]), (7, [])]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<double>, vector int")
    got = sorted(map(tuple, integer_vectors(docs, 2, 256).collect()), key=str)
    assert got == [(1, [128, -1]), (1, [128, 512]), (None, [LIMIT, -LIMIT])]


def test_tables_without_vectors_and_with_few(spark, tmp_dir):
    table = spark.createDataFrame([(1, [0.5] * 64), (2, [0.25] * 64)], "vec_id bigint, embedding array<float>")
    table.limit(0).write.parquet(tmp_dir + "/none/embeddings.parquet")
    table.write.parquet(tmp_dir + "/few/embeddings.parquet")
    none, few = (embedding_clusters(spark, tmp_dir + part) for part in ("/none", "/few"))
    assert none.count() == 0 and none.columns == few.columns
    assert {r.vec_id: (r.distance, r.cluster_inertia, r.inertia) for r in few.collect()} == {1: (0, 0, 0), 2: (0, 0, 0)}
