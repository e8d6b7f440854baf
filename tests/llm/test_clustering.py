"""Clusters of integer vectors against the plain algorithm in Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import clustering, queries

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(vectors: list[tuple[int, list[int]]], clusters: int, rounds: int, seed: int):
    """Every distance of every round, with exact integers."""
    order = sorted(vectors, key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in order[:clusters]]
    far = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c, strict=True))
    nearest = lambda v: min(range(len(centroids)), key=lambda i: (far(v, centroids[i]), i))
    for _ in range(rounds):
        at = [nearest(v) for _, v in vectors]
        for i in range(len(centroids)):
            own = [v for (_, v), c in zip(vectors, at, strict=True) if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((n, nearest(v), far(v, centroids[nearest(v)])) for n, v in vectors), centroids


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    middles = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(9)]
    vectors = [[x + rng.gauss(0, 0.4) for x in rng.choice(middles)] for _ in range(600)]
    return [(i, np.float32(v).tolist(), "extra") for i, v in enumerate(vectors)]


def test_clusters_equal_the_plain_algorithm(spark, rows):
    rows = rows + [rows[5], rows[6]]
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, _ in rows]
    for clusters, rounds in ((8, 10), (3, 4), (1, 2)):
        table, centroids = clustering.cluster(spark.createDataFrame(rows, SCHEMA), clusters, rounds, seed=3, size=6)
        expected, middles = plain(whole, clusters, rounds, 3)
        assert centroids.tolist() == middles
        assert sorted(map(tuple, clustering.with_distances(table, centroids).collect())) == expected
    table, _ = clustering.cluster(spark.createDataFrame(rows, SCHEMA), 8, 10, size=6)
    assert table.where("scanned").count() < len(rows) / 2


def test_moves_bring_no_point_of_a_sphere_nearer_than_the_bound():
    rng = np.random.default_rng(1)
    for _ in range(200):
        centre, old, move = rng.normal(size=(3, 5))
        new, radius = old + move * rng.choice([0.0, 0.1, 3.0]), rng.uniform(0, 2)
        points = rng.normal(size=(200, 5))
        points = centre + points / np.linalg.norm(points, axis=1)[:, None] * radius * rng.uniform(size=(200, 1)) ** 0.1
        gained = np.linalg.norm(points - old, axis=1) - np.linalg.norm(points - new, axis=1)
        bound = clustering.nearer(centre, radius, old[None], new[None])[0]
        assert gained.max() <= bound + 1e-9 and bound <= np.linalg.norm(new - old) + 1e-9


def test_unusable_vectors_are_left_out(spark, rows):
    odd = [(900, None, "x"), (901, [1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (904, [float("inf")] * 6, "x"), (None, [0.5] * 6, None)]
    table, centroids = clustering.cluster(spark.createDataFrame(odd + rows[:2], SCHEMA), 8, 3, size=6)
    assert {r.vec_id for r in table.collect()} == {0, 1, None} and len(centroids) == 3
    table, centroids = clustering.cluster(spark.createDataFrame(rows, SCHEMA).where("1 = 0"), 8, 3, size=6)
    assert not table.count() and not len(centroids) and not clustering.with_distances(table, centroids).count()
    with pytest.raises(Exception, match="131072 or larger"):
        clustering.cluster(spark.createDataFrame([(1, [2e5] * 6, "x")], SCHEMA), 8, 3, size=6)


def test_cluster_report(spark, odd_dir):
    got = queries.vector_clusters(spark, odd_dir)
    usable = spark.read.parquet(f"{odd_dir}/embeddings.parquet").where("size(embedding) = 64").collect()
    expected, middles = plain([(r.vec_id, [math.floor(1024 * x) for x in r.embedding]) for r in usable], 8, 10, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got.collect()) == expected
    one = got.where(F.col("cluster") == expected[0][1]).first()
    assert one.inertia == sum(d for _, _, d in expected) and one.cluster_inertia == sum(d for _, c, d in expected if c == one.cluster)
    assert one.centroid_sha256 == hashlib.sha256(",".join(map(str, middles[one.cluster])).encode()).hexdigest()
