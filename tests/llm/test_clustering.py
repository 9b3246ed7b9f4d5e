"""Clusters of vectors against the same rounds in plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from railtally.llm import clustering


def plain_clusters(rows, k, rounds, size):
    """Assignments and centroids by whole-number arithmetic, one vector after the other."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(column) // len(m) for column in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


@pytest.mark.parametrize("width", [3, 4, 7])
def test_clusters_equal_plain_arithmetic(spark, width):
    rng = random.Random(width)
    rows = [(i, [rng.gauss(i % 5, 0.7) for _ in range(7)]) for i in range(300)]
    rows += [(300, None), (301, [1.0] * 6), (302, [1.0] * 6 + [None]), (303, [float("nan")] * 7),
             (304, [float("-inf")] * 7), (305, [0.5] * 7), (306, [0.5] * 7), (307, [-0.00001] * 7)]
    rows += rows[:30]  # repeated rows
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, cluster string")
    found, centroids = clustering.cluster_vectors(vectors.repartition(4), k=6, rounds=4, dimensions=7, width=width)
    expected, middle = plain_clusters(rows, 6, 4, 7)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == middle
    described = clustering.describe_clusters(found, centroids).collect()
    assert len(described) == len(expected)
    for row in described:
        assert row.inertia == sum(d for _, _, d in expected)
        assert row.cluster_inertia == sum(d for _, c, d in expected if c == row.cluster)
        assert row.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[row.cluster])).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    two = spark.createDataFrame([(1, [0.5, 1.0]), (2, [3.0, 1.0])], kind)
    found, centroids = clustering.cluster_vectors(two, dimensions=2)
    assert sorted(r.distance for r in found.collect()) == [0, 0] and len(centroids) == 2
    found, centroids = clustering.cluster_vectors(spark.createDataFrame([], kind), dimensions=2)
    assert clustering.describe_clusters(found, centroids).count() == 0


def test_a_round_leaves_the_column_blocks_in_place(spark):
    rows = [(chunk, block, bytearray(clustering._packed(np.array([[chunk, block], [9, 9]]))))
            for chunk in range(3) for block in range(2)]
    shards = (spark.createDataFrame(rows, "chunk long, block int, data binary")
              .repartition(5, "chunk", "block").sortWithinPartitions("chunk", "block").persist())
    assert shards.count() == 6
    sums = clustering._sums(shards, np.array([[0, 0, 0, 0], [9, 9, 9, 9]]), 2)
    plan = sums._jdf.queryExecution().executedPlan().toString()
    # Distances go to their chunk, nearest centroids to the blocks, and sums to their column.
    assert plan.count("ENSURE_REQUIREMENTS") == 3
    assert {(r.cluster, r.column): r.total for r in sums.collect()} == {
        (0, 0): 3, (0, 1): 0, (0, 2): 3, (0, 3): 3, (0, 4): 3, (1, 0): 27, (1, 1): 27, (1, 2): 27, (1, 3): 27, (1, 4): 3}
    shards.unpersist()
