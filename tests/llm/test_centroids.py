"""Clusters around centroids against k-means in plain Python."""

from __future__ import annotations

import hashlib
import math
import random

from tracemill.llm.centroids import cluster_digests, cluster_vectors, dictionaries

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def expected(rows: list[tuple[int, list[float]]], clusters: int, rounds: int, dimensions: int) -> list[tuple]:
    vectors = [
        (i, [math.floor(1024 * x) for x in v]) for i, v in rows
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)
    ]
    centroids = [v for _, v in sorted(vectors, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]

    def assign() -> list[tuple[int, int]]:
        far = [[sum((x - y) ** 2 for x, y in zip(v, c, strict=True)) for c in centroids] for _, v in vectors]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [v for (_, v), (c, _) in zip(vectors, found, strict=True) if c == k]
            if own:
                centroids[k] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    found = assign()
    total = sum(d for _, d in found)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(
        (i, k, d, sum(e for c, e in found if c == k), total, digests[k]) for (i, _), (k, d) in zip(vectors, found, strict=True)
    )


def made_up_vectors(dimensions: int) -> list[tuple]:
    """Vectors made up for the test: random ones, copies, few distinct values, and some to leave out."""
    pick = random.Random(4)
    rows = [[pick.randrange(-500, 500) / 256 for _ in range(dimensions)] for _ in range(150)]
    rows += [rows[0]] * 40 + [[pick.choice([0.5, -0.25]) for _ in range(dimensions)] for _ in range(60)]
    rows += [None, [], [1.0] * (dimensions - 1), [None] + [1.0] * (dimensions - 1), [math.nan] * dimensions, [math.inf] * dimensions]
    return [(i * 3, v) for i, v in enumerate(rows)]


def test_clusters_are_those_of_plain_k_means(spark):
    rows = made_up_vectors(8)
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA).repartition(5)
    found = cluster_digests(cluster_vectors(table, clusters=5, rounds=4, dimensions=8)).collect()
    assert sorted(map(tuple, found)) == expected(rows, 5, 4, 8)


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = made_up_vectors(8)[:3]
    table = spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)
    assert sorted(map(tuple, cluster_digests(cluster_vectors(table, rounds=2, dimensions=8)).collect())) == expected(rows, 8, 2, 8)
    assert cluster_digests(cluster_vectors(table.limit(0), dimensions=8)).collect() == []


def test_dictionaries_lose_nothing():
    import numpy as np

    pick = np.random.default_rng(1)
    for values in (pick.integers(-3, 3, (500, 7)), np.repeat(pick.integers(-900, 900, (2, 7)), 300, 0)):
        blocks = dictionaries(values)
        assert (np.hstack([words[codes] for words, codes in blocks]) == values).all()
    assert len(blocks) == 1  # repeated vectors are one subvector each
