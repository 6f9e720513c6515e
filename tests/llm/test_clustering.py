"""Exact clustering against a plain calculation with Python integers."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from changefold.llm import queries
from changefold.llm.clustering import LARGEST, cluster_vectors


def plain_clusters(rows, clusters, rounds, dimensions):
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, v) for i, v in kept if max(map(abs, v)) < LARGEST]
    draw = sorted((r for r in kept if r[0] is not None), key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centroids = [v for _, v in draw[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    inertia = {j: sum(d for _, k, d in found if k == j) for _, j, _ in found}
    return [(i, j, d, inertia[j], sum(inertia.values()), centroids[j]) for i, j, d in found]


def ordered(rows):
    return sorted(map(str, rows))


def seed():
    return F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)


def test_clusters_match_plain_integers(spark):
    rng = np.random.default_rng(3)
    middles = rng.normal(size=(5, 16))
    rows = [(i, [float(x) for x in middles[i % 5] + rng.normal(size=16) * 0.3]) for i in range(600)]
    # Made-up odd vectors: copies, a null id, nulls, other lengths, numbers that are no finite ones or too large.
    rows += [rows[3], rows[3], (None, rows[4][1]), (700, None), (701, []), (702, [1.0]), (703, [None] * 16), (704, [float("nan")] * 16), (705, [float("inf")] * 16), (706, [1e30] * 16), (707, [1e5] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<double>").withColumn("values", F.lit("other")).repartition(3)
    for clusters, rounds in ((7, 3), (3, 12), (5, 0)):
        got = cluster_vectors(vectors, "vec_id", "v", seed(), clusters, rounds, dimensions=16)
        assert ordered(map(tuple, got.collect())) == ordered(plain_clusters(rows, clusters, rounds, 16))
    few = cluster_vectors(vectors.filter("vec_id < 2"), "vec_id", "v", seed(), 7, 2, dimensions=16).collect()
    assert sorted((r.vec_id, r.distance) for r in few) == [(0, 0), (1, 0)]
    assert cluster_vectors(vectors.limit(0), "vec_id", "v", seed(), 7, 2, dimensions=16).count() == 0


def test_job_over_a_table(spark, small_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    want = [(*r[:-1], hashlib.sha256(",".join(map(str, r[-1])).encode()).hexdigest()) for r in plain_clusters(rows, 40, 5, 64)]
    assert ordered(map(tuple, queries.clustered_vectors(spark, small_dir).collect())) == ordered(want)
