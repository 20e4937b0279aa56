"""Clusters against plain integer arithmetic."""

import hashlib
import math
import random

import pytest

from strata.llm import clustering

SCHEMA = "vec_id long, embedding array<float>, cluster string, vector string, id string"


def rows_around(seed, count, size, places=6):
    dice = random.Random(seed)
    middles = [[dice.uniform(-1, 1) for _ in range(size)] for _ in range(places)]
    return [(i, [x + dice.gauss(0, 0.2) for x in dice.choice(middles)]) for i in range(count)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, "c", "v", "i") for i, v in rows], SCHEMA).repartition(5)


def plain(rows, count, rounds):
    """Rows as Spark stores them (single precision), clustered without any shortcut."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    rank = lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1])
    centroids = [v for _, v in sorted(kept, key=rank)[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    place = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(place(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if n in groups else c for n, c in enumerate(centroids)]
    found = [(i, *place(v)) for i, v in kept]
    inertia = lambda n=None: sum(d for _, d, m in found if n in (None, m))
    sha = lambda n: hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()
    return sorted((i, n, d, inertia(n), inertia(), sha(n)) for i, d, n in found)


@pytest.mark.parametrize(("size", "count", "rounds"), [(16, 8, 10), (64, 5, 3), (3, 4, 6)])
def test_clusters_match_plain_arithmetic(spark, size, count, rounds):
    rows = rows_around(size, 400, size)
    rows += [(500 + i, rows[0][1]) for i in range(60)] + [(7, rows[3][1])] * 3
    df = frame(spark, rows)
    stored = [(r["vec_id"], r["embedding"]) for r in df.collect()]
    odd = [(900, None), (901, []), (902, [1.0] * (size - 1)), (903, [float("nan")] * size), (904, [float("inf")] * size), (905, [None] * size)]
    found = clustering.clusters(df.unionByName(frame(spark, odd)), size=size, count=count, rounds=rounds)
    assert sorted(map(tuple, found.collect())) == plain(stored, count, rounds)


def test_ties_and_few_vectors(spark):
    rows = [(1, [0.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 0.0])]
    found = clustering.clusters(frame(spark, rows), size=2, rounds=0)
    assert sorted((r["vec_id"], r["distance"]) for r in found.collect()) == [(1, 0), (2, 0), (3, 0)]
    found = clustering.clusters(frame(spark, rows), size=2, count=2, rounds=4)
    assert sorted(map(tuple, found.collect())) == plain(rows, 2, 4)


def test_missing_ids_and_empty_tables(spark):
    assert clustering.clusters(frame(spark, []), size=2).count() == 0
    found = clustering.clusters(frame(spark, [(None, [1.0, 1.0]), (None, [1.0, 1.0])]), size=2).collect()
    assert [(r["vec_id"], r["cluster"], r["distance"]) for r in found] == [(None, 0, 0)] * 2


def test_components_too_large_for_64_bits_stop_the_job(spark):
    with pytest.raises(Exception, match="no 64-bit distances"):
        clustering.clusters(frame(spark, [(1, [1e9, 1.0])]), size=2).collect()
