"""Exact centroid clustering of integer vectors, with most distances ruled out in a rotated space.

The vectors are turned onto their principal axes.  The first few coordinates there and the length of the rest
give a lower bound of any distance: the distance between those coordinates plus the squared difference of
the lengths.  Only centroids whose bound does not exceed the distance to the most likely one are compared, in
integers, so rounding in the rotation never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import staged

SCALE = 1024
AXES = 8
LARGEST = 1 << 27  # beyond it a squared distance may not fit into 64 bits
SLACK = 1e-9  # more than the rotation's rounding, as a share of the squared lengths


def whole_numbers(vector: Column, size: int) -> Column:
    """The vector in units of 1/1024, rounded down; null unless it has ``size`` finite components."""
    sound = (F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of a batch as rows."""
    out = np.asarray(column.flatten(), dtype=np.int64).reshape(-1, size)
    if np.abs(out).max(initial=0) > LARGEST:
        raise ValueError(f"vectors with components above {LARGEST // SCALE} have no 64-bit distances")
    return out


def summed(df: DataFrame, part: Callable[[np.ndarray], dict[int, np.ndarray]], size: int) -> dict[int, list[int]]:
    """Adds up the integer rows that ``part`` makes of each batch, by their number.

    A task sends one row for each number, so what arrives does not grow with the vectors.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list[int]] = {}
        for batch in batches:
            for number, row in part(matrix(batch.column(0), size)).items():
                total[number] = [a + b for a, b in zip(total.get(number, [0] * len(row)), row.tolist(), strict=True)]
        rows = [(number, place, str(value)) for number, row in total.items() for place, value in enumerate(row)]
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string()), strict=True)], ["number", "place", "value"])

    parts = df.select("vector").mapInArrow(sums, "number int, place int, value string")
    out: dict[int, list[int]] = {}
    for row in parts.groupBy("number", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).orderBy("number", "place").collect():
        out.setdefault(row["number"], []).append(int(row["value"]))
    return out


def principal_axes(df: DataFrame, size: int) -> np.ndarray:
    """Orthonormal columns, those along which the vectors vary most first."""

    def moments(rows: np.ndarray) -> dict[int, np.ndarray]:
        scaled = rows.astype(np.float64)
        products = np.rint(scaled.T @ scaled / SCALE**2 * 2**20)
        return {0: np.array([len(rows)]), 1: rows.sum(axis=0)} | {2 + i: np.array([int(x) for x in line], dtype=object) for i, line in enumerate(products)}

    found = summed(df, moments, size)
    if not found:
        return np.eye(size)
    count, mean = found[0][0], np.array(found[1], dtype=np.float64) / found[0][0]
    spread = np.array([found[2 + i] for i in range(size)], dtype=np.float64) / 2**20 * SCALE**2 / count - np.outer(mean, mean)
    return np.linalg.eigh(spread)[1][:, ::-1]


def rotated(rows: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading coordinates, length of the rest, and squared length of each row."""
    turned = rows @ axes
    return turned[:, :AXES], np.linalg.norm(turned[:, AXES:], axis=1), (turned**2).sum(axis=1)


def nearest(rows: np.ndarray, centroids: np.ndarray, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid of each row, the smaller number on ties."""
    (lead, rest, length), (c_lead, c_rest, c_length) = rotated(rows, axes), rotated(centroids, axes)
    bound = (rest[:, None] - c_rest) ** 2
    for axis in range(lead.shape[1]):
        bound += (lead[:, axis, None] - c_lead[:, axis]) ** 2
    bound -= SLACK * (length[:, None] + c_length)
    every = np.arange(len(rows))
    best = bound.argmin(axis=1)
    least = ((rows - centroids[best]) ** 2).sum(axis=1)
    bound[every, best] = np.inf
    for number, centroid in enumerate(centroids):
        open_rows = np.flatnonzero(bound[:, number] <= least)
        distance = ((rows[open_rows] - centroid) ** 2).sum(axis=1)
        closer = (distance < least[open_rows]) | ((distance == least[open_rows]) & (number < best[open_rows]))
        best[open_rows[closer]], least[open_rows[closer]] = number, distance[closer]
    return best, least


def clusters(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64, count: int = 8, rounds: int = 10, seed: int = 3
) -> DataFrame:
    """The cluster of every vector with ``size`` finite components, one row per such row of ``vectors``.

    Components count in units of 1/1024, rounded down.  The first centroids are the ``count`` vectors whose
    hash of ``seed:key`` is smallest; equal keys go by their components, missing keys come last.  In each round
    every vector goes to its nearest centroid, the one with the smaller number on ties, and each
    centroid that has vectors moves to their mean, rounded down.

    Returns ``key``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the
    cluster and over all) and ``centroid_sha256``.  With fewer vectors than ``count`` there are fewer clusters.
    A component above 131072 stops the job, because distances would no longer fit into 64 bits.
    """
    kept = staged(vectors.select(F.col(key).alias("id"), whole_numbers(F.col(vector), size).alias("vector")).where("vector IS NOT NULL"))
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.orderBy(rank.asc_nulls_last(), "vector").limit(count).collect()
    centroids = np.array([row["vector"] for row in first], dtype=np.int64).reshape(-1, size)
    axes = principal_axes(kept, size)

    for _ in range(rounds if first else 0):

        def members(rows: np.ndarray, now: np.ndarray = centroids) -> dict[int, np.ndarray]:
            number, _ = nearest(rows, now, axes)
            return {int(n): np.append(rows[number == n].sum(axis=0), (number == n).sum()) for n in np.unique(number)}

        moved = centroids.copy()
        for number, row in summed(kept, members, size).items():
            moved[number] = [total // row[-1] for total in row[:-1]]
        if (moved == centroids).all():
            break
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(matrix(batch.column(1), size), centroids, axes) if batch.num_rows else ([], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance, pa.int64())], ["id", "cluster", "distance"])

    found = staged(kept.mapInArrow(assigned, f"id {kept.schema['id'].dataType.simpleString()}, cluster int, distance long"))
    sums = {row["cluster"]: row["total"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids.tolist()]
    known = [(number, sums.get(number, 0), sum(sums.values()), digest) for number, digest in enumerate(digests)]
    about = vectors.sparkSession.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", key).join(F.broadcast(about), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
