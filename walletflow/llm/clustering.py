"""Centroid clustering of integer vectors by equal-average equal-variance search."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Components become floor(SCALE * x).
SCALE = 64
#: Width times the largest component stays below this, so that squares and distances fit 64 bits.
LARGEST = 1 << 30
_BATCH = 1 << 14


class Centroids(NamedTuple):
    """Centroids in order of their component sum, with what the inequalities need."""

    numbers: np.ndarray
    vectors: np.ndarray
    sums: np.ndarray
    deviations: np.ndarray


def _deviations(vectors: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """The length of what is left of a vector without its mean."""
    width = vectors.shape[1]
    return np.sqrt((width * np.einsum("ij,ij->i", vectors, vectors) - sums**2) / width)


def by_mean(vectors: np.ndarray) -> Centroids:
    sums = vectors.sum(axis=1)
    order = np.argsort(sums, kind="stable")
    vectors, sums = vectors[order], sums[order]
    return Centroids(order, vectors, sums, _deviations(vectors, sums))


def nearest(vectors: np.ndarray, centroids: Centroids) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones, the smaller number.

    All vectors scan outward from the centroid whose mean is next to theirs, one
    step a side at a time. With s the sum of d components and v the deviation,
    distance^2 >= (s - s')^2 / d + (v - v')^2. The first term only grows on the way,
    so a side ends where it passes the best distance; both together reject single
    centroids. What is left is compared in exact integers.
    """
    count, width = vectors.shape
    sums = vectors.sum(axis=1)
    deviations = _deviations(vectors, sums)
    last = len(centroids.sums)
    start = np.searchsorted(centroids.sums, sums)
    number = np.full(count, last, np.int64)
    best = np.full(count, np.iinfo(np.int64).max, np.int64)
    for side in (1, -1):
        rows = np.arange(count)
        at = start if side == 1 else start - 1
        while len(rows):
            inside = (at >= 0) & (at < last)
            rows, at = rows[inside], at[inside]
            apart = (sums[rows] - centroids.sums[at]).astype(float) ** 2 / width
            # The bounds are computed in floating point: reject only what is clearly farther.
            limit = best[rows] * (1 + 1e-9) + 1
            near = apart <= limit
            rows, at, apart, limit = rows[near], at[near], apart[near], limit[near]
            close = apart + (deviations[rows] - centroids.deviations[at]) ** 2 <= limit
            who, which = rows[close], at[close]
            step = vectors[who] - centroids.vectors[which]
            distance = np.einsum("ij,ij->i", step, step)
            name = centroids.numbers[which]
            better = (distance < best[who]) | ((distance == best[who]) & (name < number[who]))
            best[who[better]], number[who[better]] = distance[better], name[better]
            at = at + side
    return number, best


def whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``width`` finite components, and those components as integers."""
    kept = np.flatnonzero(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) == width)
    values = column.take(pa.array(kept)).flatten()
    parts = values.cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, width)
    finite = np.isfinite(parts).all(axis=1)  # a null has become NaN
    scaled = np.floor(parts[finite] * SCALE)
    if scaled.size and np.abs(scaled).max() * width > LARGEST:
        raise ValueError(f"a vector has a component beyond {LARGEST // width // SCALE}")
    return kept[finite], scaled.astype(np.int64)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH):
            yield batch.slice(start, _BATCH)


def first_centroids(rows: DataFrame, width: int, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes; ``clusters`` rows reach the driver."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            kept, vectors = whole_vectors(batch.column("vector"), width)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept)), pa.array(list(vectors), pa.list_(pa.int64()))],
                names=["id", "vector"],
            )

    whole = rows.mapInArrow(keep, f"id {rows.schema['id'].dataType.simpleString()}, vector array<bigint>")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = whole.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return np.array([r["vector"] for r in chosen], np.int64).reshape(-1, width)


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of its vectors; one without vectors stays."""
    width = centroids.shape[1]
    ordered = by_mean(centroids)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), width + 1), np.int64)  # the last column counts
        for batch in _pieces(batches):
            _, vectors = whole_vectors(batch.column("vector"), width)
            number, _ = nearest(vectors, ordered)
            order = np.argsort(number, kind="stable")
            present, first = np.unique(number[order], return_index=True)
            if len(present):
                sums[present, :width] += np.add.reduceat(vectors[order], first)
                sums[present, width] += np.diff([*first, len(number)])
        cluster, part = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a.ravel()) for a in (cluster, part, sums)], names=["cluster", "part", "total"]
        )

    sums = np.zeros((len(centroids), width + 1), object)
    parts = rows.mapInArrow(total, "cluster bigint, part bigint, total bigint").groupBy("cluster", "part")
    for cluster, part, value in parts.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums[cluster, part] = int(value)
    means = [[v // row[-1] for v in row[:-1]] if row[-1] else list(old) for row, old in zip(sums, centroids, strict=True)]
    return np.array(means, np.int64).reshape(-1, width)


def centroid_clusters(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    width: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    seed: int = 1,
) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, after ``rounds`` of moving them.

    A component x counts as the integer floor(64 * x), so all distances and means
    are exact and the same input always gives the same clusters. The centroids
    start at the vectors whose ids have the smallest SHA-256. Each pass searches
    them as :func:`nearest` says; Spark adds up the sums of every cluster, and
    only those sums reach the driver.

    Returns the id, cluster, distance (squared), cluster_inertia and inertia (its
    sum over the cluster and over all) and centroid_sha256 (of the final centroid's
    components, joined by commas). Rows without a vector of ``width`` finite
    components are left out; a component beyond 262,144 (at 64 components) is an error. Repeated rows
    count each, fewer vectors than ``clusters`` give fewer clusters, and an empty
    table gives an empty result. Other columns are not read. The vectors are read
    once a round, so pass a written table where they are costly to compute.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    centroids = first_centroids(rows, width, clusters, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(rows, centroids)
    ordered = by_mean(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _pieces(batches):
            kept, whole = whole_vectors(batch.column("vector"), width)
            number, distance = nearest(whole, ordered)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept)), pa.array(number.astype(np.int32)), pa.array(distance)],
                names=["id", "cluster", "distance"],
            )

    id_type = rows.schema["id"].dataType.simpleString()
    assigned = rows.mapInArrow(assign, f"id {id_type}, cluster int, distance bigint").checkpoint()
    inertia = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = [(c, t, sum(inertia.values()), digests[c]) for c, t in inertia.items()]
    about = rows.sparkSession.createDataFrame(
        summary, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
