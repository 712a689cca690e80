"""Cluster vectors around centroids with a file of approximations.

Beside every vector stands a short form that holds one of 64 cells per dimension. Tables
with an entry per dimension and cell give, by addition alone, how far each centroid is from
the middle of a vector's cells. How wide the cells are bounds the error, so most centroids
are ruled out for certain; the vector itself is looked at only where several are left.
All numbers are integers, so the result is exact and the same on any cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

CELLS = 64
#: Components beyond this size count as this size, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 27
BLOCK = 1024


def whole_vectors(vectors: DataFrame, length: int, scale: int) -> DataFrame:
    """vec_id and ``vector`` (floor of ``scale`` times each component) of the usable rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        (F.size("embedding") == length) & finite)
    bounded = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    return usable.select("vec_id", bounded.alias("vector"))


def _matrix(column: pa.ListArray, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length).astype(np.int64)


def _ranges(vectors: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest value of each dimension; one row per task reaches the shuffle, one the driver."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full(length, LARGEST, np.int64), np.full(length, -LARGEST, np.int64)
        for batch in batches:
            if len(batch):
                values = _matrix(batch.column("vector"), length)
                low, high = np.minimum(low, values.min(axis=0)), np.maximum(high, values.max(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(low), pa.array(high)], ["at", "low", "high"])

    rows = vectors.select("vector").mapInArrow(extremes, "at int, low long, high long").groupBy("at").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("at").collect()
    return np.array([r.low for r in rows], np.int64), np.array([r.high for r in rows], np.int64)


def nearest(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Index of each vector's nearest centroid by squared distance; the smaller index wins a tie."""
    # Squared distance without the vector's own square: c*c - 2*v*c, at the middle of the cells.
    doubled_middle = 2 * (low + np.arange(CELLS)[:, None] * width) + width - 1
    tables = (centroids ** 2)[None] - doubled_middle[:, None, :] * centroids[None]
    tables = np.ascontiguousarray(tables.transpose(2, 0, 1))
    error = (np.abs(centroids[:, None] - centroids[None]) * (width - 1)).sum(axis=2)
    result = np.empty(len(cells), np.int64)
    for at in range(0, len(cells), BLOCK):
        part = cells[at:at + BLOCK]
        far = np.zeros((len(part), len(centroids)), np.int64)
        for d, table in enumerate(tables):
            far += table[part[:, d]]
        best = far.argmin(axis=1)
        left = far - far.min(axis=1, keepdims=True) <= error[best]
        several = left.sum(axis=1) > 1
        if several.any():
            row, centroid = np.nonzero(left[several])
            exact = ((vectors[at:at + BLOCK][several][row] - centroids[centroid]) ** 2).sum(axis=1)
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            least = np.flatnonzero(exact == np.minimum.reduceat(exact, starts)[row])
            best[several] = centroid[least[np.unique(row[least], return_index=True)[1]]]
        result[at:at + BLOCK] = best
    return result


def _moved(stored: DataFrame, length: int, k: int, assign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]) -> dict[int, list[int]]:
    """The new centroids of the clusters that hold a vector: componentwise floor of the mean."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, length), np.int64)
        for batch in batches:
            if len(batch):
                cluster, vectors = assign(batch)
                order = np.argsort(cluster, kind="stable")
                present, starts = np.unique(cluster[order], return_index=True)
                total[present] += np.add.reduceat(vectors[order], starts, axis=0)
                count += np.bincount(cluster, minlength=k)
        present = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(present, pa.int32()), pa.array(count[present]),
                                          pa.array(total[present].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    # Sums of a very large cluster may leave 64 bits when the tasks' sums meet, so they meet as decimals.
    rows = stored.select("cells", "vector").mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[d].cast("decimal(38,0)")) for d in range(length)]).alias("total")).collect()
    return {r.cluster: [int(t) // r.n for t in r.total] for r in rows}


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, length: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 for every usable row of ``vectors``.

    Rows of ``vectors`` (vec_id, embedding) are usable if they have exactly ``length``
    components, none null or non-finite; others are left out. Each component x becomes
    floor(scale * x), and beyond 2**27 that bound. The first centroids are the ``k`` vectors with the smallest
    SHA-256 of ``<seed>:<vec_id>`` (all of them, if there are fewer). Each round assigns
    every vector to the nearest centroid, the lower number on a tie, and moves each
    centroid to the floor of its vectors' mean; a centroid without vectors stays.
    ``distance`` is squared. Repeated rows count as often as they occur, vectors without an
    id take part but start no cluster, other columns are ignored, and an
    empty table gives an empty result.
    """
    whole = materialize(whole_vectors(vectors, length, scale))
    first = whole.where("vec_id is not null").withColumn("hash", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)).orderBy(
        "hash", "vector").limit(k).collect()
    schema = "vec_id long, cluster int, distance long"
    totals = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], f"{schema}, {totals.partition(', ')[2]}")
    centroids = np.array([r.vector for r in first], np.int64)
    low, high = _ranges(whole, length)
    width = (high - low) // CELLS + 1

    def with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_matrix(batch.column("vector"), length) - low) // width).astype(np.int8)
            offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * length)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.ListArray.from_arrays(offsets, pa.array(cells.reshape(-1))),
                                              batch.column("vector")], ["vec_id", "cells", "vector"])

    stored = materialize(whole.mapInArrow(with_cells, "vec_id long, cells array<tinyint>, vector array<int>"))

    def assignment(centroids: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]:
        def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            values = _matrix(batch.column("vector"), length)
            return nearest(_matrix(batch.column("cells"), length), values, centroids, low, width), values
        return assign

    for _ in range(rounds):
        for cluster, centroid in _moved(stored, length, len(centroids), assignment(centroids)).items():
            centroids[cluster] = centroid
    assign = assignment(centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, values = assign(batch)
            distance = ((values - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    assigned = materialize(stored.mapInArrow(final, schema))
    # One row per cluster, k at most.
    inertia = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = vectors.sparkSession.createDataFrame([(c, i, sum(inertia.values()), digest[c]) for c, i in inertia.items()], totals)
    return assigned.join(F.broadcast(known), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of a folder in 40 clusters."""
    return cluster_vectors(spark.read.parquet(table_path(folder, "embeddings")))
