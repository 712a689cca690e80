"""Find near-duplicate embeddings with hashing that keeps Euclidean distance.

Vectors are scaled to length one. In each of several tables, random projections cut into
steps give a bucket; close vectors share one in some table with high probability. Within
a bucket all cosines are computed exactly, block by block, and only each vector's number
of links and its local group leave the task, never the pairs. A pair counts in the first
table whose bucket it shares. Equal vectors are one vector with a weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.components import connected_components, local_components
from registrar.llm.sorted_frames import whole_groups
from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

TABLES = 24
PROJECTIONS = 8
STEP = 1.5
#: Buckets above this size are compared in pairs of blocks, each in a task of its own.
BLOCK = 1024


def bucket_codes(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """A row of one bucket code per table for every unit vector."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    directions = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((vectors @ directions + rng.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64)
    factors = rng.integers(1, 2**62, PROJECTIONS) * 2 + 1
    codes = (steps.reshape(len(vectors), TABLES, PROJECTIONS) * factors).sum(axis=2)
    return (codes ^ (codes >> 31)) & 0x7FFFFFFF


def _coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for _, part in frame.groupby(frame["embedding"].map(len)):
            vectors = np.array(part["embedding"].tolist(), np.float64)
            largest = np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= largest
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            yield pd.DataFrame({"vec_id": part["vec_id"], "weight": part["weight"], "unit": list(vectors),
                                "codes": list(bucket_codes(vectors).astype(np.int32))})


def compare(ids: np.ndarray, weight: np.ndarray, units: np.ndarray, codes: np.ndarray, table: int, block: np.ndarray,
            cell: tuple[int, int], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Weight of the newly found links of each vector, and the smallest id of its local group."""
    n = len(ids)
    linked, group = np.zeros(n, np.int64), ids.copy()
    parts = []
    for at in range(0, n, 256):
        rows = slice(at, at + 256)
        near = units[rows] @ units.T >= least
        near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        if cell[0] != cell[1]:
            near &= block[rows][:, None] != block[None, :]
        i, j = np.nonzero(near)
        if len(i):
            new = np.ones(len(i), bool)
            for t in range(table):
                new &= codes[at + i, t] != codes[j, t]
            linked[rows] += np.bincount(i[new], weight[j[new]], len(near)).astype(np.int64)
            parts.append((at + i, j))
    if parts:
        group = local_components(ids, *(np.concatenate(x) for x in zip(*parts)))
    return linked, group


def link_near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of ``vectors`` (vec_id, embedding).

    Vectors with a cosine of at least ``least`` are linked; component_id is the smallest
    vec_id reachable. Null, empty and zero vectors, and those holding null or non-finite
    values, are linked with nothing; neither are vectors of different length. Other
    columns are ignored. Links are found with a probability that rises with the cosine:
    about 0.94 at 0.9 and above 0.99 from 0.95 on.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = materialize(rows.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("weight")))
    coded = materialize(classes.mapInPandas(_coded, "vec_id long, weight long, unit array<double>, codes array<int>"))

    placed = coded.select("vec_id", F.posexplode("codes").alias("table", "code"))
    sizes = placed.groupBy("table", "code").count().where("count > 1")
    n_blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
    cells = (coded.select("*", F.posexplode("codes").alias("table", "code")).join(sizes, ["table", "code"])
             .withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
             .select("table", "code", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                     "block", "vec_id", "weight", "unit", "codes"))
    keys = ["table", "code", "low", "high"]

    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            ids, weight, block = (frame[c].to_numpy() for c in ("vec_id", "weight", "block"))
            key = frame[keys].to_numpy()
            bounds = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1), True])
            linked, group = np.zeros(len(ids), np.int64), ids.copy()
            codes = np.stack(frame["codes"].to_numpy())
            for a, b in zip(bounds[:-1], bounds[1:]):
                if b - a > 1:
                    units = np.stack(frame["unit"].iloc[a:b].to_numpy())
                    linked[a:b], group[a:b] = compare(ids[a:b], weight[a:b], units, codes[a:b], int(key[a, 0]), block[a:b],
                                                      (key[a, 2], key[a, 3]), least)
            found = (linked > 0) | (group != ids)
            yield pd.DataFrame({"vec_id": ids[found], "linked": linked[found], "group": group[found]})

    found = materialize(cells.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(links, "vec_id long, linked long, group long"))
    components = connected_components(found.select("vec_id", "group"))
    counts = found.groupBy("vec_id").agg(F.sum("linked").alias("linked"))
    named = classes.join(counts, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left").select(
        "embedding", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate embeddings of a folder."""
    return link_near_vectors(spark.read.parquet(table_path(folder, "embeddings")))
