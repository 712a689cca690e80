"""Deal documents into shards of nearly equal bytes, equal texts staying together.

The texts' hash orders them; texts with one hash value form a unit that is never cut, so
copies of a text always share a shard. The sizes of these units (a fixed number of them,
whatever the corpus) are split into contiguous runs: binary search finds the smallest
shard capacity for which greedy filling needs no more than the wanted shards, and the
cuts are then placed as evenly as that capacity allows. A unit above the average shard,
such as one text with very many copies, gets a shard of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

UNITS = 1 << 16
CELLS = 1024
ROW_BYTES = 16


def shards_needed(ends: np.ndarray, capacity: int, most: int) -> int:
    """Shards that greedy filling takes; stops counting above ``most``. ``ends`` are prefix sums from 0."""
    at, used = 0, 0
    while at < len(ends) - 1 and used <= most:
        at = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1
        used += 1
    return used


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Least shard size with which the sizes, in order, fit into ``shards`` runs."""
    ends = np.concatenate([[0], np.cumsum(sizes)])
    low, high = int(sizes.max(initial=0)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        if shards_needed(ends, middle, shards) <= shards:
            high = middle
        else:
            low = middle + 1
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit: runs in the given order under the smallest capacity, cut evenly."""
    n = len(sizes)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    capacity = smallest_capacity(sizes, shards)
    furthest = np.searchsorted(ends, ends + capacity, "right") - 1
    needed = np.zeros(n + 1, np.int64)
    for i in range(n - 1, -1, -1):
        needed[i] = 1 + needed[furthest[i]]
    out = np.zeros(n, np.int64)
    start = 0
    for shard in range(shards):
        left = shards - shard
        if left == 1:
            stop = n
        else:
            aim = ends[start] + (ends[-1] - ends[start]) / left
            stop = int(np.searchsorted(ends, aim))
            if stop > start and aim - ends[stop - 1] < ends[min(stop, n)] - aim:
                stop -= 1
            first_allowed = int(np.searchsorted(-needed, -(left - 1)))
            stop = min(max(stop, first_allowed), int(furthest[start]))
        out[start:stop] = shard
        start = stop
    return out


def assign_units(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unit; units that exceed the average of what is left come first, alone."""
    out = np.empty(len(sizes), np.int64)
    heavy_first = np.argsort(-sizes, kind="stable")
    left, used = int(sizes.sum()), 0
    while used < min(len(sizes), shards - 1) and sizes[heavy_first[used]] * (shards - used) >= left:
        out[heavy_first[used]] = used
        left -= int(sizes[heavy_first[used]])
        used += 1
    rest = np.sort(heavy_first[used:])
    if len(rest):
        out[rest] = used + contiguous_shards(sizes[rest], shards - used)
    return out


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored).

    ``size``: UTF-8 bytes of the text plus 16 for the row. ``shard``: 0 to shards - 1.
    ``slot``: place in the shard, gapless from 0. A null text counts as an empty one, and
    all empty texts are copies of each other. Repeated rows each get a slot. An empty
    table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(UNITS)).cast("int").alias("unit"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
    ))
    # At most UNITS rows of two numbers come to the driver.
    units = rows.groupBy("unit").agg(F.sum("size").alias("size")).orderBy("unit").toPandas()
    plan = docs.sparkSession.createDataFrame(
        [(int(u), int(s)) for u, s in zip(units["unit"], assign_units(units["size"].to_numpy("int64"), shards))],
        "unit int, shard int",
    )
    placed = rows.join(F.broadcast(plan), "unit")
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    # Slots are numbered within cells of a shard, so no task holds a whole shard.
    cells = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_slot"))
    in_cell = Window.partitionBy("shard", "cell").orderBy("doc_id", "size", "text_crc32")
    return placed.join(F.broadcast(cells), ["shard", "cell"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("first_slot") + F.row_number().over(in_cell) - 1).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in 40 shards of nearly equal bytes."""
    return shard_documents(spark.read.parquet(table_path(folder, "documents")))
