"""Connected components of a graph whose links lie spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest id reachable) for every node but the smallest of each.

    ``links`` has two columns of ids. Each round hangs larger neighbours, then parents,
    onto the smallest id seen, which shortens paths by half or better; rounds go on until
    every node hangs on one id that hangs on nothing. All work is joins and minima, so a node with very many links is no
    burden for one task, and only one number per round comes to the driver.
    """
    a, b = links.columns
    stars = materialize(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("up")).where("node > up").distinct())
    while True:
        ends = stars.select(F.col("node").alias("id"), F.lit(1).alias("ups")).union(stars.select("up", F.lit(0)))
        hanging = ends.groupBy("id").agg(F.sum("ups").alias("ups"), F.min("ups").alias("least"))
        # Open: nodes with several ids above them, or with ids both above and below.
        if not hanging.where("ups > 1 or (ups = 1 and least = 0)").count():
            return stars.select("node", F.col("up").alias("component"))
        both = stars.union(stars.select("up", "node"))
        least = both.groupBy("node").agg(F.min("up").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.where("up > node").join(least, "node").select(F.col("up").alias("node"), F.col("least").alias("up")).union(
            stars.join(least, "node").select("node", F.col("least").alias("up")).where("node > up")).distinct()
        parent = large.groupBy("node").agg(F.min("up").alias("least"))
        small = large.join(parent, "node").where("up > least").select(F.col("up").alias("node"), F.col("least").alias("up"))
        stars = materialize(small.union(parent.select("node", F.col("least").alias("up"))).distinct())


def local_components(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Smallest id reachable from each of a few nodes; ``i`` and ``j`` hold every link both ways."""
    group = ids.copy()
    while True:
        lower = group.copy()
        np.minimum.at(lower, i, group[j])
        if (lower == group).all():
            return group
        group = lower
