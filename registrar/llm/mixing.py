"""Mix document sources to target weights, in DataFrame operations only.

Each source is dealt by hash into blocks of documents. From the weights follow the words
to take of each source, and from these its quota of blocks: whole passes over the source,
then blocks in a fixed random order, then single documents until the target is met. A
splitting tree hands the quotas to the output shards: at every node the blocks of all
sources are split in two by a multivariate hypergeometric draw, so each shard gets the
mixture that a shuffle of all blocks would give, without shuffling them. Every shard then
draws its own run of each source's permuted blocks and orders its documents by hash.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
BLOCKS = 1024


def source_targets(sources: DataFrame, weights: tuple[int, ...], most_passes: int) -> DataFrame:
    """Add ``rank`` and ``target`` to one row per source (source, source_size).

    Weights go round the sources in order of their names, null last. The targets share
    the sum of all sizes by weight; none exceeds ``most_passes`` times its source, and
    what it can't take goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("rank", F.row_number().over(by_name) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    filled = ranked.withColumn("weight", weight.cast("double")).withColumn(
        "most", F.col("source_size") * float(most_passes)).withColumn("full_at", F.col("most") / F.col("weight"))
    # In the order in which sources fill up as the level (words per unit of weight) rises.
    order = Window.orderBy("full_at", "rank")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levelled = filled.withColumn(
        "level", (F.sum("source_size").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) - before) / left)
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return levelled.select("source", "rank", "source_size", F.least("most", level * F.col("weight")).alias("target"))


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n.cast("double"), F.lit(1.0))
    series = (x * F.log(x) - x + 0.5 * F.log(2 * math.pi * x) + 1 / (12 * x) - 1 / (360 * x * x * x))
    return F.when(n <= 1, F.lit(0.0)).otherwise(series)


def _log_choose(n: Column, k: Column) -> Column:
    return _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)


def hypergeometric(marked: Column, total: Column, drawn: Column, u: Column) -> Column:
    """How many of ``marked`` among ``total`` blocks fall into ``drawn`` ones; ``u`` is uniform."""
    low = F.greatest(F.lit(0).cast("long"), drawn - (total - marked))
    high = F.least(marked, drawn)
    start = F.struct(F.lit(0.0).alias("sum"), high.alias("pick"), F.lit(False).alias("found"))

    def step(state: Column, k: Column) -> Column:
        chance = F.exp(_log_choose(marked, k) + _log_choose(total - marked, drawn - k) - _log_choose(total, drawn))
        reached = state["sum"] + chance
        return F.when(state["found"], state).otherwise(F.struct(
            reached.alias("sum"), F.when(reached >= u, k).otherwise(high).alias("pick"), (reached >= u).alias("found")))

    return F.aggregate(F.sequence(low, high), start, step, lambda state: state["pick"])


def split_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split block quotas (one row: ``quotas``, an array by source rank) among 2**levels shards.

    Returns shard and quotas. The shards' quotas add up to the given ones, and the shards'
    numbers of blocks differ by at most one per level.
    """
    nodes = quotas.select(F.lit(0).alias("shard"), "quotas")
    for level in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, b: a + b)
        sized = nodes.withColumn("total", total)
        start = F.struct(
            F.col("total").alias("total"), F.floor((F.col("total") + F.col("shard") % 2) / 2).cast("long").alias("drawn"),
            F.array().cast("array<long>").alias("left"))

        random_bits = F.xxhash64(F.lit(seed), F.lit(level), F.col("shard"))

        def draw(state: Column, quota: Column) -> Column:
            bits = F.xxhash64(F.col("random_bits"), F.size(state["left"]))
            u = F.shiftrightunsigned(bits, 11) / float(1 << 53)
            taken = hypergeometric(quota, state["total"], state["drawn"], u)
            return F.transform(F.array(taken), lambda k: F.struct(
                (state["total"] - quota).alias("total"), (state["drawn"] - k).alias("drawn"),
                F.concat(state["left"], F.array(k)).alias("left")))[0]

        halves = sized.withColumn("random_bits", random_bits).withColumn("left", F.aggregate("quotas", start, draw, lambda state: state["left"]))
        right = F.zip_with("quotas", "left", lambda a, b: a - b)
        nodes = halves.select(F.posexplode(F.array(F.col("left"), right)).alias("side", "part"), "shard").select(
            (F.col("shard") * 2 + F.col("side")).alias("shard"), F.col("part").alias("quotas"))
    return nodes


def _in_hash_order(docs: DataFrame) -> DataFrame:
    """Documents that are small beside their source's gap, block by block in hash order as long as they fit."""
    small = docs.where(16 * F.col("size") <= F.col("gap"))
    in_order = Window.partitionBy("rank").orderBy("block")
    blocks = small.groupBy("rank", "block", "gap").agg(F.sum("size").alias("words")).withColumn(
        "room", F.col("gap") - F.sum("words").over(in_order) + F.col("words")).where("room > 0").select("rank", "block", "room")
    running = F.sum("size").over(Window.partitionBy("rank", "block").orderBy("order", "doc_id"))
    return small.join(blocks, ["rank", "block"]).withColumn("end", running).where(F.col("end") <= F.col("room")).select(
        "rank", "doc_id", "size")


def _largest_first(docs: DataFrame) -> DataFrame:
    """Documents that fill a small gap nearly whole with only a few of them.

    Of each size class (an eighth of a doubling) up to 16 documents stand by; the largest that
    still fits is taken first.
    """
    candidates = (
        docs.groupBy("rank", "gap", F.floor(F.log2("size") * 8).alias("class"), F.pmod("order", F.lit(16)).alias("place"))
        .agg(F.min(F.struct("order", "doc_id", "size")).alias("doc"))
        .groupBy("rank", "gap").agg(F.sort_array(F.collect_list(F.struct("doc.size", "doc.doc_id")), asc=False).alias("docs"))
    )
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.array().cast("array<struct<size: bigint, doc_id: bigint>>").alias("taken"))
    taken = F.aggregate("docs", start, lambda state, doc: F.when(doc["size"] <= state["gap"], F.struct(
        (state["gap"] - doc["size"]).alias("gap"), F.concat(state["taken"], F.array(doc)).alias("taken"),
    )).otherwise(state), lambda state: state["taken"])
    return candidates.select("rank", F.explode(taken).alias("doc")).select("rank", "doc.doc_id", "doc.size")


def fill_gaps(spare: DataFrame, gaps: DataFrame) -> DataFrame:
    """Documents (rank, doc_id) that fill what is left of each source's target, until no spare one fits.

    ``spare``: rank, block, doc_id, size and order; ``gaps``: rank and gap, one row per source.
    """
    taken = None
    while True:
        before = taken
        for pick in (_in_hash_order, _largest_first):
            left, open_gaps = spare, gaps
            if taken is not None:
                left = spare.join(taken, ["rank", "doc_id"], "left_anti")
                open_gaps = gaps.join(taken.groupBy("rank").agg(F.sum("size").alias("used")), "rank", "left").select(
                    "rank", (F.col("gap") - F.coalesce("used", F.lit(0))).alias("gap"))
            # One row per source, so that no task gets a whole source.
            fitting = left.join(F.broadcast(open_gaps), "rank").where((F.col("size") > 0) & (F.col("size") <= F.col("gap")))
            picked = materialize(pick(fitting))
            if not picked.isEmpty():
                taken = picked if taken is None else taken.union(picked)
        if taken is before:
            return picked.select("rank", "doc_id") if taken is None else taken.select("rank", "doc_id")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_passes: int = 3, levels: int = 6,
                seed: int = 17) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source; other columns are ignored).

    ``size``: words of the text; ``source_size`` and ``target``: of the document's source;
    ``shards``: the output shards (2**levels of them) that hold a copy of the document,
    one entry per copy; ``taken``: size times copies. No document is taken more than
    ``most_passes`` times. A null text has no words; documents without a source form a
    source of their own. Rows with the same id are taken or left together. The same input gives
    the same mix every time.
    """
    rows = materialize(docs.select(
        F.col("doc_id"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(BLOCKS)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), F.col("doc_id")).alias("order"),
    ))
    sizes = materialize(rows.groupBy("source", "block").agg(F.sum("size").alias("words")))
    targets = materialize(source_targets(
        sizes.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_passes)
        .withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))

    # The last, partial pass: whole blocks, then documents of the block that crosses the target.
    in_order = Window.partitionBy("rank").orderBy("block")
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    blocks = sizes.alias("s").join(targets.alias("t"), same_source).select(
        "t.rank", "s.source", "block", "words", "passes", "rest").withColumn("end", F.sum("words").over(in_order)).select(
        "*", (F.col("end") <= F.col("rest")).alias("whole"),
        ((F.col("end") > F.col("rest")) & (F.col("end") - F.col("words") < F.col("rest"))).alias("crossing"),
        (F.col("rest") - F.col("end") + F.col("words")).alias("room"))
    blocks = materialize(blocks)
    same_block = F.col("r.source").eqNullSafe(F.col("b.source")) & (F.col("r.block") == F.col("b.block"))
    running = F.sum("size").over(Window.partitionBy("rank").orderBy("order", "doc_id"))
    crossing = materialize(rows.alias("r").join(blocks.where("crossing").alias("b"), same_block).select(
        "rank", "doc_id", "size", (running <= F.col("room")).alias("fits")))
    gaps = (blocks.where("crossing").select("rank", "room")
            .join(crossing.where("fits").groupBy("rank").agg(F.sum("size").alias("used")), "rank", "left")
            .select("rank", (F.col("room") - F.coalesce("used", F.lit(0))).alias("gap")))
    fitting = crossing.where("fits").select("rank", F.col("doc_id").cast("long").alias("doc_id"))
    spare = materialize(rows.alias("r").join(blocks.where(~F.col("whole")).alias("b"), same_block).select(
        "rank", "r.block", F.col("doc_id").cast("long").alias("doc_id"), "size", "order").join(fitting, ["rank", "doc_id"], "left_anti"))
    tail = materialize(fitting.union(fill_gaps(spare, materialize(gaps))).distinct())

    # Quotas: every block counts once per whole pass and once in the partial pass; the
    # single documents of a source count as one more block.
    copies = blocks.select("rank", "block", F.explode(F.sequence(
        F.lit(1), F.col("passes") + F.col("whole").cast("int") + 1)).alias("copy")).where(
        F.col("copy") <= F.col("passes") + F.col("whole").cast("int"))
    copies = copies.unionByName(tail.select("rank").distinct().select("rank", F.lit(-1).alias("block"), F.lit(1).alias("copy")))
    permuted = Window.partitionBy("rank").orderBy(F.xxhash64(F.lit(seed + 2), "rank", "block", "copy"), "block", "copy")
    copies = materialize(copies.withColumn("place", F.row_number().over(permuted)))
    quotas = (targets.select("rank").join(copies.groupBy("rank").count(), "rank", "left")
              .agg(F.sort_array(F.collect_list(F.struct("rank", F.coalesce("count", F.lit(0)).cast("long").alias("n")))).alias("q"))
              .select(F.transform("q", lambda x: x["n"]).alias("quotas")))
    split = materialize(split_quotas(quotas, levels, seed))
    ends = F.sum("n").over(Window.partitionBy("rank").orderBy("shard"))
    drawn = split.select("shard", F.posexplode("quotas").alias("rank", "n")).withColumn("end", ends).where("n > 0").select(
        "rank", "shard", F.explode(F.sequence(F.col("end") - F.col("n") + 1, F.col("end"))).alias("place"))
    placed = materialize(copies.join(drawn, ["rank", "place"]).groupBy("rank", "block").agg(
        F.sort_array(F.collect_list("shard")).alias("shards")))

    none = F.array().cast("array<int>")
    of_block = blocks.select("rank", "source", "block").join(placed, ["rank", "block"], "left").select(
        "rank", "source", "block", F.coalesce("shards", none).alias("block_shards"))
    of_tail = tail.join(placed.where("block = -1").select("rank", F.col("shards").alias("tail_shards")), "rank").select(
        F.col("rank").alias("tail_rank"), F.col("doc_id").alias("tail_id"), "tail_shards")
    shards = F.concat("block_shards", F.coalesce("tail_shards", none))
    return (
        rows.alias("r").join(of_block.alias("b"), same_block).select("r.doc_id", "r.size", "b.rank", "block_shards")
        .join(of_tail, (F.col("rank") == F.col("tail_rank")) & (F.col("doc_id") == F.col("tail_id")), "left")
        .join(targets.select("rank", "source_size", "target"), "rank")
        .select("doc_id", "size", "source_size", "target", (F.col("size") * F.size(shards)).alias("taken"), shards.alias("shards"))
    )


def row_ids(docs: DataFrame) -> Column:
    """Each document's id; documents without one get a number made from their text and source."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text", "source"))


def mixed_rows(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The rows of ``docs`` as often as the mix of their sources takes them, with ``_shard`` and
    ``_position`` (shuffled in the shard)."""
    mix = mix_sources(docs.select(row_ids(docs).alias("doc_id"), "text", "source"))
    copies = mix.select(F.col("doc_id").alias("_row"), F.posexplode("shards").alias("_copy", "_shard")).distinct().withColumn(
        "_position", F.xxhash64(F.lit(seed + 3), "_row", "_copy"))
    return docs.withColumn("_row", row_ids(docs)).join(copies, "_row").drop("_row", "_copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder with the words the mix takes of each."""
    return mix_sources(spark.read.parquet(table_path(folder, "documents")))
