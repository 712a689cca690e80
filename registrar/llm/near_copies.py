"""Find near copies among documents with min-max hashing of their word shingles.

Under each permutation of the shingles both the smallest and the largest value are kept,
so half the permutations give a signature of the usual length. Runs of signature values
form bands; documents that agree in a band are candidates. Documents with equal shingle
sets are one text from the start. Within a band every text is first compared with the
smallest one, on the full sets, so a large group of near copies costs one comparison each.
Only where this leaves candidates in different groups are all of them compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.components import connected_components, local_components
from registrar.llm.hashing import U, blocks, mix, signed
from registrar.llm.key_filters import key_filter, may_be_among, may_hold
from registrar.llm.sorted_frames import whole_groups
from registrar.llm.words import ngram_hashes, word_hashes
from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

WORDS = 5
PERMUTATIONS = 40
BAND = 4
#: Texts of a family that one task compares with as many others.
BLOCK = 256
_FACTORS = np.random.default_rng(11).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * U(2) + U(1)


def shingle_sets(texts: list[bytes], n: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, text after text, and the number of each text's.

    A text with fewer than ``n`` words has its whole word sequence as its only shingle;
    one without words has none. A-Z count as a-z.
    """
    words, owner = word_hashes([t.lower() for t in texts])
    hashes, first = ngram_hashes(words, owner, n)
    owners = owner[first]
    counts = np.bincount(owner, minlength=len(texts))
    for size in range(1, n):
        if (counts == size).any():
            short, at = ngram_hashes(words, owner, size)
            fits = counts[owner[at]] == size
            hashes = np.concatenate([hashes, mix(short[fits] + U(size))])
            owners = np.concatenate([owners, owner[at[fits]]])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    return hashes[new], np.bincount(owners[new], minlength=len(texts))


def band_keys(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A row of band keys for every text with shingles, from the smallest and largest values."""
    starts = (np.cumsum(counts) - counts)[counts > 0]
    low, high = (np.empty((len(starts), PERMUTATIONS), np.uint64) for _ in range(2))
    spread = mix(hashes)
    for k, factor in enumerate(_FACTORS):
        value = spread * factor
        value ^= value >> U(32)
        low[:, k] = np.minimum.reduceat(value, starts)
        high[:, k] = np.maximum.reduceat(value, starts)
    values = np.hstack([low, high]).reshape(len(starts), -1, BAND)
    key = np.arange(values.shape[1], dtype=np.uint64)[None, :] + U(1)
    for k in range(BAND):
        key = mix(key * U(0x9E3779B97F4A7C15) + values[:, :, k])
    return key


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for first, texts in blocks(frame["text"]):
            hashes, counts = shingle_sets(texts)
            has = np.flatnonzero(counts)
            if len(has):
                starts = (np.cumsum(counts) - counts)[has]
                yield pd.DataFrame({
                    "doc_id": frame["doc_id"].to_numpy()[first + has], "n_shingles": counts[has],
                    "set_a": signed(np.add.reduceat(mix(hashes ^ U(1)), starts)),
                    "set_b": signed(np.add.reduceat(mix(hashes ^ U(2)), starts)),
                    "bands": list(signed(band_keys(hashes, counts)))})


def _full_sets(frames: Iterator[pd.DataFrame], held: np.ndarray | None = None) -> Iterator[pd.DataFrame]:
    """The shingle sets of all texts, or of those whose ids the bit map ``held`` lets through."""
    for frame in frames:
        if held is not None:
            frame = frame[may_hold(held, frame["doc_id"].to_numpy())]
        for first, texts in blocks(frame["text"]):
            hashes, counts = shingle_sets(texts)
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[first:first + len(texts)],
                                "shingles": np.split(signed(hashes), np.cumsum(counts)[:-1])})


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    sets = materialize(docs.select("doc_id", "text").where(may_be_among(wanted, F.col("doc_id"))).join(
        wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
                       .mapInPandas(_full_sets, "doc_id long, shingles array<long>"))
    both = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.withColumn("shared", shared).where(
        100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def shared_shingles(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column, owner = column[seen[column] > 1], owner[seen[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, columns):
        part = slice(*np.searchsorted(column, [at, at + columns]))
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[part], column[part] - at] = 1
        out += has @ has.T
    return out.astype(np.int64)


def _links_in_families(members: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the similar texts of each family (text_id, family, group, n).

    A family is cut into blocks; every two blocks are compared in a task of their own,
    which returns one link per text and not the pairs.
    """
    blocks_of = F.ceil(F.col("n") / BLOCK).cast("int")
    cells = members.withColumn("block", F.pmod(F.xxhash64("text_id"), blocks_of).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks_of - 1))).select(
        "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_id", "group")
    held = key_filter(members.select("text_id").distinct())
    sets = docs.mapInPandas(lambda frames: _full_sets(frames, held), "doc_id long, shingles array<long>")
    keys = ["family", "low", "high"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(frames, keys):
            for _, cell in frame.groupby(keys, sort=False):
                cell = cell.drop_duplicates("text_id")
                if cell["group"].nunique() < 2:
                    continue
                ids, size = cell["text_id"].to_numpy(), cell["shingles"].map(len).to_numpy()
                both = shared_shingles(cell["shingles"].tolist())
                i, j = np.nonzero(100 * both >= percent * (size[:, None] + size[None, :] - both))
                yield pd.DataFrame({"a": local_components(ids, i, j), "b": ids}).query("a != b")

    return cells.join(sets, cells.text_id == sets.doc_id).drop("doc_id").repartition(*keys).sortWithinPartitions(*keys).mapInPandas(
        compare, "a long, b long")


def group_near_copies(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every document of ``docs`` (doc_id, text).

    Documents are linked when their sets of five-word shingles share at least ``percent``
    per cent of their union. component_id is the smallest doc_id reachable by links; that
    document is kept. A null or empty text has no shingles and is linked with nothing.
    Rows that repeat a doc_id count once, with the row that has most shingles; null ids are left out.
    Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    signatures = materialize(docs.mapInPandas(
        _signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    same_set = ["n_shingles", "set_a", "set_b"]
    texts = materialize(signatures.groupBy(*same_set).agg(F.min("doc_id").alias("text_id"), F.first("bands").alias("bands")))
    in_band = materialize(texts.select("text_id", "n_shingles", F.explode("bands").alias("band")))
    sizes = materialize(in_band.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    shared = in_band.join(sizes, "band")
    bands = shared.groupBy("band").agg(F.min("text_id").alias("first"))
    stars = materialize(shared.join(bands, "band").where("first < text_id").select(
        F.col("first").alias("a"), F.col("text_id").alias("b")).distinct())
    links = materialize(_confirmed(stars, docs, percent))

    # Texts that share bands form a family. Where the links so far leave a family in more
    # than one group, its texts are all compared, block by block.
    families = connected_components(stars)
    members = families.select(F.col("node").alias("text_id"), F.col("component").alias("family"))
    members = members.union(members.select("family", "family").distinct())
    groups = connected_components(links)
    members = materialize(members.join(groups, members.text_id == groups.node, "left").select(
        "text_id", "family", F.coalesce("component", "text_id").alias("group")))
    split = members.groupBy("family").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    links = links.union(_links_in_families(members.join(split.where("low < high").select("family", "n"), "family"), docs, percent))

    components = connected_components(links)
    named = texts.join(components, texts.text_id == components.node, "left").select(
        *same_set, F.coalesce("component", "text_id").alias("component_id"))
    found = signatures.join(named, same_set).groupBy("doc_id").agg(
        F.max(F.struct("n_shingles", F.negative("component_id").alias("other"))).alias("best"))
    return docs.select("doc_id").distinct().join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("best.n_shingles", F.lit(0)).alias("n_shingles"),
        F.coalesce(F.negative("best.other"), "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies, 85 % similar or more, among all documents of a folder."""
    return group_near_copies(spark.read.parquet(table_path(folder, "documents")), percent=85)
