"""Align the tokens that two tokenizers make of the same texts.

Both token sequences of a text are laid over its bytes. For each token's start, an as-of
merge finds the other side's token that covers it; the two directions together give every
overlap. Overlapping tokens that end at the same byte close a group, and a group's tokens
stand for each other. How many documents link a pair of token ids tells which links are the usual ones.

Pairs that occur in many documents are few, so a table of fixed size holds them on every
executor. All others are joined, and none of those is frequent enough to burden one task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.hashing import blocks
from registrar.llm.packing import load_encoding
from registrar.llm.word_pieces import SPACE, WordTable, load_model
from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

#: At most this many frequent pairs are held on every executor.
FREQUENT_PAIRS = 1 << 19
#: Links are listed in runs of about this many.
RUN = 1 << 21

ALIGNED = ("doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "pairs array<long>, times array<long>")


def piece_bytes(model) -> list[bytes]:
    """The bytes that each token of a sentencepiece model stands for."""
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]


def groups_of(ends_a: np.ndarray, ends_b: np.ndarray, doc_a: np.ndarray, doc_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the group of each token, from 0 over all documents.

    ``ends`` are the tokens' end positions in the joined texts, ascending. Both sides cover the same bytes.
    """
    a = pd.DataFrame({"doc": doc_a, "at": np.r_[0, ends_a[:-1]], "a": np.arange(len(ends_a))})
    b = pd.DataFrame({"doc": doc_b, "at": np.r_[0, ends_b[:-1]], "b": np.arange(len(ends_b))})
    covering = pd.concat([pd.merge_asof(a, b, on="at", by="doc"), pd.merge_asof(b, a, on="at", by="doc")])
    i, j = covering["a"].to_numpy(), covering["b"].to_numpy()
    closes = ends_a[i] == ends_b[j]
    last_a, last_b = np.zeros(len(ends_a), np.int64), np.zeros(len(ends_b), np.int64)
    last_a[i[closes]] = 1
    last_b[j[closes]] = 1
    return np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b


def linked_pairs(doc: np.ndarray, key_a: np.ndarray, group_a: np.ndarray, key_b: np.ndarray, group_b: np.ndarray,
                 docs: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, pair (sum of both keys) and number of links, in runs that may repeat a document's pair."""
    sizes = np.bincount(group_b)
    first = np.cumsum(sizes) - sizes
    partners = sizes[group_a]
    run = np.cumsum(partners) // RUN
    for at in np.split(np.arange(len(key_a)), np.flatnonzero(np.diff(run)) + 1):
        n = partners[at]
        a = np.repeat(at, n)
        b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + first[group_a[a]]
        both, times = np.unique((key_a[a] + key_b[b]) * docs + doc[a], return_counts=True)
        yield both % docs, both // docs, times


def _aligned(rank_file: str, model_file: str):
    """Both token sequences of each text, cut into groups, with the id pairs that it links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, model = load_encoding(rank_file), load_model(model_file)
        ids_of = WordTable(model)
        bytes_a = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)]
        bytes_b = piece_bytes(model)
        width_a, width_b = (np.array([len(x) for x in table]) for table in (bytes_a, bytes_b))
        # A token's number with what follows it: another of its side, the other side, the next group.
        written = [f"{i}{mark}" for i in range(max(len(bytes_a), len(bytes_b))) for mark in ",|;"]

        def tokens(text: str, words: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
            a, b = encoding.encode_ordinary(" " + text) if text else [], list(chain.from_iterable(words))
            want = (" " + text).encode()
            if b"".join(map(bytes_a.__getitem__, a)) == want == b"".join(map(bytes_b.__getitem__, b)):
                return np.array(a, np.int64), np.array(b, np.int64)
            return np.empty(0, np.int64), np.empty(0, np.int64)

        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for start, held in blocks(texts, 1 << 20):
                n = len(held)
                sides = list(map(tokens, texts[start:start + n], ids_of.of_texts(texts[start:start + n])))
                n_a, n_b = np.array([len(a) for a, _ in sides]), np.array([len(b) for _, b in sides])
                a, b = np.concatenate([a for a, _ in sides]), np.concatenate([b for _, b in sides])
                doc_a, doc_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
                n_groups, n_links, digests = np.zeros(n, np.int64), np.zeros(n, np.int64), [""] * n
                pairs = pd.DataFrame({"doc": doc_a[:0], "pair": a[:0], "times": a[:0]})
                if len(a):
                    group_a, group_b = groups_of(np.cumsum(width_a[a]), np.cumsum(width_b[b]), doc_a, doc_b)
                    size_a, size_b = np.bincount(group_a), np.bincount(group_b)
                    doc_of_group = doc_a[np.cumsum(size_a) - 1]
                    n_groups = np.bincount(doc_of_group, minlength=n)
                    np.add.at(n_links, doc_of_group, size_a * size_b)
                    marks = np.empty(len(a) + len(b), np.int64)
                    marks[np.arange(len(a)) + (np.cumsum(size_b) - size_b)[group_a]] = 3 * a
                    marks[np.arange(len(b)) + np.cumsum(size_a)[group_b]] = 3 * b
                    marks[np.cumsum(size_a + size_b) - size_b - 1] += 1
                    marks[np.cumsum(size_a + size_b) - 1] += 2
                    ends = np.cumsum(n_a + n_b)
                    for k in np.flatnonzero(n_a):
                        text = "".join(map(written.__getitem__, marks[ends[k] - n_a[k] - n_b[k]:ends[k]].tolist()))
                        digests[k] = hashlib.sha256(text[:-1].encode()).hexdigest()
                    parts = [pd.DataFrame(dict(zip(("doc", "pair", "times"), part)))
                             for part in linked_pairs(doc_a, a * len(bytes_b), group_a, b, group_b, n)]
                    pairs = pd.concat(parts).groupby(["doc", "pair"], as_index=False)["times"].sum()
                offsets = pa.array(np.searchsorted(pairs["doc"], np.arange(n + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, n), batch.column("row").slice(start, n), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
                     pa.array(n_links), pa.array(digests), pa.ListArray.from_arrays(offsets, pa.array(pairs["pair"])),
                     pa.ListArray.from_arrays(offsets, pa.array(pairs["times"]))],
                    ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])

    return run


def _scored(pair: np.ndarray, count: np.ndarray, best: np.ndarray):
    """Sums over a document's links of frequent pairs; the other pairs are left for the join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("pairs").offsets.to_numpy()
            offsets = offsets - offsets[0]
            pairs, times = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pair, pairs), max(len(pair) - 1, 0))
            held = pair[at] == pairs if len(pair) else np.zeros(len(pairs), bool)
            sums = [np.r_[0, np.cumsum(x)] for x in (np.where(held, times * count[at], 0) if len(pair) else held,
                                                      np.where(held & best[at], times, 0) if len(pair) else held, ~held)]
            count_sum, n_best, rare = (s[offsets] for s in sums)
            rare = pa.array(rare, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.diff(count_sum).astype(np.int64)), pa.array(np.diff(n_best).astype(np.int64)),
                 pa.ListArray.from_arrays(rare, pa.array(pairs[~held])), pa.ListArray.from_arrays(rare, pa.array(times[~held]))],
                ["row", "count_sum", "n_best", "pairs", "times"])

    return run


def link_tokens(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """How the tokens of two tokenizers match, for every row of ``docs`` (doc_id, text).

    Side A is a byte-level BPE rank file and sees a space before the text, as the sentencepiece BPE model of
    side B adds one; both files must be readable on every executor. Returns doc_id, n_a and n_b (tokens), n_groups, n_links (pairs of an A and a B token
    in one group), n_best (links whose id pair is linked in as many documents as any of its A id), count_sum (the
    links' document counts, added up) and groups_sha256, over the groups written as ``a1,a2|b1;a3|b2``.

    Texts that are null or empty, or whose tokens don't give back their bytes, have no
    tokens: zeros and ''. Repeated rows count as documents of their own, null ids are kept,
    other columns are ignored, and an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), "text")
    aligned = materialize(rows.mapInArrow(_aligned(rank_file, model_file), ALIGNED))
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("count")))
    a_id = F.floor(F.col("pair") / load_model(model_file).get_piece_size())
    # One row per id of side A, so the table is as small as the vocabulary.
    highest = counts.groupBy(a_id.alias("a")).agg(F.max("count").alias("highest"))
    known = materialize(counts.withColumn("a", a_id).join(F.broadcast(highest), "a").select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")))
    # Fewer than FREQUENT_PAIRS pairs can have more than this share of all counts.
    least = (known.agg(F.sum("count")).first()[0] or 0) // FREQUENT_PAIRS
    frequent = known.where(F.col("count") > least).orderBy("pair").toArrow()
    table = [frequent.column(c).to_numpy() for c in ("pair", "count", "best")]
    scored = materialize(aligned.select("row", "pairs", "times").mapInArrow(
        _scored(*table), "row long, count_sum long, n_best long, pairs array<long>, times array<long>"))
    rare = scored.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", "p.pairs", "p.times").join(
        known.where(F.col("count") <= least), F.col("pairs") == F.col("pair")).select(
        "row", (F.col("times") * F.col("count")).alias("count_sum"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("n_best"))
    sums = scored.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(sums, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def linked_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of all documents of a folder; TOKENIZER_DIR names the tokenizers' folder."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return link_tokens(spark.read.parquet(table_path(folder, "documents")), os.path.join(tokenizers, "byte_bpe_50k.tiktoken"),
                       os.path.join(tokenizers, "piece_bpe_32k.model"))
