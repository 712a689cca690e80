"""Pack tokenized documents into training sequences by vector best-fit.

A document longer than a sequence is cut into full sequences, its first piece taking the
odd rest. Full pieces fill a sequence alone. The others are dealt by hash into groups of
a few thousand, and each group is packed by itself, longest piece first: a piece goes to
the open sequence that, with it, is left with the smallest weighted norm of spare tokens,
spare document places and spare attention cost, among those with room in all three.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

LENGTH = 1024
END_OF_DOCUMENT = 2
GROUP_PIECES = 4096
#: How the vocabulary's tokenizer splits a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(path: str):
    """The byte-level BPE encoder of a rank file (a base64 token and its id per line).

    Its ids equal those that the `tokenizers` library gives with the same vocabulary.
    """
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def cut_points(n: int, length: int) -> list[int]:
    """Starts of the pieces of ``n`` ids: full pieces after a first one that holds the rest."""
    first = n % length or length
    return [0, *range(first, n, length)]


def token_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Pieces of all documents (doc_id, text; null: empty) with the checksum of their ids."""

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(tokenizer)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), END_OF_DOCUMENT).astype("<u4")
                starts = cut_points(len(ids), length)
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, k, a, b - a, zlib.crc32(ids[a:b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, PIECES)


def best_fit(lengths: np.ndarray, length: int, most_docs: int, most_cost: int,
             weights: tuple[float, float, float] = (1.0, 0.05, 0.05)) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    Attention cost of a piece is its length squared. All three limits hold for every
    sequence. Longest pieces go first; ties keep their order.
    """
    n = len(lengths)
    limits = np.array([length, most_docs, most_cost], np.float64)
    scale = np.sqrt(np.array(weights))[:, None] / limits[:, None]
    spare = np.empty((3, n))
    name = np.empty(n, np.int64)
    open_count = made = 0
    sequence, offset = np.empty(n, np.int64), np.empty(n, np.int64)
    for i in np.argsort(-lengths, kind="stable"):
        size = float(lengths[i])
        need = np.array([[size], [1.0], [size * size]])
        left = spare[:, :open_count] - need
        norm = np.einsum("ij,ij->j", left * scale, left * scale)
        norm[(left < 0).any(axis=0)] = np.inf
        best = int(norm.argmin()) if open_count else -1
        if best < 0 or norm[best] == np.inf:
            best = open_count
            spare[:, best], name[best] = limits, made
            open_count += 1
            made += 1
        sequence[i], offset[i] = name[best], length - spare[0, best]
        spare[:, best] -= need[:, 0]
        if spare[0, best] < 1 or spare[1, best] < 1:
            open_count -= 1
            spare[:, best], name[best] = spare[:, open_count], name[open_count]
    return sequence, offset


def pack_pieces(pieces: DataFrame, length: int = LENGTH, most_docs: int = LENGTH, most_cost: int = LENGTH**2) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    With the defaults the document and cost limits never keep a piece out that has room,
    so as few sequences as possible result; lower them to bound either.
    """
    full = pieces.where(F.col("length") == length).select(
        "*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < length)
    groups = max(1, -(-short.count() // GROUP_PIECES))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(frame["length"].to_numpy(), length, most_docs, most_cost)
        group = frame.pop("group").iloc[0]
        return frame.assign(sequence_id=sequence * groups + group, offset=offset)

    packed = short.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).groupBy("group").applyInPandas(
        pack, PIECES + ", sequence_id long, offset long")
    return packed.unionByName(full)


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """One row per piece of every row of ``docs`` (doc_id, text; other columns are ignored).

    An empty or null text still makes one piece, its end mark. Repeated rows are packed
    once each. An empty table gives an empty result.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer, length)), length)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder in sequences of 1024 tokens; TOKENIZER_DIR names the tokenizers' folder."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")),
                          os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
