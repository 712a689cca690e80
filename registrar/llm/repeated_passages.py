"""Remove passages that occur more than once in a corpus, to the byte.

A passage counts as repeated when a string of 400 bytes starts at two places. Prefix-free
parsing finds these strings without comparing every place with every other:

1. Anchors, chosen by the text's own rolling hashes so that every 400 bytes hold one, are
   counted over the corpus. A string with an anchor seen once is itself unique, which
   settles most of an ordinary corpus.
2. What is left is cut into phrases where a rolling hash triggers. Neighbouring phrases
   overlap, so each string lies whole in one phrase. Equal phrases become one entry of a
   dictionary; all strings of a phrase seen twice are repeated.
3. The suffixes of the dictionary's phrases are brought into one order by the hash of
   their first 400 bytes. Equal neighbours are repeated strings; a string without one is
   unique, and its only place is sent back to its document.

Only equality up to 400 bytes matters, so the order of hashes stands in for the
alphabetical order of a suffix array.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.hashing import U, running_sums, signed, span_hashes, window_hashes
from registrar.llm.key_filters import key_filter, may_be_among, may_hold
from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize, new_run_folder

LENGTH = 400
ANCHOR = 250
TRIGGER = 128


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbouring values."""
    out, span = values, 1
    while span * 2 <= width:
        out = best(out[:-span], out[span:])
        span *= 2
    return best(out[:len(values) - width + 1], out[width - span:]) if span < width else out


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ANCHOR bytes that have the least hash in some string of LENGTH bytes.

    Returns their hashes and, for each, the run (first, end) of strings that it anchors. Should a
    hash occur more than once, its runs are not told apart.
    """
    if len(data) < LENGTH:
        none = np.empty(0, np.int32)
        return np.empty(0, np.uint64), none, none
    hashes = window_hashes(running_sums(data), ANCHOR)
    width = LENGTH - ANCHOR + 1
    least = sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    found = hashes[sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes]
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(first[1:], len(least))
    order = np.argsort(least[first])
    run = order[np.searchsorted(least[first], found, sorter=order)]
    return found, first[run].astype(np.int32), end[run].astype(np.int32)


def _anchored(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [(t or "").encode("utf-8", "replace") for t in frame.pop("text")]
        yield frame.assign(
            n_bytes=[len(t) for t in texts], whole_sha256=[hashlib.sha256(t).hexdigest() for t in texts],
            anchors=[signed(anchors(np.frombuffer(t, np.uint8))[0]) for t in texts])


def open_starts(strings: int, settled: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs (first, end) of the strings' starts that no run of settled ones holds."""
    out, at = [], 0
    for first, end in [*sorted(settled), (strings, strings)]:
        if first > at:
            out.append((at, first))
        at = max(at, end)
    return out


def _phrases(seen_again: np.ndarray) -> Callable:
    """The phrases of all strings but those with an anchor that the bit map of repeated ones does not let through."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row, text in zip(frame["row"], frame["text"]):
                raw = text.encode("utf-8", "replace")
                found, firsts, ends = anchors(np.frombuffer(raw, np.uint8))
                once = ~may_hold(seen_again, signed(found))
                runs = open_starts(len(raw) - LENGTH + 1, list(zip(firsts[once].tolist(), ends[once].tolist())))
                if not runs:
                    continue
                sums = running_sums(np.frombuffer(raw, np.uint8))
                for first, end in runs:
                    cuts = first + 1 + np.flatnonzero(window_hashes(sums, LENGTH, first + 1, end) % U(TRIGGER) == 0)
                    edges = np.concatenate([[first], cuts, [end]])
                    hashes = signed(span_hashes(sums, edges[:-1], edges[1:] + LENGTH - 1))
                    for phrase, a, b in zip(hashes, edges[:-1].tolist(), edges[1:].tolist()):
                        rows.append((phrase, row, a, b - a, raw[a:b + LENGTH - 1]))
            yield pd.DataFrame(rows, columns=["phrase", "row", "start", "n", "body"])

    return run


def _suffixes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The strings that start in each phrase of the dictionary: hash and place, -1 if the phrase was seen again."""
    for frame in frames:
        for at in range(0, len(frame), 512):
            part = frame.iloc[at:at + 512]
            hashes = [window_hashes(running_sums(np.frombuffer(b, np.uint8)), LENGTH) for b in part["body"]]
            n = np.array([len(h) for h in hashes])
            inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            yield pd.DataFrame({
                "string": signed(np.concatenate(hashes)), "row": np.repeat(part["row"].to_numpy(), n),
                "place": np.where(np.repeat(part["seen"].to_numpy() > 1, n), -1, np.repeat(part["start"].to_numpy(), n) + inside).astype(np.int32)})


def _cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, starts, sizes, unique in zip(frame["doc_id"], frame["text"], frame["starts"], frame["sizes"], frame["unique"]):
            raw = text.encode("utf-8", "replace")
            edges = np.zeros(len(raw) + 1, np.int32)
            repeated = np.zeros(len(raw), bool)
            for a, n in zip(starts, sizes):
                repeated[a:a + n] = True
            if unique is not None:
                repeated[unique] = False
            at = np.flatnonzero(repeated)
            np.add.at(edges, at, 1)
            np.add.at(edges, at + LENGTH, -1)
            removed = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(raw, np.uint8)[~removed].tobytes()
            spans = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
            rows.append((doc_id, len(raw), int(removed.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated_passages(docs: DataFrame, with_bytes: bool = False) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 for every row of ``docs`` (doc_id, text).

    Every byte covered by a repeated string of 400 bytes is removed, at all its places.
    Texts under 400 bytes stay whole; a null text counts as empty. ``with_bytes`` adds
    ``kept``, the remaining bytes, null where nothing was removed. Rows that repeat an id are judged
    like any others. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    digest = materialize(docs.mapInPandas(
        _anchored, f"doc_id {id_type}, row long, n_bytes long, whole_sha256 string, anchors array<long>"))
    long_texts = docs.where(F.octet_length("text") >= LENGTH)

    # Texts stay where they are: a bit map of the repeated anchors goes to them.
    seen_again = materialize(digest.select(F.explode("anchors").alias("anchor")).groupBy("anchor").count().where("count > 1").select("anchor"))
    folder = new_run_folder(spark, "phrases")
    long_texts.select("row", "text").mapInPandas(
        _phrases(key_filter(seen_again)), "phrase long, row long, start int, n int, body binary").write.option("compression", "zstd").parquet(folder)
    phrases = spark.read.parquet(folder)

    dictionary = phrases.groupBy("phrase").agg(
        F.count(F.lit(1)).alias("seen"), F.min("row").alias("row"), F.min("start").alias("start"), F.first("body").alias("body"))
    unique = dictionary.select("row", "start", "seen", "body").mapInPandas(
        _suffixes, "string long, row long, place int").groupBy("string").agg(
        F.count(F.lit(1)).alias("seen"), F.min("row").alias("row"), F.min("place").alias("place")).where("seen = 1 and place >= 0").groupBy(
        "row").agg(F.collect_list("place").alias("unique"))
    ranges = phrases.groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"), F.sum("n").alias("n"))
    repeated = ranges.join(unique, "row", "left").where(F.col("n") > F.coalesce(F.size("unique"), F.lit(0)))
    columns = f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    repeated = materialize(repeated.select("row", "starts", "sizes", "unique"))
    cut = long_texts.where(may_be_among(repeated.select("row"), F.col("row"))).join(repeated, "row").select("doc_id", "text", "starts", "sizes", "unique").mapInPandas(_cut, columns)
    whole = digest.join(repeated.select("row"), "row", "left_anti").select(
        "doc_id", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        F.col("whole_sha256").alias("kept_sha256"), F.lit(None).cast("binary").alias("kept"))
    out = cut.union(whole)
    return out if with_bytes else out.drop("kept")


def passage_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages leaves of every document of a folder."""
    return remove_repeated_passages(spark.read.parquet(table_path(folder, "documents")))
