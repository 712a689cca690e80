"""Score text quality with a small convolutional network over raw bytes, in numpy.

A document's bytes are cut into overlapping chunks that cover all of it. Learned filters
slide over each chunk's embedded bytes; the strongest response of every filter within the
chunk, and how much of the chunk the text fills, go through a hidden layer to a chunk
score. The mean of the chunk scores gives the document's probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.hashing import blocks
from registrar.llm.small_frames import ROWS_AT_ONCE
from registrar.sources.tables import table_path

CHUNK = 1024
STEP = 896
STRIDE = 4
EMBEDDING = 4
FILTERS = 32
HIDDEN = 24
#: Most labelled documents that the network learns from.
TRAINING_DOCS = 5000
PAD = 256

Parameters = dict[str, np.ndarray]


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All chunks of the texts (rows of byte values, padded), their text and their filled share."""
    owner, rows = [], []
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - (CHUNK - STEP)), STEP):
            owner.append(i)
            rows.append(text[start:start + CHUNK])
    lengths = np.array([len(r) for r in rows])
    out = np.frombuffer(b"".join(r.ljust(CHUNK, b"\0") for r in rows), np.uint8).reshape(-1, CHUNK).astype(np.int16)
    out[np.arange(CHUNK) >= lengths[:, None]] = PAD
    return out, np.array(owner), (lengths / CHUNK).astype(np.float32)


def new_parameters(rng: np.random.Generator) -> Parameters:
    def normal(*shape: int) -> np.ndarray:
        return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

    return {
        "embedding": rng.standard_normal((PAD + 1, EMBEDDING)).astype(np.float32), "filters": normal(2 * STRIDE * EMBEDDING, FILTERS),
        "filter_bias": np.zeros(FILTERS, np.float32), "hidden": normal(FILTERS + 1, HIDDEN),
        "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, 1), "out_bias": np.zeros(1, np.float32),
    }


def respond(p: Parameters, rows: np.ndarray) -> np.ndarray:
    """Every filter's response at every place: filters span two strides, so neighbours overlap."""
    halves = p["embedding"][rows].reshape(len(rows), CHUNK // STRIDE, STRIDE * EMBEDDING)
    first, second = np.split(p["filters"], 2)
    return halves[:, :-1] @ first + halves[:, 1:] @ second


def chunk_scores(p: Parameters, rows: np.ndarray, filled: np.ndarray) -> np.ndarray:
    out = np.empty(len(rows), np.float32)
    for at in range(0, len(rows), 64):
        part = slice(at, at + 64)
        pooled = np.maximum(respond(p, rows[part]).max(axis=1) + p["filter_bias"], 0)
        hidden = np.maximum(np.column_stack([pooled, filled[part]]) @ p["hidden"] + p["hidden_bias"], 0)
        out[part] = (hidden @ p["out"] + p["out_bias"])[:, 0]
    return out


def probabilities(p: Parameters, texts: list[bytes]) -> np.ndarray:
    """Probability of good quality of each whole text."""
    rows, owner, filled = chunks(texts)
    n = np.bincount(owner, minlength=len(texts))
    mean = np.bincount(owner, chunk_scores(p, rows, filled), len(texts)) / n
    return 1 / (1 + np.exp(-np.clip(mean, -30, 30)))


def gradients(p: Parameters, rows: np.ndarray, filled: np.ndarray, target: np.ndarray, weight: np.ndarray) -> Parameters:
    """Gradients of the weighted log loss; each filter learns from its strongest place in a chunk."""
    response = respond(p, rows)
    place = response.argmax(axis=1)
    pooled = np.take_along_axis(response, place[:, None], 1)[:, 0] + p["filter_bias"]
    x = np.column_stack([np.maximum(pooled, 0), filled])
    before = x @ p["hidden"] + p["hidden_bias"]
    hidden = np.maximum(before, 0)
    score = (hidden @ p["out"] + p["out_bias"])[:, 0]
    error = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - target) * weight).astype(np.float32)[:, None]
    to_hidden = (error @ p["out"].T) * (before > 0)
    to_pooled = (to_hidden @ p["hidden"].T)[:, :-1] * (pooled > 0)
    spans = rows[np.arange(len(rows))[:, None, None], place[:, :, None] * STRIDE + np.arange(2 * STRIDE)]
    seen = p["embedding"][spans].reshape(len(rows), FILTERS, -1)
    to_embedding = np.zeros_like(p["embedding"])
    np.add.at(to_embedding, spans, (to_pooled[:, :, None] * p["filters"].T).reshape(*spans.shape, EMBEDDING))
    return {
        "embedding": to_embedding, "filters": np.einsum("nfk,nf->kf", seen, to_pooled), "filter_bias": to_pooled.sum(0),
        "hidden": x.T @ to_hidden, "hidden_bias": to_hidden.sum(0), "out": hidden.T @ error, "out_bias": error.sum(0),
    }


def train(texts: list[bytes], labels: np.ndarray, steps: int = 1600, batch: int = 128, rate: float = 0.004, seed: int = 1) -> Parameters:
    """Fit the network (Adam). Every document weighs the same; without labels it stays undecided."""
    rng = np.random.default_rng(seed)
    p = new_parameters(rng)
    if not texts:
        return {k: np.zeros_like(v) for k, v in p.items()}
    rows, owner, filled = chunks(texts)
    target = labels[owner].astype(np.float32)
    share = (1 / np.bincount(owner))[owner]
    mean, square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    step = 0
    while step < steps:
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            part = order[at:at + batch]
            step += 1
            now = rate * max(0.02, 1 - step / steps)
            for k, g in gradients(p, rows[part], filled[part], target[part], share[part] / share[part].sum()).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                p[k] -= (now * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)
    return p


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from: a quarter of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def fit_quality_model(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> Parameters:
    """Train on at most ``most_docs`` labelled documents, chosen by hash among those not held out."""
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", F.col("quality").cast("int").alias("quality"))
              .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_docs))
    sample = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").toPandas()
    sample = sample.sort_values(["doc_id", "text"])
    return train([t.encode("utf-8", "replace") for t in sample["text"]], sample["quality"].to_numpy())


def score_quality(docs: DataFrame, model: Parameters, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``threshold`` on) for every row of ``docs``.

    Whole texts are scored; a null text scores as an empty one. Other columns are ignored.
    """

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            scores = [probabilities(model, part) for _, part in blocks(frame.pop("text"))]
            yield frame.assign(score=np.concatenate(scores).astype(float) if scores else [])

    kept = docs.select("doc_id", held_out().alias("held_out"), "text")
    scored = kept.mapInPandas(score, f"doc_id {kept.schema['doc_id'].dataType.simpleString()}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, model: Parameters, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores ``threshold`` or more."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows stay in Arrow's memory; only a few texts at a time become Python's, too.
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                scores = [probabilities(model, part) for _, part in blocks(rows.column("text").to_pylist())]
                yield rows.filter(pa.array(np.concatenate(scores) >= threshold))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents of a folder, learned from its labels."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return score_quality(docs, fit_quality_model(docs, spark.read.parquet(table_path(folder, "labels"))))
