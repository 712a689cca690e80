"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables, and works on
all that the stage before it kept. Stages return the columns of the documents; the last
one returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm import line_copies, mixing, near_copies, packing, quality_model
from registrar.sources.tables import table_path
from registrar.sources.workspace import new_run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, trained on the folder's labels, finds more likely good than bad."""
    model = quality_model.fit_quality_model(docs, spark.read.parquet(table_path(folder, "labels")))
    return quality_model.keep_good(docs, model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without lines that repeat earlier ones; documents of which no word is left go."""
    cleaned = line_copies.remove_repeated_lines(docs.drop("n_lines", "n_removed"))
    left = (F.col("n_removed") == 0) | F.col("text").rlike(mixing.WORD)
    cleaned = cleaned.where(F.coalesce(left, F.lit(True)))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, once; documents without an id can't be told apart and stay."""
    known = docs.where("doc_id is not null")
    groups = near_copies.group_near_copies(known)
    kept = known.join(groups.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(docs.where("doc_id is null")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_rows(docs).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is a Parquet table of its own."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    out = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
