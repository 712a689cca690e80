"""Count the tokens of every text without encoding most of it.

Which strings of the vocabulary encode alone as one token is settled once, before any
text is read. A word that is such a string counts as one token right away; only other
words are merged, and each distinct one once per task.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.hashing import blocks
from registrar.llm.word_pieces import SPACE, WordTable, encode_words, load_model
from registrar.sources.tables import table_path

#: Texts with more tokens are over the limit.
LIMIT = 4096


def whole_tokens(model) -> frozenset[str]:
    """The words (with their space) that the model encodes as exactly one token."""
    ids = [i for i in range(model.get_piece_size()) if model.id_to_piece(i).startswith(SPACE)]
    strings = [model.id_to_piece(i) for i in ids]
    return frozenset(s for i, s, alone in zip(ids, strings, encode_words(model, strings)) if alone == [i])


def count_tokens(docs: DataFrame, model_path: str, limit: int = LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) for every row of ``docs``.

    ``model_path`` is a sentencepiece BPE model that every executor can read. No begin or
    end tokens are counted, and the strings of special tokens are ordinary text. Null and
    empty texts have no bytes and no tokens. Repeated rows and null ids are kept as they
    are, other columns are ignored, and an empty table gives an empty result.
    """
    whole = whole_tokens(load_model(model_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = WordTable(load_model(model_path), len, dict.fromkeys(whole, 1))
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            n = [sum(found) for start, held in blocks(texts) for found in lengths.of_texts(texts[start:start + len(held)])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return sized.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a folder; TOKENIZER_DIR names the tokenizers' folder."""
    return count_tokens(spark.read.parquet(table_path(folder, "documents")), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
