"""Filter documents by rules whose limits follow each language and source.

Counts of every text give four traits: symbols per character, repeated words, repeated
lines and word length. For each language and source, quantile sketches of the traits set
the limits: the upper quartile plus three times the distance between the quartiles, plus
a small allowance so that a uniform source doesn't reject ordinary variation. A source is
judged by its own texts whatever its size, as they can differ from the rest of its language.
The limits are then joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registrar.llm.hashing import blocks
from registrar.llm.words import ngram_hashes, word_hashes
from registrar.sources.tables import table_path
from registrar.sources.workspace import materialize

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
#: Allowance above the sketches' limits, in the traits' own units.
TRAITS = {"symbol_share": 0.05, "repeat_share": 0.1, "dup_line_share": 0.3, "word_length": 1.5}
FENCE = 3.0


def repeated_words(texts: list[bytes], window: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words and those in ``window``-word runs found at least twice in it."""
    words, owner = word_hashes(texts)
    grams, first = ngram_hashes(words, owner, window)
    order = np.lexsort((grams, owner[first]))
    same = (grams[order][1:] == grams[order][:-1]) & (owner[first[order]][1:] == owner[first[order]][:-1])
    twice = np.zeros(len(grams), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[first[twice] + k] = True
    return np.bincount(owner, minlength=len(texts)), np.bincount(owner[covered], minlength=len(texts))


def repeated_lines(text: str) -> int:
    """Lines holding a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def count_frames(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts = [t or "" for t in frame.pop("text")]
        words, repeats = [], []
        for _, part in blocks(texts):
            n, r = repeated_words(part)
            words.append(n)
            repeats.append(r)
        yield frame.assign(
            n_words=np.concatenate(words), word_chars=[len(t) - sum(map(t.count, SPACES)) for t in texts],
            n_symbols=[sum(map(t.count, SYMBOLS)) for t in texts], n_dup_lines=list(map(repeated_lines, texts)),
            n_repeat_words=np.concatenate(repeats))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source of every document with the counts of its whole text (null: empty)."""
    kept = docs.select("doc_id", "lang", "source", "text")
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    return kept.mapInPandas(count_frames, f"doc_id {types['doc_id']}, lang string, source string, {COUNTS}")


def trait_limits(traits: DataFrame) -> DataFrame:
    """One row per lang and source: ``low_word_length`` and the ``most_*`` limits."""
    sketches = [F.kll_sketch_agg_double(t).alias(t) for t in TRAITS]
    by_source = materialize(traits.groupBy("lang", "source").agg(*sketches))
    out = []
    for trait, allowance in TRAITS.items():
        low, high = (F.kll_sketch_get_quantile_double(trait, F.lit(q)) for q in (0.25, 0.75))
        out.append((high + FENCE * (high - low) + allowance).alias(f"most_{trait}"))
        if trait == "word_length":
            out.append((low - FENCE * (high - low) - allowance).alias("low_word_length"))
    return by_source.select("lang", "source", *out)


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang, source; other columns are ignored).

    ``base_failed``: under 50 words, or more than half of the words in repeated runs.
    ``kept``: not base_failed and within the limits of its language and source. A null
    text counts as empty; null languages and sources form groups of their own. Documents
    that fail the base rules don't shape the limits.
    """
    per_word = F.greatest(F.col("n_words"), F.lit(1))
    counted = materialize(text_counts(docs)).withColumns({
        "base_failed": (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
        "symbol_share": F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1)),
        "repeat_share": F.col("n_repeat_words") / per_word,
        "dup_line_share": F.col("n_dup_lines") / F.greatest(F.col("n_words") / 10.0, F.lit(1.0)),
        "word_length": F.col("word_chars") / per_word,
    })
    limits = trait_limits(counted.where(~F.col("base_failed")))
    within = F.col("word_length") >= F.col("low_word_length")
    for trait in TRAITS:
        within &= F.col(trait) <= F.col(f"most_{trait}")
    same_group = F.col("d.lang").eqNullSafe(F.col("g.lang")) & F.col("d.source").eqNullSafe(F.col("g.source"))
    return counted.alias("d").join(limits.alias("g"), same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder with their counts and the rules' verdict."""
    return apply_quality_rules(spark.read.parquet(table_path(folder, "documents")))
