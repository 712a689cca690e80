"""Keep-first deduplication, duplicate audits and the merge of the two index logs.

Keys compare exactly: no trimming, no case folding; null and '' are one blank key.
"First" is an explicit order column (``ingest_seq``, load order), never file order.

Scale: every job here is one hash-partitioned aggregation on the key. The aggregation
is split into a map-side partial step and a final step, so a hot key (one pinned
listing may hold a large share of all rows) collapses to one row per input partition
before the shuffle; no window is ever opened over a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registrar.functions.text import blank

BLANK_KEY = "__key"


def key_col(df: DataFrame, key: str) -> Column:
    """The comparison key: the column itself, null read as ''."""
    return blank(F.col(key))


def dedup_first(df: DataFrame, key: str = "license", order: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """One row per key: the whole row that is first by ``order``; the key shown with null as ''.

    Implemented as ``min(struct(order..., row...))`` per key, which Spark aggregates
    partially before the shuffle, so hot keys do not concentrate rows in one task.
    """
    others = [c for c in df.columns if c != key]
    packed = F.struct(
        *[F.col(o).alias(f"__order{i}") for i, o in enumerate(order)],
        *[F.col(c) for c in others],
    )
    winners = df.groupBy(key_col(df, key).alias(key)).agg(F.min(packed).alias("__first"))
    return winners.select(*[F.col(key) if c == key else F.col("__first")[c].alias(c) for c in df.columns])


def key_counts(df: DataFrame, key: str = "license") -> DataFrame:
    """Rows per key (``__key``, ``n``)."""
    return df.groupBy(key_col(df, key).alias(BLANK_KEY)).agg(F.count(F.lit(1)).alias("n"))


def duplicate_rows(df: DataFrame, key: str = "license") -> DataFrame:
    """Every row whose key occurs in two or more rows, unchanged (a null key stays null).

    The duplicated keys are found by an aggregation, then the rows are kept with a
    left-semi join; adaptive execution turns that join into a broadcast when the key
    set proves small at run time and splits a skewed key's partition otherwise.
    """
    dup_keys = key_counts(df, key).where(F.col("n") >= 2).select(BLANK_KEY)
    tagged = df.withColumn(BLANK_KEY, key_col(df, key))
    return tagged.join(dup_keys, BLANK_KEY, "left_semi").drop(BLANK_KEY)


def duplicate_summary(df: DataFrame, key: str = "license") -> DataFrame:
    """One row: total_rows, unique_licenses, duplicate_groups, duplicate_rows."""
    counts = key_counts(df, key)
    dup = F.col("n") >= 2
    return counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("unique_licenses"),
        F.count_if(dup).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def duplicate_review(df: DataFrame, key: str = "license", order: str = "ingest_seq") -> DataFrame:
    """The duplicate rows with null keys shown as '', sorted by key then ``order``."""
    rows = duplicate_rows(df, key).withColumn(key, key_col(df, key))
    return rows.orderBy(F.col(key).asc(), F.col(order).asc())


def union_sources(*sources: DataFrame, fill: str = "") -> DataFrame:
    """Bag union by column name, tagging rows with ``source_rank`` 1, 2, ... in argument order.

    A column missing from a source is ``fill`` in its rows; nothing is dropped or merged.
    """
    columns: list[str] = []
    for df in sources:
        columns += [c for c in df.columns if c not in columns]
    out = None
    for rank, df in enumerate(sources, start=1):
        fields = {f.name: f.dataType for s in sources for f in s.schema.fields}
        part = df.select(
            F.lit(rank).cast("int").alias("source_rank"),
            *[
                F.col(c) if c in df.columns else F.lit(fill).cast(fields[c]).alias(c)
                for c in columns
            ],
        )
        out = part if out is None else out.unionByName(part)
    return out


def merge_dedup(*sources: DataFrame, key: str = "license") -> DataFrame:
    """Union the sources, then keep one row per key; an earlier source always wins."""
    union = union_sources(*sources)
    first = dedup_first(union, key, order=("source_rank", "ingest_seq"))
    return first.select(key, *[c for c in union.columns if c != key])


def merge_counts(letter_log: DataFrame, az_log: DataFrame, key: str = "license") -> DataFrame:
    """One row: letter_rows, az_rows, combined_rows and unique_licenses, from one aggregation."""
    union = union_sources(letter_log.select(key), az_log.select(key))
    per_key = union.groupBy(key_col(union, key).alias(BLANK_KEY)).agg(
        F.count_if(F.col("source_rank") == 1).alias("a"),
        F.count_if(F.col("source_rank") == 2).alias("b"),
    )
    return per_key.agg(
        F.coalesce(F.sum("a"), F.lit(0)).cast("long").alias("letter_rows"),
        F.coalesce(F.sum("b"), F.lit(0)).cast("long").alias("az_rows"),
        F.coalesce(F.sum(F.col("a") + F.col("b")), F.lit(0)).cast("long").alias("combined_rows"),
        F.count(F.lit(1)).cast("long").alias("unique_licenses"),
    )
