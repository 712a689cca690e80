"""Structured Streaming ingest of index rows, listing captures and detail captures.

All three streams follow one pattern:

- the source is a folder of Parquet files (new captures land as new files), read with a
  declared schema, optionally a few files per micro-batch;
- ``foreachBatch`` writes each batch's outputs into folders keyed by the batch id and
  overwrites them when a batch is replayed after a failure, so a replay adds nothing;
- the query's checkpoint lives under the job folder, so a restart resumes from the
  last committed batch;
- a reader assembles the current table from the per-batch outputs.

Per-batch work only touches what the batch changed: the licenses in it, the listing
runs it brought attempts for, the record keys it brought fetches for.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.config import DEFAULT, SiteConfig
from registrar.functions.text import blank, normalize_space
from registrar.operators import attempts, snapshot, worklist
from registrar.operators.dedup import dedup_first
from registrar.sources.tables import BY_SOURCE_SNAPSHOT, DETAIL_FETCHES, INDEX_LOG, LISTING_FETCHES
from registrar.sources.workspace import hadoop_fs, list_dirs, materialize, path_exists

INDEX_COLUMNS = ["license", "run_month", "name", "detail_url", "query_letter", "seen_at", "ingest_seq"]
# Hash buckets of record keys: detail state is partitioned by them, and a batch reads only
# the buckets of the keys it brought.
KEY_BUCKETS = 64


def stream_source(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files (sub-folders included, as
    each landed batch may be a folder of parts), or one Parquet file."""
    fs, jpath = hadoop_fs(spark, path)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.option("recursiveFileLookup", "true").parquet(path)


def _run(stream: DataFrame, handler, out: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


class BatchOutputs:
    """One per-batch output of a stream: ``<root>/batch=<id>/try=<n>``.

    Every attempt of a batch writes a new ``try`` folder, so a batch replayed after a
    failure deletes nothing; readers take, per batch, the latest try that completed
    (Spark's ``_SUCCESS`` marker), so a replayed batch still counts once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, df: DataFrame, batch_id: int, partition_by: tuple[str, ...] = ()) -> DataFrame:
        path = f"{self.root}/batch={batch_id:09d}/try={time.time_ns()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return self.spark.read.parquet(path)

    def _paths(self, upto: int | None, before: int | None) -> list[str]:
        paths = []
        for name in list_dirs(self.spark, self.root):
            if not name.startswith("batch="):
                continue
            batch = int(name.split("=", 1)[1])
            if (upto is not None and batch > upto) or (before is not None and batch >= before):
                continue
            tries = sorted(
                (int(t.split("=", 1)[1]), t)
                for t in list_dirs(self.spark, f"{self.root}/{name}")
                if t.startswith("try=") and path_exists(self.spark, f"{self.root}/{name}/{t}/_SUCCESS")
            )
            if tries:
                paths.append(f"{self.root}/{name}/{tries[-1][1]}")
        return paths

    def read(self, upto: int | None = None, before: int | None = None) -> DataFrame | None:
        """Rows of the completed batches (up to / before a batch id) with a ``batch`` column."""
        paths = self._paths(upto, before)
        if not paths:
            return None
        return self.spark.read.option("basePath", self.root).parquet(*paths).drop("try")


# ---- unique licenses --------------------------------------------------------------------


def unique_licenses_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                           available_now: bool = True):
    """Keep the unique-license table (first row per license by ingest_seq) as index rows
    arrive, in any order.

    The per-license winner is kept by a streaming aggregation in the state store; each
    batch writes the licenses whose winner changed. ``read_unique_licenses`` gives the
    table.
    """
    rows = stream_source(spark, source, INDEX_LOG, files_per_batch)
    key = F.coalesce(F.col("license"), F.lit("")).alias("license")
    packed = F.struct(F.col("ingest_seq").alias("o"), *[F.col(c) for c in INDEX_COLUMNS if c != "license"])
    winners = rows.groupBy(key).agg(F.min(packed).alias("w")).select(
        "license", *[F.col("w")[c].alias(c) for c in INDEX_COLUMNS if c != "license"]
    )

    changes = BatchOutputs(spark, f"{out}/changes")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes.write(batch, batch_id)

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{out}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def read_unique_licenses(spark: SparkSession, out: str) -> DataFrame:
    """The current unique-license table: the earliest winner written per license."""
    changes = BatchOutputs(spark, f"{out}/changes").read()
    if changes is None:
        return spark.createDataFrame([], INDEX_LOG).select(*INDEX_COLUMNS)
    return dedup_first(changes.select(*INDEX_COLUMNS)).select(*INDEX_COLUMNS)


# ---- listing captures -------------------------------------------------------------------

RUN_KEY = attempts.RUN_KEY


def index_ingest_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None,
                        available_now: bool = True, cfg: SiteConfig = DEFAULT):
    """Ingest listing captures: tokenize each batch once, keep the compact attempts, regrade
    every page of the runs the batch touched, publish their page choices, page-log rows,
    raw index rows and the by-source snapshot of the months they belong to.

    ``read_by_source_snapshot`` gives the snapshot, which equals the batch repair job
    over all captures once every capture has arrived.
    """
    fetches = stream_source(spark, source, LISTING_FETCHES, files_per_batch)

    store = {name: BatchOutputs(spark, f"{out}/{name}") for name in ("attempts", "pages", "page_log", "raw_index_log",
                                                                     "snapshot")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        feats = attempts.listing_attempts(batch, cfg)
        new = store["attempts"].write(feats, batch_id, ("run_month", "query_letter"))
        # The runs a batch touches are bounded by letters x months, so they become a
        # literal filter on the partition columns and only those runs' files are read.
        runs = [(r["run_month"], r["query_letter"]) for r in new.select(*RUN_KEY).distinct().collect()]
        if not runs:
            return
        in_runs = F.lit(False)
        for month, letter in runs:
            in_runs = in_runs | ((F.col("run_month") == month) & (F.col("query_letter") == letter))
        touched = store["attempts"].read(upto=batch_id).where(in_runs).drop("batch")
        # Like the batch job, process pages 1..N of runs that have a page 1.
        with_first = touched.where(F.col("page") == 1).select(*RUN_KEY).distinct()
        graded = (
            attempts.grade_pages(touched, cfg)
            .join(with_first, RUN_KEY, "left_semi")
            .where(F.col("page") <= F.col("total_pages"))
        )
        pages = store["pages"].write(graded, batch_id, ("run_month",))
        store["page_log"].write(attempts.page_log(pages), batch_id)
        store["raw_index_log"].write(_sightings_of(pages), batch_id)
        current = current_pages(spark, out, upto=batch_id, months=sorted({m for m, _ in runs}))
        store["snapshot"].write(snapshot.snapshot_upsert_by_source(None, _sightings_of(current)), batch_id)

    return _run(fetches, handle, out, available_now)


def _sightings_of(pages: DataFrame) -> DataFrame:
    return pages.select(
        "run_month", "query_letter",
        F.col("chosen_seq").alias("seq"),
        F.date_trunc("second", F.col("fetched_at")).cast("timestamp_ntz").alias("seen_at"),
        F.posexplode("items").alias("pos", "item"),
    ).select("run_month", "query_letter", "seq", "seen_at", "pos", "item.license", "item.name", "item.detail_url")


def _latest_per(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch per key (batches hold whole groups for their keys)."""
    newest = df.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return df.join(newest, keys + ["batch"], "left_semi")


def current_pages(spark: SparkSession, out: str, upto: int | None = None, months: list[str] | None = None) -> DataFrame:
    """The latest grading of every page: a run regraded in a batch replaces all its pages.

    ``months`` limits the read to those month partitions of every batch."""
    pages = BatchOutputs(spark, f"{out}/pages").read(upto=upto)
    if months is not None:
        pages = pages.where(F.col("run_month").isin(months))
    return _latest_per(pages, RUN_KEY).drop("batch")


def read_stream_log(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    """A per-run log of the listing stream (``page_log`` or ``raw_index_log``): each run's
    rows from the batch that last regraded it, so every final row appears once."""
    log = BatchOutputs(spark, f"{out}/{name}").read()
    return None if log is None else _latest_per(log, RUN_KEY).drop("batch")


def read_by_source_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The by-source snapshot: per run month, the rows published by its latest batch."""
    snap = BatchOutputs(spark, f"{out}/snapshot").read()
    if snap is None:
        return spark.createDataFrame([], BY_SOURCE_SNAPSHOT)
    return _latest_per(snap, ["run_month"]).select(*BY_SOURCE_SNAPSHOT.fieldNames())


# ---- detail captures --------------------------------------------------------------------


def detail_ingest_stream(spark: SparkSession, source: str, worklist_df: DataFrame, done_df: DataFrame, out: str,
                         files_per_batch: int | None = None, available_now: bool = True, retry_failed: bool = False,
                         cfg: SiteConfig = DEFAULT):
    """Ingest detail captures, handling each record key at most once across restarts.

    Per batch: keep attempt metadata and the parsed successful pages, regroup the keys
    the batch touched, and emit the pending work-list rows whose latest-month group is
    decided (a success, or all attempts failed), unless an earlier batch already did.
    With ``retry_failed`` keys done as failed before the stream started are pending again.
    Records, failures, new done keys and counters are written per batch id.
    """
    fetches = stream_source(spark, source, DETAIL_FETCHES, files_per_batch)
    bound = worklist.bind_columns(worklist_df.columns, cfg)
    # The work list and the initial done keys are static: derive the pending rows once.
    pending = materialize(
        worklist.pending_records(worklist_df, done_df, retry_failed, cfg).select("row_index", "record_key")
    )

    store = {name: BatchOutputs(spark, f"{out}/{name}") for name in ("attempts", "parsed", "records", "failures",
                                                                     "done_keys", "counters")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("record_key"), F.lit(KEY_BUCKETS)).cast("int").alias("bucket")
        new = store["attempts"].write(batch.drop("html").withColumn("bucket", bucket), batch_id, ("bucket",))
        parsed_now = worklist.parsed_pages(batch, cfg, keep=("record_key",)).withColumn("bucket", bucket)
        store["parsed"].write(parsed_now, batch_id, ("bucket",))
        # At most KEY_BUCKETS values: every later read is pruned to these partitions.
        buckets = [r[0] for r in new.select("bucket").distinct().collect()]
        if not buckets:
            return
        keys = new.select("record_key").distinct()
        in_buckets = F.col("bucket").isin(buckets)
        seen = store["attempts"].read(upto=batch_id).where(in_buckets).drop("batch", "bucket")
        groups = attempts.latest_group(attempts.first_success(seen.join(keys, "record_key", "left_semi"), cfg))
        decided = groups.where((F.col("outcome") == "success") | (F.col("attempts") >= cfg.detail_attempts))
        earlier = store["done_keys"].read(before=batch_id)
        if earlier is not None:
            decided = decided.join(earlier.where(in_buckets).select("record_key"), "record_key", "left_anti")
        rows = pending.join(decided, "record_key")
        ok = rows.where(F.col("outcome") == "success")
        bad = rows.where(F.col("outcome") == "failed")
        parsed = (
            store["parsed"].read(upto=batch_id).where(in_buckets).drop("batch", "bucket", "record_key")
            .dropDuplicates(["ingest_seq"])
            .withColumnRenamed("ingest_seq", "chosen_seq")
        )
        recs = store["records"].write(_enriched(worklist_df, ok, parsed, bound, cfg), batch_id)
        failures = worklist_df.join(bad.select("row_index", "error"), "row_index").select(
            "row_index",
            normalize_space(worklist.role(worklist_df, bound, "license")).alias("license"),
            normalize_space(worklist.role(worklist_df, bound, "name")).alias("name"),
            "error",
        )
        fails = store["failures"].write(failures, batch_id)
        done_now = rows.select(
            "record_key", "outcome", "run_month", F.current_timestamp().cast("timestamp_ntz").alias("done_at")
        ).withColumn("bucket", bucket)
        store["done_keys"].write(done_now, batch_id, ("bucket",))
        before = done_df.select("record_key", "outcome")
        if earlier is not None:
            before = before.unionByName(earlier.select("record_key", "outcome"))
        store["counters"].write(worklist.run_counters(before, recs, fails), batch_id)

    return _run(fetches, handle, out, available_now)


def _enriched(worklist_df: DataFrame, ok: DataFrame, parsed: DataFrame, bound, cfg: SiteConfig) -> DataFrame:
    rows = worklist_df.join(ok.select("row_index", F.col("run_month").alias("__month"), "chosen_seq"), "row_index")
    joined = rows.join(parsed, "chosen_seq")
    own = []
    for c in worklist_df.columns:
        if c == "row_index":
            own.append(F.col("row_index"))
        elif c == "run_month":
            own.append(F.col("__month").alias("run_month"))
        else:
            own.append(blank(F.col(f"`{c}`").cast("string")).alias(c))
    return joined.select(
        *own,
        F.lit("success").alias("scrape_status"),
        F.lit(cfg.detail_post_url).alias("detail_post_url"),
        *worklist.request_columns(joined, bound, cfg),
        *[F.col(c) for c in worklist.PARSED_COLUMNS],
    )


def read_stream_records(spark: SparkSession, out: str, columns: list[str]) -> DataFrame | None:
    """Every record the detail stream emitted (each record key at most once)."""
    records = BatchOutputs(spark, f"{out}/records").read()
    return None if records is None else records.select(*columns)
