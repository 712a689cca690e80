"""Streams over captures landing in several files, stopped and restarted, against batch jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import rows_of_spark
from registrar.operators import attempts, worklist
from registrar.operators.dedup import dedup_first
from registrar.plans import runs
from registrar.sources.tables import Tables
from registrar.streaming import ingest


def _land(df, folder, parts, descending=False):
    """Split ``df`` by ingest_seq range into ``parts`` files under ``folder/part=i``."""
    order = F.col("ingest_seq").desc() if descending else F.col("ingest_seq")
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/part={i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _same(a, b):
    assert sorted(rows_of_spark(a), key=repr) == sorted(rows_of_spark(b), key=repr)


def test_unique_licenses_stream_restarts_and_late_rows(spark, sf01):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log = Tables(spark, sf01).index_log
    paths = _land(log, f"{tmp}/parts", 4, descending=True)
    source, out = f"{tmp}/source", f"{tmp}/out"
    spark.read.parquet(paths[0]).write.parquet(f"{source}/f000")
    spark.read.parquet(paths[1]).write.parquet(f"{source}/f001")
    ingest.unique_licenses_stream(spark, source, out, files_per_batch=1)
    spark.read.parquet(paths[2]).write.parquet(f"{source}/f002")
    spark.read.parquet(paths[3]).write.parquet(f"{source}/f003")
    ingest.unique_licenses_stream(spark, source, out, files_per_batch=1)
    cols = ["license", "run_month", "name", "detail_url", "query_letter", "seen_at", "ingest_seq"]
    _same(ingest.read_unique_licenses(spark, out), dedup_first(log).select(*cols))


def test_index_ingest_stream_equals_repair_job(spark, sf01):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    fetches = Tables(spark, sf01).listing_fetches
    paths = _land(fetches, f"{tmp}/parts", 3)
    source, out = f"{tmp}/source", f"{tmp}/out"
    spark.read.parquet(paths[0]).write.parquet(f"{source}/f000")
    ingest.index_ingest_stream(spark, source, out, files_per_batch=1)
    spark.read.parquet(paths[1]).write.parquet(f"{source}/f001")
    spark.read.parquet(paths[2]).write.parquet(f"{source}/f002")
    ingest.index_ingest_stream(spark, source, out, files_per_batch=1)
    batch = runs.index_repair_run(spark, sf01, f"{tmp}/batch", use_cursor=False)
    _same(ingest.read_by_source_snapshot(spark, out), batch)
    graded = attempts.grade_pages(attempts.listing_attempts(fetches))
    _same(ingest.read_stream_log(spark, out, "page_log").select(*runs.PAGE_LOG_COLUMNS), attempts.page_log(graded))


def test_detail_ingest_stream_emits_each_key_once(spark, sf01):
    tmp = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, sf01)
    paths = _land(t.detail_fetches, f"{tmp}/parts", 3)
    source, out = f"{tmp}/source", f"{tmp}/out"
    spark.read.parquet(paths[0]).write.parquet(f"{source}/f000")
    spark.read.parquet(paths[1]).write.parquet(f"{source}/f001")
    ingest.detail_ingest_stream(spark, source, t.detail_worklist, t.done_keys, out, files_per_batch=1)
    spark.read.parquet(paths[2]).write.parquet(f"{source}/f002")
    ingest.detail_ingest_stream(spark, source, t.detail_worklist, t.done_keys, out, files_per_batch=1)
    want = worklist.detail_enrich(t.detail_worklist, t.detail_fetches, t.done_keys)
    got = ingest.read_stream_records(spark, out, want.columns)
    assert got.groupBy("row_index").count().where("count > 1").count() == 0
    keys = worklist.with_record_key(t.detail_worklist).select("row_index", "record_key")
    assert got.join(keys, "row_index").groupBy("record_key").count().where("count > 1").count() == 0
    # Keys fetched in one month only: the stream's records equal the batch records.
    # A key re-fetched in a later month after its first month was decided keeps the
    # record emitted first, since a key is emitted at most once.
    single = t.detail_fetches.groupBy("record_key").agg(F.count_distinct("run_month").alias("m")).where("m = 1")
    one_month = keys.join(single, "record_key", "left_semi").select("row_index")
    _same(got.join(one_month, "row_index", "left_semi"), want.join(one_month, "row_index", "left_semi"))
