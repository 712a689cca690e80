"""A SparkSession configured for the register jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "registrar", shuffle_partitions: int = 8) -> SparkSession:
    """Session with adaptive execution (runtime join choice, skew splitting, partition
    coalescing), UTC session time, no web UI and a RocksDB state store (streaming state
    kept off the JVM heap, so per-license state can grow large). Arrow batches to the
    page tokenizer hold at most 1,000 pages, which bounds Python memory for long pages.
    Checkpointed intermediate results are removed once nothing refers to them.
    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the data
    (about 128-256 MB per partition)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )
