"""Where jobs keep their outputs and state: the session's shared checkpoint folder.

On a cluster ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS,
object store, shared mount). Jobs write their tables there and read them back, which
also cuts long lineages. Only a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one up only for a local session lacking it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="registrar-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, under the shared folder: ``<shared>/<job>/<id>``."""
    return f"{shared_folder(spark)}/registrar/{job}/{uuid.uuid4().hex}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, for listing and markers."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` ([] when it does not exist)."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or state file through the Hadoop file system."""
    fs, jpath = hadoop_fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_run(state: str) -> str:
    """A folder for the next run of a job that keeps its state under ``state``."""
    return f"{state}/runs/{datetime.now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def commit_run(spark: SparkSession, run: str) -> None:
    """Mark a run as finished, after everything else; what it wrote counts from now on."""
    write_text(spark, f"{run}/_COMMITTED", "")


def committed_runs(spark: SparkSession, state: str) -> list[str]:
    """The folders of the finished runs under ``state``, in the order in which they began."""
    runs = [f"{state}/runs/{name}" for name in list_dirs(spark, f"{state}/runs")]
    return [run for run in runs if path_exists(spark, f"{run}/_COMMITTED")]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table below the shared folder and read it from there.

    Used where one expensive stage (page tokenizing) feeds two branches of a plan, so
    it is not recomputed per branch; it also cuts the lineage, which keeps recovery
    after a lost executor short. The table is compressed, branches read only the columns
    they use, and its known size lets small tables be broadcast.
    """
    folder = new_run_folder(df.sparkSession, "tables")
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# ---- outputs that a later run replaces --------------------------------------------------


def _versions(spark: SparkSession, target: str) -> list[str]:
    return [name for name in list_dirs(spark, target) if name[:1] == "v" and name[1:].isdigit()]


def new_version(spark: SparkSession, target: str) -> str:
    """Where the next version of an output goes: ``<target>/v000001`` and so on."""
    return f"{target}/v{max((int(name[1:]) for name in _versions(spark, target)), default=0) + 1:06d}"


def current_version(spark: SparkSession, target: str) -> str:
    """The folder of an output's latest complete version; ``target`` itself if it has no versions.

    A version is complete once Spark has marked it so, after its last row. Older ones stay
    for readers that began with them and can be expired by age.
    """
    for name in sorted(_versions(spark, target), reverse=True):
        if path_exists(spark, f"{target}/{name}/_SUCCESS"):
            return f"{target}/{name}"
    return target


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Make ``df`` the content of a table that earlier runs may have written, and read it back."""
    path = new_version(df.sparkSession, target)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
