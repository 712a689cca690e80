"""Several tables that move together: each run adds to all of them with one commit.

A run writes its tables into a folder of its own. One small file, created last, makes them
all part of the register at once and names the months that the run finished. A run that
stopped before is as if it had never been, and nothing a commit refers to is written again.

Most tables are logs: a run adds rows. A keyed table is split by hash of its key into parts,
and a run rewrites only those parts in which a row changed; the commit says where each part lies.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.sources.workspace import hadoop_fs, list_dirs, new_run, read_text

PARTS = 64


def part_of(key: str) -> Column:
    """The part of a keyed table that holds a row."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


class RegisterStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def commits(self) -> list[dict]:
        """What each finished run committed, in order: one small entry per run."""
        found = []
        while (text := read_text(self.spark, f"{self.root}/commits/{len(found):06d}.json")) is not None:
            found.append(json.loads(text))
        return found

    def months(self) -> set[str]:
        """The months that finished runs cover."""
        return {month for commit in self.commits() for month in commit["months"]}

    def read(self, name: str, schema: T.StructType | str) -> DataFrame:
        """A log's rows from all finished runs."""
        return self._read([f"{commit['folder']}/{name}" for commit in self.commits()], schema)

    def read_parts(self, name: str, schema: T.StructType | str, parts: list[int] | None = None) -> DataFrame:
        """A keyed table as the last commit left it, or only some parts of it."""
        commits = self.commits()
        held = commits[-1]["parts"].get(name, {}) if commits else {}
        return self._read([f"{folder}/{name}/part={part}" for part, folder in held.items() if parts is None or int(part) in parts], schema)

    def _read(self, paths: list[str], schema: T.StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def begin(self) -> str:
        """A folder for the tables of a new run."""
        return new_run(self.root)

    def rewrite_parts(self, folder: str, name: str, changed: DataFrame, schema: T.StructType | str, key: str,
                      touched: DataFrame | None = None) -> dict[str, str | None]:
        """Write the parts of a keyed table that hold a touched key: ``changed`` and the rows of all other keys.

        ``touched`` (a stored table, by default ``changed`` itself) names the keys whose old rows go.
        Returns where each rewritten part lies, None for one that has no rows any more.
        """
        touched = changed if touched is None else touched
        # At most PARTS numbers come to the driver.
        parts = [row[0] for row in touched.select(part_of(key)).distinct().collect()]
        if parts:
            kept = self.read_parts(name, schema, parts).join(touched.select(key), key, "left_anti")
            kept.unionByName(changed).withColumn("part", part_of(key)).repartition("part").write.partitionBy("part").parquet(f"{folder}/{name}")
        written = list_dirs(self.spark, f"{folder}/{name}")
        return {str(n): folder if f"part={n}" in written else None for n in parts}

    def commit(self, folder: str, months: list[str], rewritten: dict[str, dict[str, str | None]], after: int) -> None:
        """Make a run's tables count, if ``after`` runs are finished; raises if another run was faster."""
        commits = self.commits()
        parts = dict(commits[-1]["parts"]) if commits else {}
        for name, places in rewritten.items():
            parts[name] = {n: place for n, place in (parts.get(name, {}) | places).items() if place}
        fs, path = hadoop_fs(self.spark, f"{self.root}/commits/{after:06d}.json")
        _, draft = hadoop_fs(self.spark, f"{folder}/_commit.json")
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"folder": folder, "months": months, "parts": parts}).encode()))
        finally:
            stream.close()
        fs.mkdirs(path.getParent())
        # A rename shows the whole file or none, and fails where another run's commit stands.
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError("another run committed meanwhile; run again")
