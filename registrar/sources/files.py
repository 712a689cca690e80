"""Flat-file sources and sinks: headed CSV, JSON Lines and a schema-widening log.

Spark writes a file output as a folder of part files, so a "file" here is a folder.
Every CSV part carries its own header (and the byte-order mark when asked), which keeps
any subset of parts readable on its own and lets appends add parts without touching
earlier ones.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from registrar.sources.workspace import current_version, materialize, new_version

BOM = "\ufeff"
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Reader and writer options that keep text exactly as it is: doubled quotes inside
# quoted fields, no trimming, empty strings and nulls both written as empty fields.
_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": TIMESTAMP_TEXT,
    "timestampFormat": TIMESTAMP_TEXT,
    # Parts with line breaks inside fields are read whole by one task each.
    "maxRecordsPerFile": "250000",
}


def _clean_header(name: str) -> str:
    return name.replace(BOM, "").strip()


def _trim_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[_clean_header(c) for c in df.columns])


def csv_read_strings(spark: SparkSession, path: str | list[str], multiline: bool = True) -> DataFrame:
    """Read a headed CSV (or several with the same columns) as text columns; empty fields become '' and nothing is trimmed.

    Header names are trimmed (and a byte-order mark removed). ``NA`` or ``null`` stay
    text. ``multiline`` lets quoted fields hold line breaks.
    """
    opts = dict(_CSV_READ, multiLine=str(multiline).lower(), inferSchema="false")
    paths = [current_version(spark, p) for p in ([path] if isinstance(path, str) else path)]
    df = _trim_headers(spark.read.options(**opts).csv(paths))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def csv_read_inferred(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read a headed CSV inferring column types; empty fields stay null.

    Inferred integers are widened to long and timestamps are read as zone-less, so the
    parts of one log always agree on types.
    """
    opts = dict(_CSV_READ, multiLine=str(multiline).lower(), inferSchema="true")
    # Only whole 'yyyy-MM-dd HH:mm:ss' values are timestamps; a month such as '2024-03'
    # stays text (the lenient fallback parser would read it as a date).
    opts.update(timestampNTZFormat=TIMESTAMP_TEXT, timestampFormat=TIMESTAMP_TEXT, dateFormat="yyyy-MM-dd",
                enableDateTimeParsingFallback="false", preferDate="false")
    df = _trim_headers(spark.read.options(**opts).csv(current_version(spark, path)))
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.IntegerType):
            c = c.cast("long")
        elif isinstance(f.dataType, T.TimestampType):
            c = c.cast("timestamp_ntz")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _with_bom(df: DataFrame, bom: bool) -> DataFrame:
    if not bom or not df.columns:
        return df
    first = df.columns[0]
    return df.withColumnRenamed(first, BOM + first)


def csv_write(df: DataFrame, path: str, bom: bool = False, skip_empty: bool = False) -> bool:
    """Make ``df`` the content of the headed CSV output ``path``, replacing what it held;
    returns False when skipped as empty (then the output stays as it was).

    With ``bom`` every part starts with the UTF-8 byte-order mark, then the header. Each
    write adds a numbered version below ``path`` and the readers here take the latest
    complete one (``current_version``), so a stopped write replaces nothing.
    """
    if skip_empty and df.isEmpty():
        return False
    _with_bom(df, bom).write.options(**_CSV_WRITE).csv(new_version(df.sparkSession, path))
    return True


def conform(df: DataFrame, columns: Sequence[str], fill: str = "") -> DataFrame:
    """Exactly ``columns`` in this order: extra columns dropped, missing ones and nulls ``fill``."""
    have = set(df.columns)
    return df.select(
        *[
            F.coalesce(F.col(c).cast("string"), F.lit(fill)).alias(c) if c in have else F.lit(fill).alias(c)
            for c in columns
        ]
    )


def csv_append(df: DataFrame, path: str, columns: Sequence[str], bom: bool = False) -> None:
    """Append ``df`` to the CSV log at ``path`` in a fixed column order (see ``conform``).

    New parts are added beside the old ones; earlier rows are never rewritten.
    """
    _with_bom(conform(df, columns), bom).write.mode("append").options(**_CSV_WRITE).csv(path)


def jsonl_append(df: DataFrame, path: str, key_names: dict[str, str] | None = None) -> None:
    """Append one UTF-8 JSON object per row; non-ASCII text is written as itself.

    ``key_names`` renames columns to the keys written (such as dotted form fields).
    Null fields are written as JSON null rather than dropped.
    """
    key_names = key_names or {}
    out = df.select(*[F.col(c).alias(key_names.get(c, c)) for c in df.columns])
    out.write.mode("append").option("ignoreNullFields", "false").json(path)


def jsonl_read(spark: SparkSession, path: str, schema: T.StructType | None = None, key_names: dict[str, str] | None = None) -> DataFrame:
    """Read a JSON Lines log; each dot or hyphen in a key is read as an underscore.

    With ``schema`` and the ``key_names`` the log was written with, it is read once;
    otherwise a first pass finds out which keys it has.
    """
    if schema is not None and key_names is not None:
        written = T.StructType([T.StructField(key_names.get(f.name, f.name), f.dataType) for f in schema])
        return spark.read.schema(written).json(path).toDF(*schema.fieldNames())
    reader = spark.read
    if schema is not None:
        raw = spark.read.json(path)
        renamed = raw.toDF(*[re.sub(r"[.\-]", "_", c) for c in raw.columns])
        return renamed.select(
            *[
                (F.col(f.name).cast(f.dataType) if f.name in renamed.columns else F.lit(None).cast(f.dataType)).alias(
                    f.name
                )
                for f in schema.fields
            ]
        )
    raw = reader.json(path)
    return raw.toDF(*[re.sub(r"[.\-]", "_", c) for c in raw.columns])


def schema_union_append(df: DataFrame, path: str) -> None:
    """Append a batch to a Parquet log whose columns are the union of all batches.

    Parquet keeps column names in every file, so batches align by name, never by
    position, and a batch with new columns widens the log without rewriting it.
    """
    df.write.mode("append").parquet(path)


def schema_union_read(spark: SparkSession, *paths: str, fill: str = "") -> DataFrame:
    """Read the log under the sorted union of column names; text missing from a batch is ``fill``."""
    df = spark.read.option("mergeSchema", "true").parquet(*paths)
    cols = []
    for name in sorted(df.columns):
        f = df.schema[name]
        c = F.col(name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(fill))
        cols.append(c.alias(name))
    return df.select(*cols)


def with_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Number rows 0, 1, 2, ... in file order (files by path, rows by position).

    No window over the whole table: each row gets ``monotonically_increasing_id``
    (consecutive within a Spark partition), one small aggregation finds, per file and
    partition, the row count and the first id, and the driver turns those (one row per
    file, a short list) into offsets. The input must be a plain file scan whose files are
    read whole (CSV with ``multiLine``), so a file's rows are consecutive in one partition.
    """
    tagged = df.withColumn("__file", F.input_file_name()).withColumn("__id", F.monotonically_increasing_id())
    per_file = tagged.groupBy("__file").agg(F.count(F.lit(1)).alias("n"), F.min("__id").alias("first")).collect()
    shift, offset = {}, 0
    for row in sorted(per_file, key=lambda r: r["__file"]):
        shift[row["__file"]] = offset - row["first"]
        offset += row["n"]
    if not shift:
        return df.withColumn(name, F.lit(None).cast("long"))
    mapping = F.create_map(*[F.lit(x) for item in shift.items() for x in item])
    return tagged.withColumn(name, F.col("__id") + F.element_at(mapping, F.col("__file"))).drop("__file", "__id")


def numbered_by(df: DataFrame, order: Column, name: str = "row_index") -> DataFrame:
    """Number rows 0, 1, 2, ... by ``order``, as first column ``name``.

    Rows are sorted across all tasks; only one count per task is brought together.
    """
    # The id's upper bits are the partition, the lower 33 the row's place in it.
    placed = materialize(df.orderBy(order).withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright("__id", 33)
    before = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n")).select(
        "__part", (F.sum("n").over(Window.orderBy("__part")) - F.col("n")).alias("__before"))
    row = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("__part", part).join(F.broadcast(before), "__part").select(row.alias(name), *df.columns)


def read_worklist_csv(spark: SparkSession, path: str) -> DataFrame:
    """A hand-kept detail work list from headed CSV: text columns (empty fields as '') and
    a ``row_index`` giving each row's position in the list."""
    df = csv_read_strings(spark, path, multiline=True)
    indexed = with_row_index(df)
    return indexed.select("row_index", *[c for c in df.columns if c != "row_index"])
