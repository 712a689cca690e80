"""Round trips of the file sinks and the snapshot store, on rows built here.

Names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import tempfile

import pytest

from registrar.plans import index_log, routing, runs
from registrar.sources.files import (
    csv_append,
    csv_read_inferred,
    csv_read_strings,
    csv_write,
    jsonl_append,
    jsonl_read,
    read_worklist_csv,
    schema_union_append,
    schema_union_read,
)

ROWS = [
    (" Padded ", 'say "hi"', "a,b", "line\nbreak", "", None, "NA"),
    ("Zoë", "x", "y", "z", "é", "ü", "null"),
]
SCHEMA = "a string, b string, c string, d string, e string, f string, g string"


def _tmp():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_write_bom_and_read_back_exactly(spark):
    path = _tmp() + "/out.csv"
    assert csv_write(spark.createDataFrame(ROWS, SCHEMA), path, bom=True)
    part = sorted(glob.glob(path + "/v000001/part-*.csv"))[0]
    with open(part, "rb") as fh:
        assert fh.read(4) == b"\xef\xbb\xbfa"
    back = csv_read_strings(spark, path)
    assert back.columns == list("abcdefg")
    want = [tuple("" if v is None else v for v in r) for r in ROWS]
    assert sorted(tuple(r) for r in back.collect()) == sorted(want)


def test_csv_write_replaces_what_the_output_held(spark):
    path = _tmp() + "/out.csv"
    for rows in ([("a",), ("b",)], [("c",)]):
        csv_write(spark.createDataFrame(rows, "x string"), path, bom=True)
        assert [(r.x,) for r in csv_read_strings(spark, path).orderBy("x").collect()] == rows
    assert not csv_write(spark.createDataFrame([], "x string"), path, skip_empty=True)
    # A write that stopped before its end leaves a folder without Spark's mark.
    os.makedirs(path + "/v000009")
    assert csv_read_strings(spark, path).count() == 1
    csv_write(spark.createDataFrame([("d",)], "x string"), path)
    assert csv_read_strings(spark, path).first().x == "d"


@pytest.mark.parametrize("job", [index_log.unique_licenses_run, index_log.merge_dedupe_run, index_log.duplicate_audit_run, index_log.merge_dedup,
                                 routing.profile_changes, runs.registry_end_to_end])
def test_jobs_replace_their_outputs(spark, sf001, job):
    out = _tmp()
    first, second = (sorted(map(str, job(spark, sf001, out=out).collect())) for _ in range(2))
    assert first == second


def test_padded_headers_merge(spark, sf001):
    folder = _tmp()
    for name in ("index_log", "letter_index_log"):
        log = spark.read.parquet(f"{sf001}/{name}.parquet")
        log.toDF(*[f" {c} " if c == "license" else c for c in log.columns]).write.parquet(f"{folder}/{name}.parquet")
    got, want = (sorted(map(str, index_log.merge_dedupe_run(spark, f).collect())) for f in (folder, sf001))
    assert got == want and len(got) > 1


def test_csv_write_skips_empty(spark):
    path = _tmp() + "/empty.csv"
    assert not csv_write(spark.createDataFrame([], SCHEMA), path, bom=True, skip_empty=True)
    assert not glob.glob(path)


def test_csv_inferred_keeps_nulls(spark):
    path = _tmp() + "/typed.csv"
    rows = [("2024-03", 5, dt.datetime(2024, 3, 1, 10, 0, 1), ""), ("2024-04", 7, dt.datetime(2024, 4, 2), "x")]
    csv_write(spark.createDataFrame(rows, "m string, n long, t timestamp_ntz, s string"), path)
    back = csv_read_inferred(spark, path)
    assert dict(back.dtypes) == {"m": "string", "n": "bigint", "t": "timestamp_ntz", "s": "string"}
    assert sorted(tuple(r) for r in back.collect()) == [
        ("2024-03", 5, dt.datetime(2024, 3, 1, 10, 0, 1), None), ("2024-04", 7, dt.datetime(2024, 4, 2), "x")
    ]


def test_csv_append_fixed_columns(spark):
    path = _tmp() + "/log.csv"
    cols = ["run_month", "license", "name", "detail_url", "query_letter"]
    first = spark.createDataFrame([("2025-01", "M1A", "ONE", "u", 9)], "run_month string, license string, name string, "
                                                                         "detail_url string, extra long")
    second = spark.createDataFrame([("2025-02", "M2B", None, "v", "B")], "run_month string, license string, name string, "
                                                                          "detail_url string, query_letter string")
    csv_append(first, path, cols)
    csv_append(second, path, cols)
    csv_append(second, path, cols)
    back = csv_read_strings(spark, path)
    assert back.columns == cols
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        [("2025-01", "M1A", "ONE", "u", ""), ("2025-02", "M2B", "", "v", "B"), ("2025-02", "M2B", "", "v", "B")]
    )


def test_jsonl_append_non_ascii_and_dotted_keys(spark):
    path = _tmp() + "/records.jsonl"
    df = spark.createDataFrame([(1, "Zoë", "")], "row_index long, remarks string, post_psearchParamVO_name string")
    jsonl_append(df, path, {"post_psearchParamVO_name": "post_psearchParamVO.name"})
    jsonl_append(df, path, {"post_psearchParamVO_name": "post_psearchParamVO.name"})
    lines = [line for f in sorted(glob.glob(path + "/part-*")) for line in open(f, encoding="utf-8")]
    assert len(lines) == 2 and "Zoë" in lines[0]
    assert json.loads(lines[0]) == {"row_index": 1, "remarks": "Zoë", "post_psearchParamVO.name": ""}
    back = jsonl_read(spark, path, df.schema)
    assert [tuple(r) for r in back.collect()] == [(1, "Zoë", ""), (1, "Zoë", "")]
    assert jsonl_read(spark, path, df.schema, {"post_psearchParamVO_name": "post_psearchParamVO.name"}).collect() == back.collect()


def test_schema_union_log_widens(spark):
    path = _tmp() + "/log"
    schema_union_append(spark.createDataFrame([(2, "b")], "row_index long, zeta string"), path)
    schema_union_append(spark.createDataFrame([(3, "a", "c")], "row_index long, alpha string, zeta string"), path)
    back = schema_union_read(spark, path)
    assert back.columns == ["alpha", "row_index", "zeta"]
    assert sorted(tuple(r) for r in back.collect()) == [("", 2, "b"), ("a", 3, "c")]


def test_worklist_csv_gets_file_order_index(spark):
    folder = _tmp() + "/worklist"
    # Made-up work-list rows split over two files.
    first = 'regNo,practitioner_name,board\nM1A,ONE,x\n"M2B","TWO, JR","y"\nM3C,"line\nbreak",z\n'
    second = "regNo,practitioner_name,board\nM4D,FOUR,\nM5E,FIVE,w\n"
    os.makedirs(folder)
    with open(f"{folder}/a.csv", "w", encoding="utf-8") as fh:
        fh.write(first)
    with open(f"{folder}/b.csv", "w", encoding="utf-8") as fh:
        fh.write(second)
    rows = [tuple(r) for r in read_worklist_csv(spark, folder).orderBy("row_index").collect()]
    assert rows == [
        (0, "M1A", "ONE", "x"), (1, "M2B", "TWO, JR", "y"), (2, "M3C", "line\nbreak", "z"),
        (3, "M4D", "FOUR", ""), (4, "M5E", "FIVE", "w"),
    ]


def test_csv_parts_stay_small_enough_for_one_task(spark):
    path = _tmp() + "/log.csv"
    csv_write(spark.range(0, 600_000, 1, 1).selectExpr("id", "'two\nlines' as text"), path)
    back = csv_read_strings(spark, path)
    assert len(glob.glob(f"{path}/*/part-*")) == 3
    assert back.distinct().count() == 600_000
