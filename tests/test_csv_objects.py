"""Tables written as CSV objects: exact records, bounded objects, and the way back."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest

from hireflow import runs
from hireflow.plans.batch_import import import_spanning_records
from hireflow.sinks.csv_objects import read_csv_objects, write_csv_objects
from hireflow.sources.landing import bucket_from_folder
from tests import bruteforce as bf


def written(values) -> str:
    fields = ["" if v is None else str(v) for v in values]
    return ",".join('"' + f.replace('"', '""') + '"' if set(f) & set(',"\n\r') else f for f in fields)


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_records_match_tables(spark, data, request):
    folder, expected = request.getfixturevalue(data), Counter()
    for table, columns in bf.COLUMNS.items():
        rows = duckdb.execute(f"SELECT {', '.join(columns)} FROM '{folder}/{table}.parquet' ORDER BY id").fetchall()
        expected.update((table, i // 10_000 + 1, i % 10_000 + 1, written(row)) for i, row in enumerate(rows))
    assert Counter(map(tuple, runs.run_export_tables_csv(spark, folder).collect())) == expected


def test_objects_are_bounded_and_load_again(spark, tmp_path):
    rows = [(i, name, None if i % 3 else "2021-01-01", i % 5, None) for i, name in enumerate(
        ["plain", None, 'a "b"', "two\nlines", "cr\r", ",", '"', " space ", "x\n\n\ny", "﻿mark", "é", "ends\n"] * 3)]
    hires = spark.createDataFrame(rows, "id BIGINT, name STRING, datetime STRING, department_id INT, job_id INT")
    write_csv_objects(hires, "hired_employees", str(tmp_path), most_records=7)
    write_csv_objects(hires.limit(0).select("id", "name"), "departments", str(tmp_path))
    files = [p for p in Path(tmp_path).rglob("*") if p.is_file() and p.suffix != ".crc" and p.name != "_SUCCESS"]
    assert [p.name for p in files] == ["hired_employees.csv"] * 6
    per_object = Counter(r.object_no for r in read_csv_objects(spark, str(tmp_path)).collect())
    assert [per_object[i] for i in range(1, 7)] == [7, 7, 7, 7, 7, 1]
    check, _ = import_spanning_records(*bucket_from_folder(spark, str(tmp_path)), "hired_employees")
    assert sorted(map(tuple, check.table_rows().collect())) == rows
