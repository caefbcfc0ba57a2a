"""The continuous import gives the same tables however its objects arrive."""

from __future__ import annotations

import datetime
import os

import pytest

from hireflow.schemas import HIRED_EMPLOYEES, JOBS
from hireflow.streaming.landing_stream import STREAM_SCHEMA, ImportStream, landing_stream, start_import_stream

# Rows made up for the test: one object per day, in order of arrival.
OBJECTS = [
    ("a/jobs.csv", ["1,Cook", "5,Cook"]),
    ("b/jobs.csv", ["5,Baker", "6,Baker"]),
    ("c/hired_employees.csv", ["1,Ann,2021-02-01T00:00:00Z,1,1", "2,Bo,2021-05-01T00:00:00Z,1,1"]),
    ("d/hired_employees.csv", ["1,Ann,2021-11-01T00:00:00Z,1,1", "x,Cy,,1,1"]),
]
ROWS = [[(number, path, datetime.datetime(2024, 1, number + 1), place, line) for place, line in enumerate(lines, 1)]
        for number, (path, lines) in enumerate(OBJECTS)]
IN_ORDER = [[[0, 1, 2, 3]], [[0, 2], [1, 3]]]
OUT_OF_ORDER = [[[1, 3], [0, 2]]]


def imported(spark, root: str, batches: list[list[int]]) -> ImportStream:
    """Each batch arrives after the one before was processed; the stream is restarted in between."""
    for objects in batches:
        rows = [row for i in objects for row in ROWS[i]]
        spark.createDataFrame(rows, STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/source")
        query = start_import_stream(landing_stream(spark, f"{root}/source"), f"{root}/out", f"{root}/checkpoint")
        query.processAllAvailable()
        query.stop()
    return ImportStream(f"{root}/out")


@pytest.mark.parametrize("batches", IN_ORDER + OUT_OF_ORDER, ids=str)
def test_tables_do_not_depend_on_grouping_or_order(spark, tmp_path, batches):
    stream = imported(spark, str(tmp_path), batches)
    # Id 5 stays with its first line, whose title is taken; so Baker goes to 6.
    assert sorted(map(tuple, stream.kept(spark, JOBS).collect())) == [(1, "Cook"), (6, "Baker")]
    assert sorted((r.id, r.datetime[:10]) for r in stream.kept(spark, HIRED_EMPLOYEES).collect()) == [
        (1, "2021-02-01"), (2, "2021-05-01")]
    assert sorted(map(tuple, stream.quarter_counts(spark).collect())) == [(2021, 1, 1), (2021, 2, 1)]
    assert sorted((r.file, r.status, r.rows_read, r.rows_loaded) for r in stream.report(spark).collect()) == [
        ("a/jobs.csv", "partial", 2, 1), ("b/jobs.csv", "partial", 2, 1),
        ("c/hired_employees.csv", "loaded", 2, 2), ("d/hired_employees.csv", "failed", 2, 0)]
    assert sorted((r.file, r.line_no, r.reason, r.line) for r in stream.rejects(spark).collect()) == [
        ("a/jobs.csv", 2, "duplicate_value", "5,Cook"), ("b/jobs.csv", 1, "duplicate_key", "5,Baker"),
        ("d/hired_employees.csv", 1, "duplicate_key", "1,Ann,2021-11-01T00:00:00Z,1,1"),
        ("d/hired_employees.csv", 2, "bad_type", "x,Cy,,1,1")]


def test_objects_may_arrive_while_earlier_ones_are_worked_on(spark, tmp_path):
    """Between arrivals only the log is waited for."""
    query = None
    for number, rows in enumerate(ROWS):
        spark.createDataFrame(rows, STREAM_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        query = query or start_import_stream(landing_stream(spark, f"{tmp_path}/source"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        query.log_all_available()
        assert spark.read.parquet(f"{tmp_path}/out/lines").select("file").distinct().count() == number + 1
    query.processAllAvailable()
    query.stop()
    stream = ImportStream(f"{tmp_path}/out")
    assert sorted(map(tuple, stream.kept(spark, JOBS).collect())) == [(1, "Cook"), (6, "Baker")]
    assert sorted(map(tuple, stream.quarter_counts(spark).collect())) == [(2021, 1, 1), (2021, 2, 1)]


def test_state_has_no_more_partitions_than_cores(spark, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    imported(spark, str(tmp_path), [[0]])
    parts = [x for x in os.listdir(tmp_path / "checkpoint/first_lines/state/0") if x.isdigit()]
    assert 0 < len(parts) <= spark.sparkContext.defaultParallelism < int(before)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
