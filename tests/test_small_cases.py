"""Small hand-built inputs for the edge cases of parsing, loading and reporting.

All names, ids and times below are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from hireflow.functions import add_hire_ts, csv_fields, int32_of
from hireflow.plans import importer, reports
from hireflow.plans.landing_reports import route_landing_files

DEPARTMENTS = [(1, "Sales"), (2, "accounting"), (3, "Research, Applied"), (4, "Legal"),
               (5, "Support"), (6, None)]
JOBS = [(1, "Analyst"), (2, "Engineer"), (3, "Recruiter")]
HIRES = [
    (1, "Ana", "2021-01-01T00:00:00Z", 1, 1), (2, "Ben", "2021-03-31T23:59:59Z", 1, 1),
    (3, "Cy", "2021-04-01T00:00:00Z", 1, 1), (4, None, "2021-09-30T12:00:00Z", 1, 2),
    (5, "Eli", "2021-12-31T23:30:00-05:00", 1, 2), (6, "Fay", "2021-06-15T08:00:00Z", 1, None),
    (7, "Gus", "2021-07-01T00:00:00Z", 2, 1), (8, "Hal", "2021-10-01T00:00:00Z", 2, 1),
    (9, "Ida", "2021-02-10T09:00:00Z", 2, 99), (10, "Jo", "2021-05-05T10:00:00Z", 3, 2),
    (11, "Kit", "2021-05-06T10:00:00Z", 3, 2), (12, "Lou", "2021-08-08T10:00:00Z", 6, 3),
    (13, "Max", "2020-12-31T23:59:59Z", 4, 1), (14, "Noa", "2022-01-01T00:00:00Z", 4, 1),
    (15, "Oli", None, 1, 1), (16, "Pat", "2021-02-02T10:00:00Z", None, 1),
    (17, "Quin", "2021-02-03T10:00:00Z", 99, 1),
]


@pytest.fixture(scope="module")
def star(spark):
    return (spark.createDataFrame(HIRES, "id BIGINT, name STRING, datetime STRING, "
                                          "department_id INT, job_id INT"),
            spark.createDataFrame(DEPARTMENTS, "id INT, name STRING"),
            spark.createDataFrame(JOBS, "id INT, title STRING"))


def test_quarterly_report_golden(star):
    rows = [tuple(r) for r in reports.hires_by_quarter(*star, year=2021).collect()]
    assert rows == [
        ("Research, Applied", "Engineer", 0, 2, 0, 0),
        ("Sales", "Analyst", 2, 1, 0, 0),
        ("Sales", "Engineer", 0, 0, 1, 1),
        ("accounting", "Analyst", 0, 0, 1, 1),
        (None, "Recruiter", 0, 0, 1, 0),
    ]


def test_above_mean_golden(star):
    hires, departments, _ = star
    rows = [tuple(r) for r in reports.departments_above_mean(hires, departments, 2021).collect()]
    assert rows == [(1, "Sales", 6)]


def test_strict_mode_fails_on_unreadable_time(spark, star):
    hires, departments, jobs = star
    bad = hires.unionByName(spark.createDataFrame(
        [(18, "Rex", "2021-02-30T10:00:00Z", 1, 1)], hires.schema))
    assert reports.hires_by_quarter(bad, departments, jobs, 2021).count() == 5
    with pytest.raises(Exception, match="unreadable hire datetime"):
        reports.hires_by_quarter(bad, departments, jobs, 2021, strict=True).collect()


@pytest.mark.parametrize("text,expected", [
    ("2021", dt.datetime(2021, 1, 1)),
    ("2021-03", dt.datetime(2021, 3, 1)),
    ("2021-03-04", dt.datetime(2021, 3, 4)),
    (" 2021-03-04 05:06 ", dt.datetime(2021, 3, 4, 5, 6)),
    ("2021-03-04T05:06:07.1234567+05:30", dt.datetime(2021, 3, 4, 5, 6, 7, 123456)),
    ("2021-12-31T23:30:00-05:00", dt.datetime(2021, 12, 31, 23, 30)),
    ("2020-02-29T00:00:00Z", dt.datetime(2020, 2, 29)),
    ("2021-02-29T00:00:00Z", None),
    ("2021-02-30", None),
    ("2021-01-01T24:00:00", None),
    ("03/04/2021", None),
    ("20210304", None),
    ("2021-3-4", None),
    ("", None),
    ("   ", None),
    ("unknown", None),
    (None, None),
])
def test_hire_time_reading(spark, text, expected):
    df = spark.createDataFrame([(text,)], "datetime STRING")
    assert add_hire_ts(df).first()["hire_ts"] == expected


@pytest.mark.parametrize("line,fields", [
    ('1,"x ""y"", z"', ["1", 'x "y", z']),
    ("6", ["6"]),
    ("7,p,q", ["7", "p", "q"]),
    (",,", ["", "", ""]),
    ("  a , b ", ["  a ", " b "]),
    ('3,"Research, Applied"', ["3", "Research, Applied"]),
])
def test_csv_fields(spark, line, fields):
    df = spark.createDataFrame([(line,)], "text STRING")
    assert df.select(csv_fields(F.col("text")).alias("f")).first()["f"] == fields


@pytest.mark.parametrize("text,value", [
    ("7", 7), ("7.0", 7), (" 7 ", 7), ("1e3", 1000), ("+12", 12), ("-2147483648", -2147483648),
    ("7.5", None), ("abc", None), ("2147483648", None), ("#1", None), ("-", None), (None, None),
])
def test_whole_number_ids(spark, text, value):
    df = spark.createDataFrame([(text,)], "t STRING")
    assert df.select(int32_of(F.col("t")).alias("v")).first()["v"] == value


def _bucket(spark, objects):
    """Landing tables from {path: [lines]} (contents invented for the test)."""
    files, lines = [], []
    for i, (path, content) in enumerate(sorted(objects.items()), start=1):
        size = sum(len((x + "\n").encode()) for x in content)
        files.append((i, path, size, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)))
        lines += [(i, n, x) for n, x in enumerate(content, start=1)]
    return (spark.createDataFrame(files, "file_id BIGINT, path STRING, size_bytes BIGINT, "
                                         "modified_at TIMESTAMP_NTZ"),
            spark.createDataFrame(lines, "file_id BIGINT, line_no BIGINT, line STRING"))


def test_routing_names(spark):
    files, _ = _bucket(spark, {"x/y/jobs.csv": [], "jobs.csv.csv": [], "Jobs.csv": [],
                               "other.csv": [], "JOBS.CSV": [], "notes.txt": [],
                               "_tmp/departments.csv": []})
    got = {tuple(r) for r in route_landing_files(files).collect()}
    assert got == {("x/y/jobs.csv", "jobs", True), ("jobs.csv.csv", "jobs", True),
                   ("Jobs.csv", "Jobs", False), ("other.csv", "other", False),
                   ("_tmp/departments.csv", "departments", True)}


def test_load_rules_on_small_bucket(spark):
    files, lines = _bucket(spark, {
        "a/jobs.csv": ["﻿1,A\r", "2,A", "3,a", "4,NA", "5,", "", "   ", "6",
                       "7,p,q", "id,title", "1,again", "8.0,Eight", "9.5,Nine"],
        "b/jobs.csv": ["10,none", "11,A"],
        "c/hired_employees.csv": ["1,Ana,2021-01-01T00:00:00Z,1,1", ",Nobody,,,",
                                  "2,Ben,,abc,1", "1,Ana again,,,"],
        "d/departments.csv": ["1,Sales"],
    })
    plan = importer.plan_import(files, lines, materialize=True)
    assert sorted(tuple(r) for r in plan.table("jobs").collect()) == [
        (1, "A"), (3, "a"), (4, None), (5, None), (6, None), (8, "Eight"), (10, "none")]
    reasons = {(r.file, r.line_no): r.reason for r in plan.rejects().collect()}
    assert reasons == {
        ("a/jobs.csv", 2): "duplicate_value", ("a/jobs.csv", 9): "too_many_fields",
        ("a/jobs.csv", 10): "bad_type", ("a/jobs.csv", 11): "duplicate_key",
        ("a/jobs.csv", 13): "bad_type", ("b/jobs.csv", 2): "duplicate_value",
        ("c/hired_employees.csv", 2): "null_key", ("c/hired_employees.csv", 3): "bad_type",
        ("c/hired_employees.csv", 4): "duplicate_key",
    }
    report = {r.file: (r.status, r.rows_read, r.rows_loaded, r.batches)
              for r in plan.report().collect()}
    assert report == {"a/jobs.csv": ("partial", 11, 6, 1), "b/jobs.csv": ("partial", 2, 1, 1),
                      "c/hired_employees.csv": ("partial", 4, 1, 1),
                      "d/departments.csv": ("loaded", 1, 1, 1)}


def test_batches_and_keep_prefix(spark):
    content = [f"{i},Name {i},2021-01-01,1,1" for i in range(1, 2501)]
    content[1499] = "1,Repeat,2021-01-01,1,1"
    files, lines = _bucket(spark, {"h/hired_employees.csv": content})
    result = importer.import_hires_keep_prefix(files, lines)
    assert (result.failed_file, result.failed_batch) == ("h/hired_employees.csv", 2)
    assert result.rows.count() == 1000
    plan = importer.plan_import(files, lines)
    assert plan.table("hired_employees").count() == 2499
    assert plan.rejects().count() == 1


@pytest.mark.parametrize("n,batches", [(0, 0), (1000, 1), (1001, 2), (2500, 3)])
def test_batch_edges(spark, n, batches):
    files, lines = _bucket(spark, {"j/jobs.csv": [f"{i},T{i}" for i in range(1, n + 1)]})
    report = importer.plan_import(files, lines).report().first()
    assert (report.rows_read, report.batches, report.status) == (n, batches, "loaded")


def test_import_twice_gives_same_tables(spark):
    files, lines = _bucket(spark, {"d/departments.csv": ["1,Sales", "2,Legal", "2,Dup"],
                                   "j/jobs.csv": ["1,Analyst"]})
    database = "hiring_twice"
    importer.import_tables(spark, files, lines, database)
    first = {t: sorted(spark.table(f"{database}.{t}").collect())
             for t in ("departments", "jobs", "hired_employees")}
    importer.import_tables(spark, files, lines, database)
    second = {t: sorted(spark.table(f"{database}.{t}").collect()) for t in first}
    assert first == second
    assert first["hired_employees"] == []
    assert len(first["departments"]) == 2


def test_import_keep_prefix_policy(spark):
    content = [f"{i},Title {i}" for i in range(1, 2501)]
    content[1499] = "1,Repeat"
    files, lines = _bucket(spark, {"a/jobs.csv": content, "b/jobs.csv": ["5000,Later"],
                                   "d/departments.csv": ["1,Sales"]})
    database = "hiring_prefix"
    report = {r.file: (r.status, r.rows_loaded) for r in importer.import_tables(
        spark, files, lines, database, on_error="keep_prefix").collect()}
    assert spark.table(f"{database}.jobs").count() == 1000
    assert spark.table(f"{database}.departments").count() == 1
    assert report == {"a/jobs.csv": ("partial", 1000), "b/jobs.csv": ("failed", 0),
                      "d/departments.csv": ("loaded", 1)}
    with pytest.raises(ValueError):
        importer.import_tables(spark, files, lines, database, on_error="skip")


def test_totals_report_keeps_one_total_row_without_hires(star):
    hires, departments, jobs = star
    rows = reports.hires_by_quarter_with_totals(hires, departments, jobs, year=1990).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, 0, 0, 0, 0, 0)]
    levels = Counter(r.level for r in reports.hires_by_quarter_with_totals(
        hires, departments, jobs, year=2021).collect())
    assert levels == {"pair": 5, "department": 4, "all": 1}


def test_locale_order_keeps_the_report_rows(star):
    plain = reports.hires_by_quarter(*star, year=2021).collect()
    local = [tuple(r) for r in reports.hires_by_quarter(*star, year=2021, collation="en_USA").collect()]
    assert Counter(tuple(r) for r in plain) == Counter(local)
    assert [r[0] for r in local] == ["accounting", "Research, Applied", "Sales", "Sales", None]
