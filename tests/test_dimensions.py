"""Merged dimensions, names at the time of hire and changes of the report, on made-up rows."""

from __future__ import annotations

from datetime import datetime

from hireflow import runs
from hireflow.plans import dimensions

HIRES = "id long, name string, datetime string, department_id int, job_id int"


def test_duplicate_dimensions_merge(spark):
    departments = spark.createDataFrame([(1, "Sales"), (2, " sales "), (3, None), (4, None)], "id int, name string")
    jobs = spark.createDataFrame([(5, "Data  Lead"), (2, "data lead")], "id int, title string")
    hires = spark.createDataFrame(
        [(10, "a", "2021", 2, 5), (11, "b", None, 9, None), (12, "c", "x", None, 2), (13, "d", None, 4, 8)], HIRES)
    merged = dimensions.merge_duplicate_dimensions(hires, departments, jobs)
    rows = {r.id: (r.department_id, r.job_id) for r in merged["hired_employees"].collect()}
    assert rows == {10: (1, 2), 11: (9, None), 12: (None, 2), 13: (4, 8)}
    assert sorted(r.id for r in merged["departments"].collect()) == [1, 3, 4]
    assert [tuple(r) for r in merged["jobs"].collect()] == [(2, "data lead")]
    again = dimensions.merge_duplicate_dimensions(*(merged[t] for t in ("hired_employees", "departments", "jobs")))
    assert {r.id: (r.department_id, r.job_id) for r in again["hired_employees"].collect()} == rows


def test_report_changes(spark):
    columns = "department string, job string, q1 long, q2 long, q3 long, q4 long"
    before = spark.createDataFrame([("a", None, 1, 2, 0, 0), ("b", "x", 1, 0, 0, 0)], columns)
    after = spark.createDataFrame([("a", None, 1, 3, 0, 0), ("c", "x", 0, 0, 0, 4)], columns)
    assert {tuple(r) for r in dimensions.report_changes(before, after).collect()} == {
        ("a", None, 2, 2, 3), ("b", "x", 1, 1, 0), ("c", "x", 4, 0, 4)}


def test_names_at_hire(spark):
    files = spark.createDataFrame(
        [(1, "a/departments.csv", 1, datetime(2021, 1, 1)), (2, "b/departments.csv", 1, datetime(2021, 6, 1)),
         (3, "c/jobs.csv", 1, datetime(2021, 3, 1)), (4, "d/departments.csv", 1, datetime(2021, 7, 1))],
        "file_id long, path string, size_bytes long, modified_at timestamp_ntz")
    lines = spark.createDataFrame(
        [(1, 1, "7,Older"), (1, 2, "7,Old"), (2, 1, "7,New"), (2, 2, "x,Bad"), (3, 1, "1,Dev"), (4, 1, "7,New")],
        "file_id long, line_no long, line string")
    hires = spark.createDataFrame(
        [(1, "", "2020-12-31", 7, 1), (2, "", "2021-02-01", 7, 1), (3, "", "2021-06-01T00:00:00Z", 7, 1),
         (4, "", "unknown", 7, 1), (5, "", "2022", None, 1), (6, "", "2022", 7, 99)], HIRES)
    found = {r.id: (r.department, r.job) for r in dimensions.hires_with_names_at_hire(hires, files, lines).collect()}
    assert found == {1: (None, None), 2: ("Old", None), 3: ("New", "Dev"), 5: (None, "Dev"), 6: ("New", None)}


def test_jobs_on_whole_tables(spark, sf001):
    hires = spark.read.parquet(f"{sf001}/hired_employees.parquet")
    merged = runs.run_merge_duplicate_dimensions(spark, sf001)
    assert merged.count() == hires.count() and merged.dtypes == hires.dtypes
    dated = runs.run_parse_hire_datetime(spark, sf001).where("hire_ts IS NOT NULL").count()
    assert runs.run_hires_with_names_at_hire(spark, sf001).count() == dated
    changes = runs.run_preview_refresh_report(spark, sf001).selectExpr("sum(hires_after - hires_before)").first()[0]
    totals = [report.selectExpr("coalesce(sum(q1 + q2 + q3 + q4), 0)").first()[0]
              for report in (runs.run_refresh_and_report(spark, sf001), runs.run_hires_by_quarter(spark, sf001))]
    assert changes == totals[0] - totals[1]
