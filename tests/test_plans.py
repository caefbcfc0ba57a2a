"""Physical-plan properties of the main jobs."""

from __future__ import annotations

import pytest

from hireflow import runs

REPORTS = ["hires_by_quarter", "departments_above_mean", "hires_per_department", "year_summary",
           "parse_hire_datetime", "coerce_hire_types", "check_hire_primary_key", "late_hire_lines",
           "duplicate_hire_candidates", "upsert_landing_hires"]


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plans(spark, sf001, name):
    plan = _executed(getattr(runs, f"run_{name}")(spark, sf001))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_above_mean_reuses_the_counts_shuffle(spark, sf001):
    plan = _executed(runs.run_departments_above_mean(spark, sf001))
    assert "ReusedExchange" in plan


def test_quarter_report_reads_only_needed_columns(spark, sf001):
    df = runs.run_hires_by_quarter(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in text.splitlines() if "hired_employees" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "name" not in schema and "datetime" in schema


def test_year_partitioned_copy_prunes_other_years(spark, sf001):
    from hireflow.plans import reports
    from hireflow.sinks.exports import store_by_hire_year
    hires, departments, jobs = runs.hiring_tables(spark, sf001)
    store_by_hire_year(hires, "hiring_pruned", "hires_by_year")
    copy = spark.read.table("hiring_pruned.hires_by_year")
    pruned = reports.hires_by_quarter(copy, departments, jobs, 2021)
    assert pruned.collect() == reports.hires_by_quarter(hires, departments, jobs, 2021).collect()
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(hire_year" in plan


def test_profile_groups_each_column_by_itself(spark):
    from hireflow.plans.quality import hires_table_profile

    hires = spark.createDataFrame([(1, "Ann", None), (2, "ann", 7), (3, None, 7), (4, "Ann", 7)], "id int, name string, job_id int")
    profile = hires_table_profile(hires)
    # An Expand node would put the values of all columns into one task's memory.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, profile.collect())) == [("id", 4, 0, 4, None), ("job_id", 4, 1, 1, None), ("name", 4, 1, 2, 3)]
    assert sorted(map(tuple, hires_table_profile(hires.where("id > 9")).collect())) == [
        ("id", 0, 0, 0, None), ("job_id", 0, 0, 0, None), ("name", 0, 0, 0, None)]
