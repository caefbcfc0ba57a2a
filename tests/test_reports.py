"""Reports on the loaded tables agree with their reference SQL."""

from __future__ import annotations

import pytest

from hireflow import runs
from hireflow.plans import reference_sql as ref
from tests.compare import assert_same

CASES = [
    ("parse_hire_datetime", runs.run_parse_hire_datetime, ref.PARSE_HIRE_DATETIME_SQL, False),
    ("hires_by_quarter", runs.run_hires_by_quarter, ref.HIRES_BY_QUARTER_SQL, True),
    ("hires_by_quarter_all_years", runs.run_hires_by_quarter_all_years,
     ref.HIRES_BY_QUARTER_ALL_YEARS_SQL, False),
    ("hires_by_quarter_with_totals", runs.run_hires_by_quarter_with_totals,
     ref.HIRES_BY_QUARTER_WITH_TOTALS_SQL, False),
    ("hires_per_department", runs.run_hires_per_department, ref.HIRES_PER_DEPARTMENT_SQL, False),
    ("departments_above_mean", runs.run_departments_above_mean,
     ref.DEPARTMENTS_ABOVE_MEAN_SQL, True),
    ("mean_hires_per_department", runs.run_mean_hires_per_department,
     ref.MEAN_HIRES_PER_DEPARTMENT_SQL, False),
    ("department_hire_share", runs.run_department_hire_share, ref.DEPARTMENT_HIRE_SHARE_SQL, False),
    ("departments_above_mean_by_year", runs.run_departments_above_mean_by_year,
     ref.DEPARTMENTS_ABOVE_MEAN_BY_YEAR_SQL, False),
    ("department_hire_rank_by_year", runs.run_department_hire_rank_by_year,
     ref.DEPARTMENT_HIRE_RANK_BY_YEAR_SQL, False),
    ("jobs_above_mean", runs.run_jobs_above_mean, ref.JOBS_ABOVE_MEAN_SQL, True),
    ("first_last_hire_per_department", runs.run_first_last_hire_per_department,
     ref.FIRST_LAST_HIRE_PER_DEPARTMENT_SQL, False),
    ("top_jobs_per_department", runs.run_top_jobs_per_department,
     ref.TOP_JOBS_PER_DEPARTMENT_SQL, False),
    ("departments_without_hires", runs.run_departments_without_hires,
     ref.DEPARTMENTS_WITHOUT_HIRES_SQL, False),
    ("distinct_jobs_per_department", runs.run_distinct_jobs_per_department,
     ref.DISTINCT_JOBS_PER_DEPARTMENT_SQL, False),
    ("hires_by_month", runs.run_hires_by_month, ref.HIRES_BY_MONTH_SQL, False),
    ("year_summary", runs.run_year_summary, ref.YEAR_SUMMARY_SQL, False),
    ("unmatched_hires", runs.run_unmatched_hires, ref.UNMATCHED_HIRES_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_reference_sql(spark, request, folder, name, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql, ordered)
