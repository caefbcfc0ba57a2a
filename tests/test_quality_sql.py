"""Quality, trend and landing-listing jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from hireflow import runs
from hireflow.plans import reference_sql as ref
from tests.compare import assert_same

CASES = [
    ("hire_datetime_quality", runs.run_hire_datetime_quality, ref.HIRE_DATETIME_QUALITY_SQL),
    ("invalid_hire_datetimes", runs.run_invalid_hire_datetimes, ref.INVALID_HIRE_DATETIMES_SQL),
    ("offset_boundary_hires", runs.run_offset_boundary_hires, ref.OFFSET_BOUNDARY_HIRES_SQL),
    ("hires_table_profile", runs.run_hires_table_profile, ref.HIRES_TABLE_PROFILE_SQL),
    ("duplicate_hire_candidates", runs.run_duplicate_hire_candidates,
     ref.DUPLICATE_HIRE_CANDIDATES_SQL),
    ("department_name_conflicts", runs.run_department_name_conflicts,
     ref.DEPARTMENT_NAME_CONFLICTS_SQL),
    ("job_title_conflicts", runs.run_job_title_conflicts, ref.JOB_TITLE_CONFLICTS_SQL),
    ("impute_missing_department", runs.run_impute_missing_department,
     ref.IMPUTE_MISSING_DEPARTMENT_SQL),
    ("quarter_over_quarter_growth", runs.run_quarter_over_quarter_growth,
     ref.QUARTER_OVER_QUARTER_GROWTH_SQL),
    ("forecast_next_quarter_hires", runs.run_forecast_next_quarter_hires,
     ref.FORECAST_NEXT_QUARTER_HIRES_SQL),
    ("hiring_anomaly_quarters", runs.run_hiring_anomaly_quarters, ref.HIRING_ANOMALY_QUARTERS_SQL),
    ("approx_heavy_hitter_jobs", runs.run_approx_heavy_hitter_jobs, ref.APPROX_HEAVY_HITTER_JOBS_SQL),
    ("store_hires_by_year", runs.run_store_hires_by_year, ref.STORE_HIRES_BY_YEAR_SQL),
    ("list_landing_csv_files", runs.run_list_landing_csv_files, ref.LIST_LANDING_CSV_FILES_SQL),
    ("route_landing_files", runs.run_route_landing_files, ref.ROUTE_LANDING_FILES_SQL),
    ("landing_arrivals_by_day", runs.run_landing_arrivals_by_day, ref.LANDING_ARRIVALS_BY_DAY_SQL),
    ("enrich_hires", runs.run_enrich_hires, ref.ENRICH_HIRES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, sql)
