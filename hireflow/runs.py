"""Runnable jobs: each takes a session and the folder holding the tables as
Parquet files (``<folder>/<table>.parquet``) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Jobs that write
tables write them to the catalog database :data:`DATABASE` and keep their
working state under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

from hireflow import schemas
from hireflow.plans import (
    batch_import, dimensions, estimates, history, history_store, importer, landing_reports, quality, refreshes, reports, trends,
    withdrawals,
)
from hireflow.sinks import exports
from hireflow.sinks.csv_objects import read_csv_objects, write_csv_objects
from hireflow.sinks.staging import Staged
from hireflow.sinks.tables import overwrite_table, table_location, write_json_lines
from hireflow.sources.landing import bucket_from_folder
from hireflow.sources.tables import hiring_tables, read_parquet_table, read_table

DATABASE = "hiring"
REPORT_YEAR = 2021


def _tables(spark: SparkSession, folder: str):
    return hiring_tables(spark, folder)


def landing(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(landing_files, landing_lines) of the landing bucket."""
    return (read_parquet_table(spark, folder, "landing_files"),
            read_parquet_table(spark, folder, "landing_lines"))


# --- reports on the loaded tables -------------------------------------------

def run_parse_hire_datetime(spark: SparkSession, folder: str) -> DataFrame:
    hires, _, _ = _tables(spark, folder)
    return reports.parse_hire_datetime(hires)


def run_hires_by_quarter(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, jobs = _tables(spark, folder)
    return reports.hires_by_quarter(hires, departments, jobs, REPORT_YEAR)


def run_hires_by_quarter_locale_order(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, jobs = _tables(spark, folder)
    return reports.hires_by_quarter(hires, departments, jobs, REPORT_YEAR, collation="en_USA")


def run_departments_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.departments_above_mean(hires, departments, REPORT_YEAR)


def run_hires_by_quarter_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hires_by_quarter_all_years(*_tables(spark, folder))


def run_departments_above_mean_by_year(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.departments_above_mean_by_year(hires, departments)


def run_hires_per_department(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.hires_per_department(hires, departments, REPORT_YEAR)


def run_mean_hires_per_department(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.mean_hires_per_department(hires, departments, REPORT_YEAR)


def run_jobs_above_mean(spark: SparkSession, folder: str) -> DataFrame:
    hires, _, jobs = _tables(spark, folder)
    return reports.jobs_above_mean(hires, jobs, REPORT_YEAR)


def run_hires_by_quarter_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hires_by_quarter_with_totals(*_tables(spark, folder), year=REPORT_YEAR)


def run_hires_by_month(spark: SparkSession, folder: str) -> DataFrame:
    hires, _, _ = _tables(spark, folder)
    return reports.hires_by_month(hires)


def run_department_hire_rank_by_year(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.department_hire_rank_by_year(hires, departments)


def run_department_hire_share(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.department_hire_share(hires, departments, REPORT_YEAR)


def run_first_last_hire_per_department(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.first_last_hire_per_department(hires, departments)


def run_top_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_jobs_per_department(*_tables(spark, folder), year=REPORT_YEAR)


def run_departments_without_hires(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return reports.departments_without_hires(hires, departments, REPORT_YEAR)


def run_year_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_summary(*_tables(spark, folder))


def run_distinct_jobs_per_department(spark: SparkSession, folder: str) -> DataFrame:
    return reports.distinct_jobs_per_department(*_tables(spark, folder), year=REPORT_YEAR)


def run_unmatched_hires(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unmatched_hires(*_tables(spark, folder))


# --- the landing bucket -----------------------------------------------------

def run_list_landing_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    files, _ = landing(spark, folder)
    return landing_reports.list_landing_csv_files(files)


def run_route_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    files, _ = landing(spark, folder)
    return landing_reports.route_landing_files(files)


def run_parse_landing_csv(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.parse_landing_csv(*landing(spark, folder))


def run_normalize_null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.normalize_null_tokens(*landing(spark, folder))


def run_coerce_hire_types(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.coerce_hire_types(*landing(spark, folder))


def run_check_hire_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.check_hire_primary_key(*landing(spark, folder))


def run_check_unique_names(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.check_unique_names(*landing(spark, folder))


def run_assign_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.assign_load_batches(*landing(spark, folder))


def run_landing_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.landing_duplicate_lines(*landing(spark, folder))


def run_late_hire_lines(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.late_hire_lines(*landing(spark, folder))


def run_approx_late_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.approx_late_lag_quantiles(*landing(spark, folder))


def run_landing_inventory_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return landing_reports.landing_inventory_by_table(*landing(spark, folder))


def run_landing_arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    files, _ = landing(spark, folder)
    return landing_reports.landing_arrivals_by_day(files)


# --- import -----------------------------------------------------------------

def run_import_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of the three tables in :data:`DATABASE`; returns the report."""
    return importer.import_tables(spark, *landing(spark, folder), database=DATABASE)


def run_import_folder(spark: SparkSession, root: str, database: str = DATABASE) -> DataFrame:
    """Full refresh of the three tables from the CSV objects under `root`, a
    folder or bucket of any Hadoop file system; returns the report."""
    return importer.import_tables(spark, *bucket_from_folder(spark, root), database=database)


def _imported(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return importer.refresh_tables(spark, *landing(spark, folder), database=DATABASE)[table]


def run_import_departments(spark: SparkSession, folder: str) -> DataFrame:
    return _imported(spark, folder, schemas.DEPARTMENTS)


def run_import_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return _imported(spark, folder, schemas.JOBS)


def run_import_hired_employees(spark: SparkSession, folder: str) -> DataFrame:
    return _imported(spark, folder, schemas.HIRED_EMPLOYEES)


def run_import_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return _imported(spark, folder, "import_rejects")


def run_import_hires_keep_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Batch-committed hire load: replaces ``hired_employees`` of the
    ``<DATABASE>_batched`` database with the loaded batches and records the
    failing object and batch in ``load_failure``."""
    result = importer.import_hires_keep_prefix(*landing(spark, folder))
    database = f"{DATABASE}_batched"
    loaded = overwrite_table(result.rows, database, schemas.HIRED_EMPLOYEES,
                             schemas.DDL[schemas.HIRED_EMPLOYEES])
    failure = spark.createDataFrame([(result.failed_file, result.failed_batch)],
                                    "failed_file STRING, failed_batch INT")
    overwrite_table(failure, database, "load_failure")
    return loaded


def intake(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(intake_files, intake_lines) of the bucket whose records may span lines."""
    return read_parquet_table(spark, folder, "intake_files"), read_parquet_table(spark, folder, "intake_lines")


def run_import_multiline_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Hires whose quoted fields may hold line breaks, written as ``hired_employees``
    of the ``<DATABASE>_intake`` database; rejected records go to ``import_rejects``
    there, and objects that end inside quotes to ``cut_off_objects``."""
    check, cut_off = batch_import.import_spanning_records(*intake(spark, folder), schemas.HIRED_EMPLOYEES)
    database = f"{DATABASE}_intake"
    overwrite_table(check.rejects(), database, "import_rejects")
    overwrite_table(cut_off, database, "cut_off_objects")
    hires = check.loaded().select(*schemas.COLUMNS[schemas.HIRED_EMPLOYEES], "file_id", "line_no")
    return overwrite_table(hires, database, schemas.HIRED_EMPLOYEES)


def run_import_commit_log(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every batch of a batch-committed import. The committed rows replace
    the three tables of the ``<DATABASE>_committed`` database, where objects
    that end inside quotes are listed in ``cut_off_objects``."""
    result = batch_import.import_in_batches(*intake(spark, folder))
    database = f"{DATABASE}_committed"
    for name, rows in result.tables.items():
        overwrite_table(rows, database, name, schemas.DDL[name])
    overwrite_table(result.cut_off, database, "cut_off_objects")
    return overwrite_table(result.log, database, "commit_log")


def run_rejects_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """How many landing lines a full import would quarantine, per table and reason."""
    return importer.rejects_by_reason(importer.plan_import(*landing(spark, folder)))


def run_refresh_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Full import, then both yearly reports on the fresh tables; the
    above-mean report is written, the quarterly report returned."""
    fresh = importer.refresh_tables(spark, *landing(spark, folder), database=DATABASE)
    hires, departments, jobs = (fresh[t] for t in (schemas.HIRED_EMPLOYEES, schemas.DEPARTMENTS, schemas.JOBS))
    overwrite_table(reports.departments_above_mean(hires, departments, REPORT_YEAR),
                    DATABASE, "departments_above_mean")
    return reports.hires_by_quarter(hires, departments, jobs, REPORT_YEAR)


def run_read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Registers the folder's hiring tables in the catalog, then reads one by
    exact name."""
    database = source_database(folder)
    register_folder(spark, folder, database)
    return read_table(spark, schemas.HIRED_EMPLOYEES, database)


def source_database(folder: str) -> str:
    """The database that shows the tables of `folder`; each folder has its own."""
    return f"{DATABASE}_source_{zlib.crc32(folder.rstrip('/').encode()):08x}"


def register_folder(spark: SparkSession, folder: str, database: str) -> None:
    """Registers the folder's Parquet hiring tables as external catalog
    tables of `database` (no data is copied)."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in schemas.TABLES:
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet "
                  f"LOCATION '{folder.rstrip('/')}/{name}.parquet'")


# --- history ----------------------------------------------------------------

def run_upsert_landing_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Merges landing hire lines into hired_employees (newest version wins),
    writes the result as ``hired_employees`` of the ``<DATABASE>_upserted``
    database, whose rows also name their source, and quarantines the landing
    lines that fail the row checks there in ``upsert_rejects``."""
    hires = read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES)
    checked = Staged(history.checked_hire_lines(*landing(spark, folder)).select(
        "file", "line_no", "table_name", "modified_at", "line", "reason",
        *schemas.COLUMNS[schemas.HIRED_EMPLOYEES]), "upsert-lines")
    database = f"{DATABASE}_upserted"
    merged = overwrite_table(history.upsert_checked(hires, checked.df), database, schemas.HIRED_EMPLOYEES)
    overwrite_table(history.rejected_lines(checked.df), database, "upsert_rejects")
    checked.discard()
    return merged


def run_diff_landing_against_table(spark: SparkSession, folder: str) -> DataFrame:
    files, lines = landing(spark, folder)
    new = importer.plan_import(files, lines).table(schemas.HIRED_EMPLOYEES)
    old = read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES)
    return history.diff_hires(new, old)


def run_quarterly_count_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return history.quarterly_count_restatements(*landing(spark, folder))


def run_delivery_withdrawal_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What withdrawing each object from the bucket would do to its table."""
    return withdrawals.withdrawal_impact(*landing(spark, folder))


def run_refresh_version_log(spark: SparkSession, folder: str) -> DataFrame:
    """Publishes the loaded tables and then a full refresh per year of deliveries, each as
    one version of the ``<DATABASE>_versions_...`` database of this run, and logs what changed."""
    hires, departments, jobs = _tables(spark, folder)
    loaded = {schemas.DEPARTMENTS: departments, schemas.JOBS: jobs, schemas.HIRED_EMPLOYEES: hires}
    return refreshes.refresh_by_year(loaded, *landing(spark, folder), f"{DATABASE}_versions_{uuid.uuid4().hex[:12]}")


def run_hire_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every hire id. It is kept from run to run, and a run
    merges only the deliveries that came since the last one."""
    name = f"hire_versions_{zlib.crc32(folder.rstrip('/').encode()):08x}"
    return history_store.merge_deliveries(*landing(spark, folder), table_location(spark, DATABASE, name))


# --- departments and jobs over time -----------------------------------------

def run_merge_duplicate_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Merges departments and jobs that were entered more than once, writes the
    three tables to the ``<DATABASE>_merged`` database and returns the hires."""
    merged = dimensions.merge_duplicate_dimensions(*_tables(spark, folder))
    written = {name: overwrite_table(df, f"{DATABASE}_merged", name) for name, df in merged.items()}
    return written[schemas.HIRED_EMPLOYEES]


def run_preview_refresh_report(spark: SparkSession, folder: str) -> DataFrame:
    """What a full import would change in the quarterly report; no table is replaced."""
    plan = importer.plan_import(*landing(spark, folder), materialize=True)
    after = [plan.table(t) for t in (schemas.HIRED_EMPLOYEES, schemas.DEPARTMENTS, schemas.JOBS)]
    return dimensions.report_changes(run_hires_by_quarter(spark, folder), reports.hires_by_quarter(*after, REPORT_YEAR))


def run_hires_with_names_at_hire(spark: SparkSession, folder: str) -> DataFrame:
    hires = read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES)
    return dimensions.hires_with_names_at_hire(hires, *landing(spark, folder))


# --- quality ----------------------------------------------------------------

def run_hire_datetime_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hire_datetime_quality(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


def run_invalid_hire_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_hire_datetimes(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


def run_hires_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hires_table_profile(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


def run_duplicate_hire_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_hire_candidates(
        read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


def run_department_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.department_name_conflicts(read_parquet_table(spark, folder, schemas.DEPARTMENTS))


def run_job_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.job_title_conflicts(read_parquet_table(spark, folder, schemas.JOBS))


def run_offset_boundary_hires(spark: SparkSession, folder: str) -> DataFrame:
    return quality.offset_boundary_hires(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


def run_impute_missing_department(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return quality.impute_missing_department(hires, departments)


def run_hire_entity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.hire_entity_resolution(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


# --- estimates and samples --------------------------------------------------

def run_approx_distinct_names_per_department(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return estimates.approx_distinct_names_per_department(hires, departments)


def run_approx_heavy_hitter_jobs(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.approx_heavy_hitter_jobs(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))


def run_approx_median_hire_time_per_department(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return estimates.approx_median_hire_time_per_department(hires, departments, REPORT_YEAR)


def run_stratified_hire_sample(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return estimates.stratified_hire_sample(hires, departments, k=100)


# --- quarterly series -------------------------------------------------------

def run_quarter_over_quarter_growth(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return trends.quarter_over_quarter_growth(hires, departments)


def run_forecast_next_quarter_hires(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return trends.forecast_next_quarter_hires(hires, departments)


def run_hiring_anomaly_quarters(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return trends.hiring_anomaly_quarters(hires, departments)


def run_cluster_department_hiring_profiles(spark: SparkSession, folder: str) -> DataFrame:
    hires, departments, _ = _tables(spark, folder)
    return trends.cluster_department_hiring_profiles(hires, departments)


# --- exports ----------------------------------------------------------------

def export_folder(spark: SparkSession, name: str) -> str:
    """A new export folder beside the catalog tables, for one run."""
    return table_location(spark, DATABASE, f"_exports/{name}/{uuid.uuid4().hex}")


def run_export_table_json(spark: SparkSession, folder: str) -> DataFrame:
    """JSON record per hire, also written as JSON lines to an export folder."""
    records = exports.json_records(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES))
    write_json_lines(records, export_folder(spark, "hired_employees_json"))
    return records


def run_export_tables_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The three tables as CSV objects of 10,000 records each, which
    :func:`run_import_folder` can load; returns their records, read back."""
    root = export_folder(spark, "tables_csv")
    for name in schemas.TABLES:
        write_csv_objects(read_parquet_table(spark, folder, name), name, root)
    return read_csv_objects(spark, root)


def run_export_hires_by_quarter_json(spark: SparkSession, folder: str) -> DataFrame:
    records = exports.ordered_json_records(run_hires_by_quarter(spark, folder))
    exports.write_ordered_json_lines(records, export_folder(spark, "hires_by_quarter_json"))
    return records


def run_store_hires_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Copy of hired_employees partitioned by hire year (view
    ``hires_by_year``, which shows the latest run's); returns rows per partition."""
    copy = exports.store_by_hire_year(read_parquet_table(spark, folder, schemas.HIRED_EMPLOYEES), DATABASE, "hires_by_year")
    return exports.rows_per_partition(copy)


def run_enrich_hires(spark: SparkSession, folder: str) -> DataFrame:
    """Denormalised hires, written as table ``enriched_hires``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{DATABASE}`")
    return overwrite_table(reports.enrich_hires(*_tables(spark, folder)), DATABASE, "enriched_hires")
