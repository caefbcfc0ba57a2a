"""The three hiring tables and the landing bucket, as Spark schemas.

CSV fields bind to columns by position, in the order listed here.
"""

from __future__ import annotations

DEPARTMENTS = "departments"
JOBS = "jobs"
HIRED_EMPLOYEES = "hired_employees"
TABLES = (DEPARTMENTS, JOBS, HIRED_EMPLOYEES)

# Column names in CSV field order.
COLUMNS = {
    DEPARTMENTS: ("id", "name"),
    JOBS: ("id", "title"),
    HIRED_EMPLOYEES: ("id", "name", "datetime", "department_id", "job_id"),
}

# Columns stored as 32-bit integers; the rest are text.
INT_COLUMNS = {
    DEPARTMENTS: ("id",),
    JOBS: ("id",),
    HIRED_EMPLOYEES: ("id", "department_id", "job_id"),
}

# Columns whose non-NULL values must not repeat (besides the key `id`).
UNIQUE_COLUMN = {DEPARTMENTS: "name", JOBS: "title", HIRED_EMPLOYEES: None}

DDL = {
    DEPARTMENTS: "id INT, name STRING",
    JOBS: "id INT, title STRING",
    HIRED_EMPLOYEES: "id INT, name STRING, datetime STRING, department_id INT, job_id INT",
}

LANDING_FILES_DDL = "file_id BIGINT, path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
LANDING_LINES_DDL = "file_id BIGINT, line_no BIGINT, line STRING"

REJECTS_DDL = "file STRING, line_no BIGINT, table_name STRING, reason STRING, line STRING"
LOAD_REPORT_DDL = ("file STRING, table_name STRING, status STRING, rows_read BIGINT, "
                   "rows_loaded BIGINT, batches BIGINT")

# Reasons a landing line is quarantined, in the order the checks run.
TOO_MANY_FIELDS = "too_many_fields"
BAD_TYPE = "bad_type"
NULL_KEY = "null_key"
DUPLICATE_KEY = "duplicate_key"
DUPLICATE_VALUE = "duplicate_value"

LOAD_BATCH_SIZE = 1000
