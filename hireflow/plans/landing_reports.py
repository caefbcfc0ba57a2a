"""Jobs over the landing bucket: what an import would see, step by step, and
reports on the deliveries themselves (copies, lateness, inventory).

All work is per line or per object and aggregates before shuffling; objects
of very different sizes only change how many lines a split holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.datetimes import add_hire_ts
from hireflow.operators.validation import TableCheck, checked_lines, field_values
from hireflow.plans.importer import assign_batches
from hireflow.schemas import (
    DEPARTMENTS, DUPLICATE_KEY, DUPLICATE_VALUE, HIRED_EMPLOYEES, JOBS, NULL_KEY,
)
from hireflow.sources.landing import csv_objects, data_lines, parse_lines, route_objects

MICROS_PER_DAY = 86_400_000_000


def list_landing_csv_files(files: DataFrame) -> DataFrame:
    return csv_objects(files).select("path", "size_bytes", "modified_at")


def route_landing_files(files: DataFrame) -> DataFrame:
    return route_objects(files).select("path", "table_name", "routed")


def parse_landing_csv(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``file, line_no, table_name, field_count, fields`` per data line."""
    return parse_lines(data_lines(files, lines)).select(
        "file", "line_no", "table_name", F.col("field_count").cast("int"), "fields")


def _hire_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parsed hire lines with at most five fields, values as text."""
    parsed = parse_lines(data_lines(files, lines, tables=(HIRED_EMPLOYEES,)))
    return field_values(parsed.where(F.col("field_count") <= 5), HIRED_EMPLOYEES)


def normalize_null_tokens(files: DataFrame, lines: DataFrame) -> DataFrame:
    cols = [F.col(f"{c}_text").alias(c) for c in
            ("id", "name", "datetime", "department_id", "job_id")]
    return _hire_lines(files, lines).select("file", "line_no", *cols)


def _typed_hire_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    parsed = parse_lines(data_lines(files, lines, tables=(HIRED_EMPLOYEES,)))
    return checked_lines(parsed.where(F.col("field_count") <= 5), HIRED_EMPLOYEES)


def coerce_hire_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    return _typed_hire_lines(files, lines).select(
        "file", "line_no", "id", "department_id", "job_id", "bad_type")


def check_hire_primary_key(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Hire lines with a NULL id or an id held by an earlier line."""
    typed = _typed_hire_lines(files, lines).where(~F.col("bad_type"))
    check = TableCheck(typed, HIRED_EMPLOYEES)
    rejected = check.rejects().where(F.col("reason").isin(NULL_KEY, DUPLICATE_KEY))
    return (rejected.join(check.lines.select("file", "line_no", "id"), ["file", "line_no"])
            .select("file", "line_no", "id", "reason"))


def check_unique_names(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Dimension lines that repeat an earlier name or title."""
    parsed = parse_lines(data_lines(files, lines, tables=(DEPARTMENTS, JOBS)))
    out = None
    for table, column in ((DEPARTMENTS, "name"), (JOBS, "title")):
        check = TableCheck(checked_lines(parsed, table), table)
        dup = (check.rejects().where(F.col("reason") == DUPLICATE_VALUE)
               .join(check.lines.select("file", "line_no", F.col(column).alias("value")),
                     ["file", "line_no"])
               .select("file", "line_no", "table_name", "value"))
        out = dup if out is None else out.unionByName(dup)
    return out


def assign_load_batches(files: DataFrame, lines: DataFrame) -> DataFrame:
    parsed = parse_lines(data_lines(files, lines))
    return assign_batches(parsed).select("file", "line_no", "batch", "row_in_batch")


def landing_duplicate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Hire line texts delivered on two or more lines, across all objects."""
    hire = data_lines(files, lines, tables=(HIRED_EMPLOYEES,))
    grouped = hire.groupBy(F.col("text").alias("line")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("file_id").alias("objects"),
        F.min("file").alias("first_file"))
    return grouped.where(F.col("copies") >= 2)


def valid_hire_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Hire lines passing the row-level checks, typed, with object arrival time."""
    parsed = parse_lines(data_lines(files, lines, tables=(HIRED_EMPLOYEES,)))
    return checked_lines(parsed, HIRED_EMPLOYEES).where(F.col("reason").isNull())


def _lagged_hire_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    valid = add_hire_ts(valid_hire_lines(files, lines))
    return (valid.where(F.col("hire_ts").isNotNull())
            .withColumn("lag_us", F.timestamp_diff("MICROSECOND", F.col("hire_ts"),
                                                   F.col("modified_at"))))


def late_hire_lines(files: DataFrame, lines: DataFrame, max_lag_days: int = 45) -> DataFrame:
    """Hire lines whose time is more than `max_lag_days` before their object's arrival."""
    lagged = _lagged_hire_lines(files, lines)
    return (lagged.where(F.col("lag_us") > F.lit(max_lag_days * MICROS_PER_DAY))
            .select("file", "line_no", "id", "hire_ts", "modified_at",
                    F.floor(F.col("lag_us") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("lag_days")))


def approx_late_lag_quantiles(files: DataFrame, lines: DataFrame,
                              accuracy: int = 10_000) -> DataFrame:
    """Per object, approximate 50th/90th/99th percentiles of the lag in days.

    ``percentile_approx`` is a mergeable sketch: partial sketches combine
    map-side, so a huge object costs bounded memory per task. Each answer is
    an actual lag within ``1/accuracy`` of the requested rank.
    """
    lagged = _lagged_hire_lines(files, lines).withColumn(
        "lag_days", F.col("lag_us") / F.lit(float(MICROS_PER_DAY)))
    q = F.percentile_approx("lag_days", [0.5, 0.9, 0.99], accuracy)
    return (lagged.groupBy("file").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("file", "lines", F.col("_q")[0].alias("p50_lag_days"),
                    F.col("_q")[1].alias("p90_lag_days"), F.col("_q")[2].alias("p99_lag_days")))


def landing_inventory_by_table(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per derived table name: objects, bytes, data lines, empties and arrivals."""
    objects = route_objects(files)
    counts = (data_lines(files, lines, routed_only=False)
              .groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines")))
    joined = objects.join(counts, "file_id", "left")
    return joined.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("data_lines"),
        F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        F.min("modified_at").alias("first_arrival"), F.max("modified_at").alias("last_arrival"),
        F.bool_or("routed").alias("routed"))


def landing_arrivals_by_day(files: DataFrame) -> DataFrame:
    return files.groupBy(F.to_date("modified_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.count_if(F.col("path").endswith(".csv")).alias("csv_objects"))
