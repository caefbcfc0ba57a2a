"""Resumable hire import: objects are processed in groups, progress is
recorded durably, and a stopped run picks up where it left off.

State lives in one folder on shared storage (under the cluster's
``spark.checkpoint.dir`` by default):

* ``lines/``    — checked hire lines, one partition (``part``) per group of
  objects that was processed together;
* ``finished/`` — one record per finished object with the part that has its
  lines, written only after they are in place. Lines in any other part, as a
  stopped run leaves them, don't count, so a retried or repeated object never
  duplicates lines.

The table is a pure function of the lines of finished objects — per id, the
line with the smallest (path, line_no) — so it is consistent after every
object and independent of the order objects were processed in; path order
still decides which line of a repeated id wins.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators.validation import TableCheck, checked_lines
from hireflow.schemas import COLUMNS, HIRED_EMPLOYEES
from hireflow.sources.landing import data_lines, parse_lines, route_objects

_LINE_COLUMNS = ("file_id", "file", "line_no", "modified_at", "line", "field_count", "bad_type",
                 "reason", *COLUMNS[HIRED_EMPLOYEES])


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows under `path`; None if there is no such folder or no file in it."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def finished_objects(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return _read_or_none(spark, f"{state_dir}/finished")


def run_incremental_import(spark: SparkSession, files: DataFrame, lines: DataFrame,
                           state_dir: str, objects_per_group: int = 8,
                           max_objects: int | None = None, newest_first: bool = False,
                           most_groups: int = 8) -> int:
    """Processes pending hire objects, `objects_per_group` at a time.

    Each group reads `lines` anew. When that would take more than `most_groups`
    groups, they get more objects instead.

    Objects are taken in path order, or latest arrival first with
    ``newest_first=True`` (fresh deliveries reach the table sooner); either
    way the table's precedence stays path order. Stops after `max_objects`
    objects when given (a bounded run). Returns the number of objects still
    pending. Only the ids of pending objects reach the driver, as a listing
    would.
    """
    objects = (route_objects(files).where(F.col("routed") & (F.col("table_name") == HIRED_EMPLOYEES))
               .select("file_id", "path", "modified_at"))
    done = finished_objects(spark, state_dir)
    pending = objects if done is None else objects.join(done.select("file_id"), "file_id", "left_anti")
    order = [F.desc("modified_at"), F.desc("path")] if newest_first else [F.asc("path")]
    todo = [r["file_id"] for r in pending.select("file_id", "path", "modified_at")
            .orderBy(*order).collect()]
    if max_objects is not None:
        todo_now = todo[:max_objects]
    else:
        todo_now = todo
    size = max(objects_per_group, -(-len(todo_now) // most_groups))
    for start in range(0, len(todo_now), size):
        group = todo_now[start:start + size]
        group_files = files.where(F.col("file_id").isin(group))
        group_lines = lines.where(F.col("file_id").isin(group))
        parsed = parse_lines(data_lines(group_files, group_lines, tables=(HIRED_EMPLOYEES,)))
        checked = checked_lines(parsed, HIRED_EMPLOYEES).select(*_LINE_COLUMNS)
        part = F.lit(f"part-{uuid.uuid4().hex}").alias("part")
        checked.select("*", part).write.mode("append").partitionBy("part").parquet(f"{state_dir}/lines")
        marks = group_files.select("file_id", "path", F.current_timestamp().alias("finished_at"), part)
        marks.write.mode("append").parquet(f"{state_dir}/finished")
    return len(todo) - len(todo_now)


def _finished_lines(spark: SparkSession, state_dir: str) -> DataFrame | None:
    staged = _read_or_none(spark, f"{state_dir}/lines")
    done = finished_objects(spark, state_dir)
    if staged is None or done is None:
        return None
    parts = done.groupBy("file_id").agg(F.min("part").alias("part"))
    return staged.join(parts, ["file_id", "part"], "left_semi")


def incremental_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The hired_employees table over every finished object so far."""
    staged = _finished_lines(spark, state_dir)
    if staged is None:
        return spark.createDataFrame([], "id INT, name STRING, datetime STRING, "
                                         "department_id INT, job_id INT")
    return TableCheck(staged, HIRED_EMPLOYEES).table_rows()


def incremental_rejects(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Quarantined lines of finished objects, each once, with the reason."""
    staged = _finished_lines(spark, state_dir)
    return None if staged is None else TableCheck(staged, HIRED_EMPLOYEES).rejects()
