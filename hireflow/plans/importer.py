"""Full refresh of the hiring tables from the landing bucket.

The import lists the bucket's CSV objects, routes each to a table by its file
name, parses every line, applies the load rules of
:mod:`hireflow.operators.validation` and replaces the three tables. Bad lines
go to a quarantine table with their reason, and the job returns one report row
per object instead of log lines.

Everything is read and checked before the first write: the checked lines are
materialised once with a reliable checkpoint (in the cluster's
``spark.checkpoint.dir``), so an unreadable source fails the job while the old
tables are still in place, and the writes reuse the checked data rather than
reading the bucket again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.operators.validation import ARRIVAL_ORDER, TableCheck, checked_lines
from hireflow.schemas import COLUMNS, DDL, HIRED_EMPLOYEES, LOAD_BATCH_SIZE, TABLES
from hireflow.sinks.staging import Staged, stage
from hireflow.sinks.versions import publish
from hireflow.sources.landing import data_lines, line_ranks, parse_lines, route_objects


@dataclass
class ImportPlan:
    """Lazy results of one import: per-table checks, rejects and the report."""

    objects: DataFrame          # routed CSV objects (routed or not)
    parsed: DataFrame           # checked data lines of routed objects
    checks: dict[str, TableCheck]
    staged: Staged | None = None  # the checked lines, if they were written

    def table(self, name: str) -> DataFrame:
        return self.checks[name].table_rows()

    def rejects(self) -> DataFrame:
        result = None
        for name in TABLES:
            part = self.checks[name].rejects()
            result = part if result is None else result.unionByName(part)
        return result

    def report(self) -> DataFrame:
        return load_report(self.objects, self.parsed, self.checks)


def check_all_tables(parsed: DataFrame) -> DataFrame:
    """Checked lines (checks 1-3) of every table, in one pass over the lines,
    with the union of the tables' columns (NULL where a table lacks one)."""
    keep = [*TableCheck.KEEP, "table_name", *dict.fromkeys(c for t in TABLES for c in COLUMNS[t])]
    return checked_lines(parsed, TABLES).select(*keep)


def plan_import(files: DataFrame, lines: DataFrame, order=ARRIVAL_ORDER,
                materialize: bool = False) -> ImportPlan:
    """Builds the import of all three tables.

    With ``materialize=True`` the checked lines of all tables are written
    once to shared storage (one job) and every result reads them;
    otherwise nothing runs until a result is used.
    """
    objects = route_objects(files)
    parsed = parse_lines(data_lines(files, lines))
    checked, staged = check_all_tables(parsed), None
    if materialize:
        staged = Staged(checked, "checked-lines")
        checked = staged.df
    checks = {name: TableCheck(checked.where(F.col("table_name") == name), name, order,
                               materialize=False)
              for name in TABLES}
    return ImportPlan(objects, checked, checks, staged)


def load_report(objects: DataFrame, parsed: DataFrame, checks: dict[str, TableCheck]) -> DataFrame:
    """One row per CSV object: ``file, table_name, status, rows_read,
    rows_loaded, batches``.

    status is ``unknown_table`` for an unrouted name, ``loaded`` when every
    data line loaded (empty objects too), ``failed`` when none did, else
    ``partial``. Only per-object counts are shuffled.
    """
    read = parsed.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_read"))
    loaded = None
    for check in checks.values():
        part = check.loaded().select("file_id")
        loaded = part if loaded is None else loaded.unionByName(part)
    loaded = loaded.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_loaded"))
    base = objects.select("file_id", F.col("path").alias("file"), "table_name", "routed")
    joined = base.join(read, "file_id", "left").join(loaded, "file_id", "left")
    rows_read = F.when(F.col("routed"), F.coalesce("rows_read", F.lit(0))).otherwise(F.lit(0))
    rows_loaded = F.when(F.col("routed"), F.coalesce("rows_loaded", F.lit(0))).otherwise(F.lit(0))
    out = joined.select("file", "table_name", "routed",
                        rows_read.cast("bigint").alias("rows_read"),
                        rows_loaded.cast("bigint").alias("rows_loaded"))
    status = (F.when(~F.col("routed"), F.lit("unknown_table"))
              .when(F.col("rows_loaded") == F.col("rows_read"), F.lit("loaded"))
              .when(F.col("rows_loaded") == 0, F.lit("failed"))
              .otherwise(F.lit("partial")))
    batches = F.ceil(F.col("rows_read") / F.lit(LOAD_BATCH_SIZE)).cast("bigint")
    return out.select("file", "table_name", status.alias("status"), "rows_read",
                      "rows_loaded", batches.alias("batches"))


def refresh_tables(spark: SparkSession, files: DataFrame, lines: DataFrame, database: str,
                  quarantine_table: str = "import_rejects",
                  report_table: str = "import_report",
                  on_error: str = "quarantine") -> dict[str, DataFrame]:
    """Replaces departments, jobs and hired_employees from the bucket.

    ``on_error="quarantine"`` (default) loads every line that passes and
    quarantines the rest; ``"keep_prefix"`` commits each table's objects in
    path order, batch by batch, and stops the table at its first failing
    batch (:func:`keep_prefix`).

    Returns what was written: the three tables, the quarantine and the
    per-object load report, by table name. A table with no object becomes empty.
    Rejected lines are written to `quarantine_table` with their reason.
    Running it twice leaves the same tables. All of them are published as one
    version (:mod:`hireflow.sinks.versions`); if anything fails, none changes.
    """
    if on_error not in ("quarantine", "keep_prefix"):
        raise ValueError(f"on_error must be 'quarantine' or 'keep_prefix', not {on_error!r}")
    plan = plan_import(files, lines, materialize=True)
    if on_error == "keep_prefix":
        prefixes = {name: keep_prefix(files, lines, name) for name in TABLES}
        plan.checks = {name: _Loaded(prefixes[name].rows, plan.checks[name]) for name in TABLES}
    for check in plan.checks.values():
        check.keep_winners()
    # All writes are independent jobs, and run side by side. The old tables stay
    # in force until the last of them has succeeded.
    frames = {name: (plan.table(name), DDL[name]) for name in TABLES}
    written = publish(frames | {quarantine_table: (plan.rejects(), None), report_table: (plan.report(), None)}, database)
    for check in plan.checks.values():
        check.release()
    plan.staged.discard()
    return written


def import_tables(spark: SparkSession, files: DataFrame, lines: DataFrame, database: str,
                  report_table: str = "import_report", **options) -> DataFrame:
    """:func:`refresh_tables`, returning the per-object load report."""
    return refresh_tables(spark, files, lines, database, report_table=report_table, **options)[report_table]


class _Loaded:
    """A table's check whose loaded rows are a given prefix load."""

    def __init__(self, rows: DataFrame, check: TableCheck):
        self._rows, self._check = rows, check
        self.table = check.table

    def loaded(self) -> DataFrame:
        return self._rows

    def table_rows(self) -> DataFrame:
        return self._rows.select(*COLUMNS[self.table])

    def rejects(self) -> DataFrame:
        return self._check.rejects()

    def keep_winners(self) -> "_Loaded":
        self._rows = self._rows.persist()
        return self

    def release(self) -> None:
        self._rows.unpersist()


def rejects_by_reason(plan: ImportPlan) -> DataFrame:
    """Quarantined lines per table and reason, with the objects they came
    from: ``table_name, reason, lines, objects``."""
    return plan.rejects().groupBy("table_name", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file").alias("objects"))


def assign_batches(parsed: DataFrame, batch_size: int = LOAD_BATCH_SIZE) -> DataFrame:
    """Adds ``batch`` (from 1) and ``row_in_batch`` (from 1) per object, in
    line order over data lines."""
    ranked = line_ranks(parsed)
    return (ranked.withColumn("batch", (F.floor(F.col("rank") / batch_size) + 1).cast("int"))
            .withColumn("row_in_batch", (F.col("rank") % batch_size + 1).cast("int")))


@dataclass
class PrefixLoad:
    """Result of a batch-committed load: the rows kept and where it stopped."""

    rows: DataFrame
    failed_file: str | None
    failed_batch: int | None


def keep_prefix(files: DataFrame, lines: DataFrame, table: str = HIRED_EMPLOYEES,
                batch_size: int = LOAD_BATCH_SIZE) -> PrefixLoad:
    """Load of one table that commits objects in path order, batch by batch,
    and stops at the first batch holding a failing line.

    That batch, the rest of its object and every later object of the table
    are discarded; earlier batches stay. A line fails for any reason the full
    import rejects it for; a duplicate is judged against earlier lines, which
    are exactly the rows already committed. Only the single failing
    (file, batch) pair is brought to the driver.
    """
    parsed = parse_lines(data_lines(files, lines, tables=(table,)))
    batched = stage(assign_batches(parsed, batch_size), "batches")
    check = TableCheck(checked_lines(batched, table).select(
        *[c for c in (*COLUMNS[table], *TableCheck.KEEP)]), table)
    failing = check.rejects().select("file", "line_no").join(
        batched.select("file", "line_no", "batch"), ["file", "line_no"])
    first = failing.agg(F.min(F.struct("file", "batch")).alias("f")).first()["f"]
    rows = check.loaded()
    if first is not None:
        before = (F.col("file") < F.lit(first["file"])) | (
            (F.col("file") == F.lit(first["file"])) & (F.col("batch") < F.lit(first["batch"])))
        kept = batched.where(before).select("file", "line_no")
        rows = rows.join(kept, ["file", "line_no"], "left_semi")
    return PrefixLoad(rows, first["file"] if first else None, first["batch"] if first else None)


def import_hires_keep_prefix(files: DataFrame, lines: DataFrame,
                             batch_size: int = LOAD_BATCH_SIZE) -> PrefixLoad:
    """:func:`keep_prefix` for hired_employees, with the table's columns."""
    result = keep_prefix(files, lines, HIRED_EMPLOYEES, batch_size)
    return PrefixLoad(result.rows.select(*COLUMNS[HIRED_EMPLOYEES]), result.failed_file,
                      result.failed_batch)
