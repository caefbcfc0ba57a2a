"""Departments and jobs over time: rows entered more than once, names that
changed between deliveries, and what a refresh would change in the report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.text import name_key
from hireflow.operators.validation import checked_lines
from hireflow.plans.reports import with_hire_time
from hireflow.schemas import COLUMNS, DEPARTMENTS, HIRED_EMPLOYEES, JOBS, UNIQUE_COLUMN
from hireflow.sources.landing import data_lines, parse_lines


def replaced_ids(table: DataFrame, label: str) -> DataFrame:
    """``id, survivor`` of rows whose label, normalised, a smaller id has too.

    Rows with a NULL label are never replaced.
    """
    keyed = table.where(F.col(label).isNotNull()).select("id", name_key(label).alias("_key"))
    survivors = keyed.groupBy("_key").agg(F.min("id").alias("survivor"))
    return keyed.join(survivors, "_key").where("id <> survivor").select("id", "survivor")


def merge_duplicate_dimensions(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> dict[str, DataFrame]:
    """The three tables with one department per name and one job per title,
    names differing only by case or spacing being the same.

    The smallest id survives with its own name, and hires point to it. Ids
    that are NULL or match no row stay as they are.
    """
    merged = {}
    for name, table, column in ((DEPARTMENTS, departments, "department_id"), (JOBS, jobs, "job_id")):
        replaced = replaced_ids(table, UNIQUE_COLUMN[name])
        merged[name] = table.join(replaced, "id", "left_anti")
        hires = (hires.join(replaced.withColumnRenamed("id", column), column, "left")
                 .withColumn(column, F.coalesce("survivor", column)).drop("survivor"))
    merged[HIRED_EMPLOYEES] = hires.select(*COLUMNS[HIRED_EMPLOYEES])
    return merged


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Counts that differ between two quarterly reports: ``department, job,
    quarter, hires_before, hires_after``. A pair that a report lacks has 0 there."""
    none = F.lit(0).cast("bigint")

    def counts(report: DataFrame, was: F.Column, now: F.Column) -> DataFrame:
        quarters = F.array(*[F.col(f"q{q}").cast("bigint") for q in range(1, 5)])
        return (report.select("department", "job", F.posexplode(quarters).alias("at", "n"))
                .select("department", "job", (F.col("at") + 1).alias("quarter"),
                        was.alias("hires_before"), now.alias("hires_after")))

    both = counts(before, F.col("n"), none).unionByName(counts(after, none, F.col("n")))
    return (both.groupBy("department", "job", "quarter")
            .agg(F.sum("hires_before").alias("hires_before"), F.sum("hires_after").alias("hires_after"))
            .where("hires_before <> hires_after"))


def label_periods(checked: DataFrame, table: str) -> DataFrame:
    """``id, label, since, until``: when each name or title held, from checked lines.

    A delivery's last line for an id counts, and holds until a later delivery
    has another label. So there is one row per change, not per delivery.
    """
    newest = F.max(F.struct("file", "file_id", "line_no", F.col(UNIQUE_COLUMN[table]).alias("label"))).alias("_v")
    delivered = (checked.where((F.col("table_name") == table) & F.col("reason").isNull())
                 .groupBy("id", F.col("modified_at").alias("since")).agg(newest)
                 .select("id", "since", "_v.label"))
    by_id = Window.partitionBy("id").orderBy("since")
    changes = (delivered.withColumn("_before", F.lag("label").over(by_id))
               .where(~F.col("label").eqNullSafe(F.col("_before"))))
    return changes.select("id", "label", "since", F.lead("since").over(by_id).alias("until"))


def hires_with_names_at_hire(hires: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """``id, hire_ts, department, job``: the names in force when each person was hired.

    One row per hire with a readable time. A name is NULL when the hire has no
    id for it, or when nothing had been delivered for that id by then.
    """
    dimensions = (DEPARTMENTS, JOBS)
    checked = checked_lines(parse_lines(data_lines(files, lines, tables=dimensions)), dimensions)
    found = with_hire_time(hires.select("id", "datetime", "department_id", "job_id")).where(F.col("hire_ts").isNotNull())
    for table, column, name in ((DEPARTMENTS, "department_id", "department"), (JOBS, "job_id", "job")):
        periods = label_periods(checked, table).select(
            F.col("id").alias("_id"), F.col("label").alias(name), "since", "until")
        held = ((F.col(column) == F.col("_id")) & (F.col("since") <= F.col("hire_ts"))
                & (F.col("until").isNull() | (F.col("hire_ts") < F.col("until"))))
        found = found.join(periods, held, "left").drop("_id", "since", "until")
    return found.select("id", "hire_ts", "department", "job")
