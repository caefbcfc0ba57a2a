"""Reports over the loaded hiring tables.

A hire *counts* for a report when its datetime is readable (see
:mod:`hireflow.functions.datetimes`) and, depending on the report, its
department and/or job id matches an existing row. Joins are inner equi-joins
to the dimension tables; the planner broadcasts a dimension only when its
measured size is under the broadcast threshold, and adaptive execution
re-plans from real sizes. Aggregations are two-phase (partial aggregates
before the shuffle), so a department holding a large share of hires costs
one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.datetimes import add_hire_ts
from hireflow.operators.relational import (
    count_by_department, filter_above, filter_year, join_departments, join_star, mean_of_counts,
    pivot_quarters, quarter_counts, sort_by_count_desc, sort_by_labels,
)



def with_hire_time(hires: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``hire_ts``, ``hire_year`` and ``hire_quarter`` (NULL when unreadable).

    With ``strict=True`` a present but unreadable datetime fails the query.
    """
    timed = add_hire_ts(hires)
    if strict:
        unreadable = F.col("datetime").isNotNull() & F.col("hire_ts").isNull()
        timed = timed.withColumn("hire_ts", F.when(
            unreadable, F.raise_error(F.concat(F.lit("unreadable hire datetime: "), F.col("datetime")))
        ).otherwise(F.col("hire_ts")))
    return (timed.withColumn("hire_year", F.year("hire_ts"))
            .withColumn("hire_quarter", F.quarter("hire_ts")))


def year_slice(hires: DataFrame, year: int) -> DataFrame:
    """Hires of one year from a copy partitioned by ``hire_year`` (see
    :func:`hireflow.sinks.exports.store_by_hire_year`): the filter on the
    partition column prunes every other year at the scan. A table without
    that column is returned unchanged; the year filter on the parsed time
    still applies either way."""
    if "hire_year" in hires.columns:
        return hires.where(F.col("hire_year") == year).drop("hire_year")
    return hires


def parse_hire_datetime(hires: DataFrame) -> DataFrame:
    """``id, hire_ts, hire_year, hire_quarter`` for every hire."""
    return with_hire_time(hires.select("id", "datetime")).select(
        "id", "hire_ts", "hire_year", "hire_quarter")


def department_names(departments: DataFrame) -> DataFrame:
    return departments.select(F.col("id").alias("department_id"),
                              F.col("name").alias("department_name"))


def job_titles(jobs: DataFrame) -> DataFrame:
    return jobs.select(F.col("id").alias("job_id"), F.col("title").alias("job_title"))


def _star(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
          extra: tuple[str, ...] = ()) -> DataFrame:
    """Hires with a known department and job, with their names."""
    h = hires.select("id", *extra, "datetime", "department_id", "job_id")
    return join_star(h, departments, jobs)


def _with_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    h = hires.select("id", "datetime", "department_id", "job_id")
    return join_departments(h, departments)


def hires_by_quarter(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                     year: int = 2021, strict: bool = False,
                     collation: str | None = None) -> DataFrame:
    """``department, job, q1..q4`` for one year, ordered by department then job
    (binary code-point order unless a collation is named), NULLs last.

    One row per (department name, job title) with a counted hire; equal names
    merge and NULL names form one group. Quarters with no hire are 0.
    """
    hires = year_slice(hires, year)
    counted = filter_year(with_hire_time(_star(hires, departments, jobs), strict), year)
    report = pivot_quarters(counted, [F.col("department_name").alias("department"),
                                      F.col("job_title").alias("job")])
    return sort_by_labels(report, ["department", "job"], collation)


def hires_by_quarter_all_years(hires: DataFrame, departments: DataFrame,
                               jobs: DataFrame) -> DataFrame:
    """The quarterly report for every year with a counted hire, in one pass."""
    counted = with_hire_time(_star(hires, departments, jobs)).where(F.col("hire_ts").isNotNull())
    return (counted.groupBy(F.col("hire_year").alias("year"),
                            F.col("department_name").alias("department"),
                            F.col("job_title").alias("job"))
            .agg(*quarter_counts()))


def hires_by_quarter_with_totals(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                                 year: int = 2021) -> DataFrame:
    """Pair rows, one subtotal per department name and a grand total.

    ``level`` is 'pair', 'department' or 'all'. A rollup over (department,
    job) gives pairs and subtotals in one aggregation (``grouping_id`` keeps
    NULL names apart from subtotal rows); the grand total is a global sum of
    the subtotals, so it is one row even when no hire counts.
    """
    counted = filter_year(with_hire_time(_star(hires, departments, jobs)), year)
    rolled = (counted.rollup(F.col("department_name").alias("department"),
                             F.col("job_title").alias("job"))
              .agg(F.grouping_id().alias("_g"), *quarter_counts())
              .where(F.col("_g") < 3))
    quarters = ["q1", "q2", "q3", "q4"]
    total = F.col("q1") + F.col("q2") + F.col("q3") + F.col("q4")
    levels = rolled.select(
        F.when(F.col("_g") == 0, F.lit("pair")).otherwise(F.lit("department")).alias("level"),
        "department", "job", *quarters)
    grand = rolled.where(F.col("_g") == 1).agg(
        *[F.coalesce(F.sum(q), F.lit(0)).cast("bigint").alias(q) for q in quarters]).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("department"),
        F.lit(None).cast("string").alias("job"), *quarters)
    return levels.unionByName(grand).withColumn("total", total)


def hires_per_department(hires: DataFrame, departments: DataFrame, year: int = 2021,
                         strict: bool = False) -> DataFrame:
    """``department_id, department_name, total_hired`` for one year; job ignored.

    Departments are grouped by id, so equal or NULL names stay apart.
    """
    hires = year_slice(hires, year)
    counted = filter_year(with_hire_time(_with_department(hires, departments), strict), year)
    return count_by_department(counted)


def mean_hires_per_department(hires: DataFrame, departments: DataFrame,
                              year: int = 2021) -> DataFrame:
    """One row: ``departments, total_hired, mean_hired`` over hiring departments."""
    counts = hires_per_department(hires, departments, year)
    agg = counts.agg(F.count(F.lit(1)).alias("departments"),
                     F.coalesce(F.sum("total_hired"), F.lit(0)).cast("bigint").alias("total_hired"))
    mean = F.when(F.col("departments") > 0, F.col("total_hired") / F.col("departments"))
    return agg.select("departments", "total_hired", mean.cast("double").alias("mean_hired"))


def departments_above_mean(hires: DataFrame, departments: DataFrame, year: int = 2021,
                           strict: bool = False) -> DataFrame:
    """Departments whose hires in `year` exceed the mean over hiring departments.

    Largest first, ties by department id. The mean is a scalar subquery over
    the same per-department counts, so no join pairs rows with it.
    """
    counts = hires_per_department(hires, departments, year, strict)
    mean = mean_of_counts(counts).scalar()
    return sort_by_count_desc(filter_above(counts, "total_hired", mean), "total_hired",
                              "department_id")


def departments_above_mean_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For each year, departments above that year's mean of hiring departments."""
    counted = with_hire_time(_with_department(hires, departments)).where(
        F.col("hire_ts").isNotNull())
    counts = counted.groupBy(F.col("hire_year").alias("year"), "department_id",
                             "department_name").agg(F.count("id").alias("total_hired"))
    # The window runs over per-(year, department) counts, not over hires.
    with_mean = counts.withColumn(
        "mean_hired", F.avg("total_hired").over(Window.partitionBy("year")).cast("double"))
    return with_mean.where(F.col("total_hired") > F.col("mean_hired"))


def jobs_above_mean(hires: DataFrame, jobs: DataFrame, year: int = 2021) -> DataFrame:
    """Jobs whose hires in `year` exceed the mean over hiring jobs; department ignored."""
    hires = year_slice(hires, year)
    h = hires.select("id", "datetime", "job_id").join(job_titles(jobs), "job_id")
    counted = with_hire_time(h).where(F.col("hire_year") == year)
    counts = counted.groupBy("job_id", "job_title").agg(F.count("id").alias("total_hired"))
    mean = counts.agg(F.avg("total_hired")).scalar()
    return (counts.where(F.col("total_hired") > mean)
            .orderBy(F.desc("total_hired"), F.asc("job_id")))


def department_hire_share(hires: DataFrame, departments: DataFrame, year: int = 2021) -> DataFrame:
    """``department_id, total_hired, share`` of the year's counted hires."""
    counts = hires_per_department(hires, departments, year)
    total = counts.agg(F.sum("total_hired")).scalar()
    return counts.select("department_id", "total_hired",
                         (F.col("total_hired") / total).cast("double").alias("share"))


def department_hire_rank_by_year(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Per year, departments ranked by hires (ties share a rank, next skips)."""
    counted = with_hire_time(_with_department(hires, departments)).where(
        F.col("hire_ts").isNotNull())
    counts = counted.groupBy(F.col("hire_year").alias("year"), "department_id",
                             "department_name").agg(F.count("id").alias("total_hired"))
    by_year = Window.partitionBy("year").orderBy(F.desc("total_hired"))
    return counts.withColumn("hire_rank", F.rank().over(by_year).cast("int"))


def first_last_hire_per_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    counted = with_hire_time(_with_department(hires, departments)).where(
        F.col("hire_ts").isNotNull())
    return counted.groupBy("department_id").agg(
        F.min("hire_ts").alias("first_hire_ts"), F.max("hire_ts").alias("last_hire_ts"),
        F.count(F.lit(1)).alias("dated_hires"))


def top_jobs_per_department(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                            year: int = 2021, top: int = 3) -> DataFrame:
    """The `top` most hired jobs per department in `year` (ties by job id).

    The window ranks per-(department, job) counts, which are at most one row
    per pair, never the hires themselves.
    """
    hires = year_slice(hires, year)
    counted = with_hire_time(_star(hires, departments, jobs)).where(F.col("hire_year") == year)
    counts = counted.groupBy("department_id", "job_id", "job_title").agg(
        F.count(F.lit(1)).alias("hires"))
    order = Window.partitionBy("department_id").orderBy(F.desc("hires"), F.asc("job_id"))
    return (counts.withColumn("job_rank", F.row_number().over(order).cast("int"))
            .where(F.col("job_rank") <= top)
            .select("department_id", "job_rank", "job_id", "job_title", "hires"))


def departments_without_hires(hires: DataFrame, departments: DataFrame,
                              year: int = 2021) -> DataFrame:
    hires = year_slice(hires, year)
    counted = with_hire_time(hires.select("datetime", "department_id")).where(
        F.col("hire_year") == year).select("department_id").distinct()
    return department_names(departments).join(counted, "department_id", "left_anti")


def distinct_jobs_per_department(hires: DataFrame, departments: DataFrame, jobs: DataFrame,
                                 year: int = 2021) -> DataFrame:
    hires = year_slice(hires, year)
    counted = with_hire_time(_star(hires, departments, jobs)).where(F.col("hire_year") == year)
    return counted.groupBy("department_id").agg(
        F.count_distinct("job_id").alias("distinct_jobs"), F.count(F.lit(1)).alias("hires"))


def hires_by_month(hires: DataFrame) -> DataFrame:
    timed = with_hire_time(hires.select("datetime", "department_id")).where(
        F.col("hire_ts").isNotNull())
    return timed.groupBy(F.col("hire_year").alias("year"),
                         F.month("hire_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("hires"),
        F.count("department_id").alias("with_known_department"))


def _membership(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with ``known_department`` and ``known_job`` flags (left joins)."""
    d = departments.select(F.col("id").alias("department_id"), F.lit(True).alias("known_department"))
    j = jobs.select(F.col("id").alias("job_id"), F.lit(True).alias("known_job"))
    return (hires.join(d, "department_id", "left").join(j, "job_id", "left")
            .withColumn("known_department", F.coalesce("known_department", F.lit(False)))
            .withColumn("known_job", F.coalesce("known_job", F.lit(False))))


def year_summary(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per hire year (NULL for unreadable or missing times): all hires and how
    many have a known department, job, or both."""
    flagged = with_hire_time(_membership(hires.select("id", "datetime", "department_id", "job_id"),
                                         departments, jobs))
    return flagged.groupBy(F.col("hire_year").alias("year")).agg(
        F.count(F.lit(1)).alias("hires"),
        F.count_if("known_department").alias("known_department"),
        F.count_if("known_job").alias("known_job"),
        F.count_if(F.col("known_department") & F.col("known_job")).alias("known_both"))


def _match_status(id_col: str, known: str):
    return (F.when(F.col(id_col).isNull(), F.lit("null"))
            .when(~F.col(known), F.lit("unknown")).otherwise(F.lit("ok")))


def unmatched_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires dropped by the reports' joins, with why: 'null' or 'unknown' id."""
    flagged = _membership(hires.select("id", "department_id", "job_id"), departments, jobs)
    out = flagged.select("id", "department_id", "job_id",
                         _match_status("department_id", "known_department").alias("department_status"),
                         _match_status("job_id", "known_job").alias("job_status"))
    return out.where((F.col("department_status") != "ok") | (F.col("job_status") != "ok"))


def enrich_hires(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with a known department and job, with names and parsed time."""
    return with_hire_time(_star(hires, departments, jobs, ("name",))).select(
        "id", "name", "datetime", "hire_ts", "department_id", "department_name", "job_id",
        "job_title")
