"""Small relational building blocks the reports are made of.

Each is a plain DataFrame-to-DataFrame function, so a report is a short
chain of them and Catalyst sees the whole chain at once (filters reach the
scans, only referenced columns are read).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTERS = (1, 2, 3, 4)


def project_columns(df: DataFrame, **aliases: str) -> DataFrame:
    """Selects and renames: ``project_columns(df, department="name")``."""
    return df.select(*[F.col(src).alias(dst) for dst, src in aliases.items()])


def filter_year(df: DataFrame, year: int, ts: str = "hire_ts") -> DataFrame:
    """Rows whose timestamp falls in calendar `year`; NULL times are dropped."""
    return df.where(F.year(ts) == year)


def filter_above(df: DataFrame, value: str, threshold: Column | str) -> DataFrame:
    """Rows where `value` is strictly greater than `threshold` (a column or a
    scalar subquery such as ``counts.agg(F.avg(...)).scalar()``)."""
    limit = F.col(threshold) if isinstance(threshold, str) else threshold
    return df.where(F.col(value) > limit)


def join_departments(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """Inner join of hires to departments on ``department_id``; adds
    ``department_name``. A NULL or unknown department drops the hire."""
    names = departments.select(F.col("id").alias("department_id"),
                               F.col("name").alias("department_name"))
    return hires.join(names, "department_id")


def join_jobs(hires: DataFrame, jobs: DataFrame) -> DataFrame:
    """Inner join of hires to jobs on ``job_id``; adds ``job_title``."""
    titles = jobs.select(F.col("id").alias("job_id"), F.col("title").alias("job_title"))
    return hires.join(titles, "job_id")


def join_star(hires: DataFrame, departments: DataFrame, jobs: DataFrame) -> DataFrame:
    """Hires with a known department and job, with both names."""
    return join_jobs(join_departments(hires, departments), jobs)


def attach_scalar(df: DataFrame, one_row: DataFrame, column: str) -> DataFrame:
    """Adds the single value of `one_row` as a column, through a scalar
    subquery (no join pairs the rows with it)."""
    return df.withColumn(column, one_row.select(column).scalar())


def indicator(condition: Column) -> Column:
    """1 when the condition holds, 0 when it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def quarter_counts(quarter: str = "hire_quarter") -> list[Column]:
    """``q1``..``q4``: rows per calendar quarter, 0 when none."""
    return [F.count_if(F.col(quarter) == q).alias(f"q{q}") for q in QUARTERS]


def pivot_quarters(df: DataFrame, keys: list, quarter: str = "hire_quarter") -> DataFrame:
    """One row per key group with the four quarters as count columns; a
    group with no rows has no row. Partial aggregates combine map-side."""
    return df.groupBy(*keys).agg(*quarter_counts(quarter))


def count_by_department(df: DataFrame) -> DataFrame:
    """``department_id, department_name, total_hired`` (non-NULL hire ids)."""
    return df.groupBy("department_id", "department_name").agg(F.count("id").alias("total_hired"))


def mean_of_counts(counts: DataFrame, column: str = "total_hired") -> DataFrame:
    """One row: the mean of `column` (NULL on empty input)."""
    return counts.agg(F.avg(column).alias(f"mean_{column.split('_')[-1]}"))


def sort_by_labels(df: DataFrame, columns: list[str], collation: str | None = None) -> DataFrame:
    """Ascending on text columns, NULLs last, in binary (code point) order or
    in the named collation (e.g. ``"en_USA"``)."""
    keys = [F.collate(c, collation) if collation else F.col(c) for c in columns]
    return df.orderBy(*[k.asc_nulls_last() for k in keys])


def sort_by_count_desc(df: DataFrame, count: str, tie_break: str) -> DataFrame:
    """Largest `count` first; ties in ascending `tie_break` order."""
    return df.orderBy(F.desc(count), F.asc(tie_break))
