"""What the imported tables would lose, gain or change if one landing object were withdrawn.

An import keeps the first valid line of each id, and of those the first line
of each department name or job title. So an object matters only through the
ids and names it holds first, and what takes their place without it is the
first line from any other object. Two lines per id and two per name therefore
answer the question for every object at once; no import is repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.operators.validation import checked_lines
from hireflow.schemas import DEPARTMENTS, JOBS, TABLES
from hireflow.sinks.staging import stage
from hireflow.sources.landing import data_lines, parse_lines, route_objects

# Lines are compared by their place in the bucket: path, then file_id where paths repeat, then line.
_LINE = ("file", "file_id", "line_no", "id", "name", "title", "datetime", "department_id", "job_id")


def _values(line: Column) -> Column:
    return F.struct(*[line[c].alias(c) for c in ("name", "title", "datetime", "department_id", "job_id")])


def _taken(line: Column) -> Column:
    """The name or title that no other row of the table may have; NULL for hires."""
    return F.when(F.col("table_name") == DEPARTMENTS, line["name"]).when(F.col("table_name") == JOBS, line["title"])


def first_two(lines: DataFrame, *key: str) -> DataFrame:
    """Per `key`, the earliest ``line`` (``first``) and the earliest one of another object (``next``).

    Lines are reduced to one per key and object before they are ranked, so a
    key that a third of all lines share leaves at most one row per object.
    """
    per_object = lines.groupBy(*key, F.col("line.file_id").alias("_object")).agg(F.min("line").alias("line"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("line"))
    return (per_object.withColumn("_place", place).where("_place <= 2").groupBy(*key)
            .agg(F.max(F.when(F.col("_place") == 1, F.col("line"))).alias("first"),
                 F.max(F.when(F.col("_place") == 2, F.col("line"))).alias("next")))


def withdrawal_impact(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per object that is routed to a table, empty ones too: ``file_id, file, table_name``
    and, counted in ids of that table, ``rows_lost`` (only there with the object), ``rows_added``
    (only there without it) and ``rows_changed`` (other values without it)."""
    checked = checked_lines(parse_lines(data_lines(files, lines)), TABLES).where(F.col("reason").isNull())
    ids = stage(first_two(checked.select("table_name", "id", F.struct(*_LINE).alias("line")), "table_name", "id"),
                "first-lines")
    withdrawn = F.col("first.file_id").alias("withdrawn")
    first, following = _taken(F.col("first")), _taken(F.col("next"))

    # Rows whose name can't be taken: the next line of the id simply follows the first.
    before = ids.where(first.isNull()).select(withdrawn, "table_name", F.col("first").alias("old"), F.lit(None).alias("new"))
    after = (ids.where(F.col("next").isNotNull() & following.isNull())
             .select(withdrawn, "table_name", F.lit(None).alias("old"), F.col("next").alias("new")))

    # Names that the object's ids have, or would have without it: who holds them then?
    named = ids.where(first.isNotNull()).select("table_name", first.alias("taken"), F.col("first").alias("line"))
    holders = first_two(named, "table_name", "taken")
    given_up = ids.where(first.isNotNull()).select(withdrawn, "table_name", first.alias("taken"), F.lit(None).alias("claim"))
    claimed = ids.where(following.isNotNull()).select(withdrawn, "table_name", following.alias("taken"),
                                                      F.col("next").alias("claim"))
    touched = (given_up.unionByName(claimed).groupBy("withdrawn", "table_name", "taken").agg(F.min("claim").alias("claim"))
               .join(holders, ["table_name", "taken"], "left"))
    others = F.when(F.col("first.file_id") == F.col("withdrawn"), F.col("next")).otherwise(F.col("first"))
    renamed = touched.select("withdrawn", "table_name", F.col("first").alias("old"), F.least(others, "claim").alias("new"))

    sides = before.unionByName(after).unionByName(renamed)
    rows = (sides.select("withdrawn", F.explode(F.array(
                F.struct(F.lit(True).alias("is_old"), F.col("old").alias("line")),
                F.struct(F.lit(False).alias("is_old"), F.col("new").alias("line")))).alias("side"))
            .where("side.line IS NOT NULL").groupBy("withdrawn", F.col("side.line.id").alias("id"))
            .agg(F.max(F.when(F.col("side.is_old"), _values(F.col("side.line")))).alias("old"),
                 F.max(F.when(~F.col("side.is_old"), _values(F.col("side.line")))).alias("new")))
    counts = rows.groupBy("withdrawn").agg(
        F.count_if(F.col("new").isNull()).alias("rows_lost"), F.count_if(F.col("old").isNull()).alias("rows_added"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new"))).alias("rows_changed"))
    objects = route_objects(files).where("routed").select("file_id", F.col("path").alias("file"), "table_name")
    return objects.join(counts, F.col("file_id") == F.col("withdrawn"), "left").select(
        "file_id", "file", "table_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows_lost", "rows_added", "rows_changed")])
