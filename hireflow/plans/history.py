"""Change handling for hires: merge deliveries into the table, show what a
refresh would change, and keep a versioned history per hire id.

Per-id choices are aggregations of ``max``/``min`` over a struct whose first
fields are the ordering keys, so each id is resolved by partial aggregates
that combine map-side; no id, however often repeated, needs one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.datetimes import add_hire_ts
from hireflow.operators.validation import checked_lines
from hireflow.plans.landing_reports import valid_hire_lines
from hireflow.schemas import HIRED_EMPLOYEES
from hireflow.sources.landing import data_lines, parse_lines

VALUE_COLUMNS = ("name", "datetime", "department_id", "job_id")
ARRIVAL_KEY = ("modified_at", "file", "line_no")


def checked_hire_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Hire lines of routed objects with typed values and the row-check reason."""
    parsed = parse_lines(data_lines(files, lines, tables=(HIRED_EMPLOYEES,)))
    return checked_lines(parsed, HIRED_EMPLOYEES)


def upsert_checked(hires: DataFrame, checked: DataFrame) -> DataFrame:
    """Merged hires from checked landing hire lines (see :func:`upsert_landing_hires`)."""
    landing = checked.where(F.col("reason").isNull()).select(
        F.col("id").cast("bigint").alias("id"), F.lit(1).alias("_src"),
        *[F.col(c) for c in ARRIVAL_KEY], *VALUE_COLUMNS)
    table = hires.select(
        F.col("id").cast("bigint").alias("id"), F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("modified_at"), F.lit(None).cast("string").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"), *VALUE_COLUMNS)
    versions = table.unionByName(landing)
    best = F.max(F.struct("_src", *ARRIVAL_KEY, *VALUE_COLUMNS)).alias("_w")
    merged = versions.groupBy("id").agg(best)
    source = F.when(F.col("_w._src") == 1, F.lit("landing")).otherwise(F.lit("table"))
    return merged.select("id", *[F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS],
                         source.alias("source"))


def upsert_landing_hires(hires: DataFrame, files: DataFrame, lines: DataFrame) -> DataFrame:
    """Merged hires: per id the newest landing line wins, else the table row.

    Landing versions are ordered by (modified_at, path, line_no); any table
    row is older than every landing line. ``source`` tells which won. One
    aggregation per id, combined map-side.
    """
    return upsert_checked(hires, checked_hire_lines(files, lines))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """``file, line_no, table_name, reason, line`` of checked lines that fail."""
    return (checked.where(F.col("reason").isNotNull())
            .select("file", "line_no", "table_name", "reason", "line"))


def upsert_rejects(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landing hire lines failing the row checks (too many fields, bad type,
    NULL id), with their reason: the lines an upsert leaves out."""
    return rejected_lines(checked_hire_lines(files, lines))


def diff_hires(new: DataFrame, old: DataFrame) -> DataFrame:
    """Per id: 'added', 'removed' or 'changed' (with changed column names)."""
    n = new.select(F.col("id").cast("bigint").alias("id"), F.lit(True).alias("_in_new"),
                   *[F.col(c).alias(f"n_{c}") for c in VALUE_COLUMNS])
    o = old.select(F.col("id").cast("bigint").alias("id"), F.lit(True).alias("_in_old"),
                   *[F.col(c).alias(f"o_{c}") for c in VALUE_COLUMNS])
    both = n.join(o, "id", "full_outer")
    differs = [F.when(~F.col(f"n_{c}").eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in VALUE_COLUMNS]
    changed = F.filter(F.array(*differs), lambda x: x.isNotNull())
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(F.col("_in_new").isNull(), F.lit("removed"))
              .when(F.size(changed) > 0, F.lit("changed")))
    empty = F.array().cast("array<string>")
    out = both.select("id", change.alias("change"),
                      F.when(F.col("_in_old").isNotNull() & F.col("_in_new").isNotNull(), changed)
                      .otherwise(empty).alias("changed_columns"))
    return out.where(F.col("change").isNotNull())


def _same_values(prefix_a: str, prefix_b: str) -> Column:
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
    return same


def hire_version_history(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per distinct consecutive version of each hire id.

    Lines of an id are ordered by (modified_at, path, line_no); a line opens a
    new version unless its values equal the previous line's. Versions are
    found per (id, object) first — an object is one arrival — so a hot id is
    spread over its objects; only one summary row per (id, object) is then
    ordered per id to link objects together.
    """
    valid = valid_hire_lines(files, lines).select("id", *ARRIVAL_KEY, *VALUE_COLUMNS)
    # Within one object: does each line change the values of the line before?
    in_object = Window.partitionBy("id", "file").orderBy("line_no")
    marked = valid
    for c in VALUE_COLUMNS:
        marked = marked.withColumn(f"_p_{c}", F.lag(c).over(in_object))
    marked = marked.withColumn("_first_in_object", F.row_number().over(in_object) == 1)
    marked = marked.withColumn("_changes", ~_same_values("", "_p_"))
    # Per (id, object): first and last values; link each object to the
    # previous object of the same id over the small summary table.
    first_struct = F.min(F.struct("line_no", *VALUE_COLUMNS)).alias("_f")
    last_struct = F.max(F.struct("line_no", *VALUE_COLUMNS)).alias("_l")
    summary = marked.groupBy("id", "file", "modified_at").agg(first_struct, last_struct)
    per_id = Window.partitionBy("id").orderBy("modified_at", "file")
    linked = summary
    for c in VALUE_COLUMNS:
        linked = linked.withColumn(f"_prev_{c}", F.lag(F.col(f"_l.{c}")).over(per_id))
    linked = linked.withColumn("_has_prev", F.lag(F.lit(True)).over(per_id).isNotNull())
    for c in VALUE_COLUMNS:
        linked = linked.withColumn(f"_f_{c}", F.col(f"_f.{c}"))
    linked = linked.withColumn(
        "_opens", ~F.col("_has_prev") | ~_same_values("_f_", "_prev_")).select(
        "id", "file", "_opens")
    starts = (marked.join(linked, ["id", "file"])
              .where(F.when(F.col("_first_in_object"), F.col("_opens")).otherwise(F.col("_changes")))
              .select("id", *ARRIVAL_KEY, *VALUE_COLUMNS))
    # Version starts are few per id; number them and close each interval.
    per_id_versions = Window.partitionBy("id").orderBy(*ARRIVAL_KEY)
    versions = (starts.withColumn("version", F.row_number().over(per_id_versions).cast("int"))
                .withColumn("valid_to", F.lead("modified_at").over(per_id_versions)))
    return versions.select(
        "id", "version", *VALUE_COLUMNS, F.col("modified_at").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def quarterly_count_restatements(files: DataFrame, lines: DataFrame) -> DataFrame:
    """How each month's deliveries changed the hires per department and quarter reported before.

    At the end of a month every id stands as its latest line so far. Only ids
    that a month delivers can change a count, so each such id takes one hire
    from the group where it stood and adds one to its new group; a group's
    counts are running sums of these changes. Returns a row for every month and
    group whose count changed: month, department_id, year, quarter,
    hires_before and hires_after.
    """
    group = ("department_id", "year", "quarter")
    valid = checked_hire_lines(files, lines).where(F.col("reason").isNull())
    month = F.trunc("modified_at", "month")
    standing = valid.groupBy("id", month.alias("month")).agg(
        F.max(F.struct("modified_at", "file", "file_id", "line_no", "datetime", "department_id")).alias("line"))
    dated = add_hire_ts(standing.select("id", "month", "line.datetime", "line.department_id"))
    counted = dated.select("id", "month", F.when(F.col("hire_ts").isNotNull(), F.struct(
        "department_id", F.year("hire_ts").alias("year"), F.quarter("hire_ts").alias("quarter"))).alias("now"))
    before = counted.withColumn("before", F.lag("now").over(Window.partitionBy("id").orderBy("month")))
    moves = F.array(F.struct(F.col("before").alias("g"), F.lit(-1).alias("n")), F.struct(F.col("now").alias("g"), F.lit(1).alias("n")))
    changes = (before.where(~F.col("now").eqNullSafe(F.col("before"))).select("month", F.inline(moves)).where("g IS NOT NULL")
               .groupBy("month", *[F.col(f"g.{c}").alias(c) for c in group]).agg(F.sum("n").alias("change")).where("change <> 0"))
    after = F.sum("change").over(Window.partitionBy(*group).orderBy("month"))
    return changes.withColumn("hires_after", after).select(
        "month", *group, (F.col("hires_after") - F.col("change")).alias("hires_before"), "hires_after")


def merge_history(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Extends a version history with the history of newer deliveries.

    `delivered` is :func:`hire_version_history` over deliveries that arrived
    after everything in `history`. Per id, the first delivered version
    continues the current one when its values are equal; otherwise it opens a
    new version and closes the current one. Both inputs hold one row per
    version, so the join on id is over versions, never over lines.
    """
    current = history.where(F.col("is_current")).select(
        "id", F.col("version").alias("_cur_version"),
        *[F.col(c).alias(f"_cur_{c}") for c in VALUE_COLUMNS])
    first = delivered.where(F.col("version") == 1).select(
        "id", *[F.col(c).alias(f"_new_{c}") for c in VALUE_COLUMNS])
    links = current.join(first, "id").select(
        "id", "_cur_version", _same_values("_cur_", "_new_").alias("_continues"))
    shifted = (delivered.join(links, "id", "left")
               .withColumn("_continues", F.coalesce("_continues", F.lit(False)))
               .where(~((F.col("version") == 1) & F.col("_continues")))
               .withColumn("version", (F.col("version") + F.coalesce("_cur_version", F.lit(0))
                                       - F.when(F.col("_continues"), 1).otherwise(0)).cast("int")))
    opened = shifted.groupBy("id").agg(F.min(F.struct("version", "valid_from")).alias("_o"))
    closing = opened.select("id", F.col("_o.valid_from").alias("_close_at"))
    old = (history.join(closing, "id", "left")
           .withColumn("valid_to", F.when(F.col("is_current") & F.col("_close_at").isNotNull(),
                                          F.col("_close_at")).otherwise(F.col("valid_to")))
           .withColumn("is_current", F.col("valid_to").isNull()))
    cols = ["id", "version", *VALUE_COLUMNS, "valid_from", "valid_to", "is_current"]
    return old.select(*cols).unionByName(shifted.select(*cols))
