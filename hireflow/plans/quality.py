"""Data-quality jobs on the loaded tables.

Grouping jobs attach group facts (size, smallest id) back to rows with an
equi-join on the group key instead of a window, so a key shared by a third
of all hires is pre-aggregated map-side and the join side is split by
adaptive skew handling rather than sorted on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.functions.datetimes import add_hire_ts, zone_offset_minutes
from hireflow.functions.text import name_key, trim_space
from hireflow.plans.reports import with_hire_time
from hireflow.functions.evaluate import evaluate_once
from hireflow.operators.components import connected_components


def hire_datetime_quality(hires: DataFrame) -> DataFrame:
    """Hires per form of datetime text: null, unreadable, date_only, utc,
    offset or local; ``padded`` counts texts with surrounding white space."""
    parted = add_hire_ts(hires.select("datetime"), name="_ts", parts="_p")
    zone = F.element_at("_p", 8)
    form = (F.when(F.col("datetime").isNull(), F.lit("null"))
            .when(F.col("_ts").isNull(), F.lit("unreadable"))
            .when(F.element_at("_p", 4) == "", F.lit("date_only"))
            .when(zone == "Z", F.lit("utc"))
            .when(zone != "", F.lit("offset"))
            .otherwise(F.lit("local")))
    padded = F.col("datetime") != trim_space(F.col("datetime"))
    return parted.select(form.alias("form"), padded.alias("_padded")).groupBy("form").agg(
        F.count(F.lit(1)).alias("hires"), F.count_if("_padded").alias("padded"))


def invalid_hire_datetimes(hires: DataFrame) -> DataFrame:
    """Hires with a present datetime text that is not readable."""
    timed = add_hire_ts(hires.where(F.col("datetime").isNotNull()), name="_ts")
    return timed.where(F.col("_ts").isNull()).select("id", "datetime", "department_id", "job_id")


def hires_table_profile(hires: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, distinct non-NULL values and longest text.

    Each column is grouped by itself, so a task holds the values of one column
    of its rows and not of all columns at once.
    """
    profile = None
    for field in hires.schema.fields:
        value = F.col(field.name)
        longest = F.max(F.length(value)) if field.dataType.simpleString() == "string" else F.lit(None)
        one = hires.groupBy(value).agg(F.count(F.lit(1)).alias("_rows")).agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("_rows"))), F.lit(0)).alias("nulls"),
            F.count(value).alias("distinct_values"), longest.cast("int").alias("max_length"),
        ).select(F.lit(field.name).alias("column_name"), "rows", "nulls", "distinct_values", "max_length")
        profile = one if profile is None else profile.unionByName(one)
    return profile


def _attach_groups(rows: DataFrame, keys: list[str], id_col: str = "id") -> DataFrame:
    """Rows with ``group_id`` (smallest id) and ``group_size`` of their key
    group, for groups of two or more; NULL key parts compare equal."""
    groups = (rows.groupBy(*keys).agg(F.min(id_col).alias("group_id"),
                                      F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") >= 2))
    cond = [rows[k].eqNullSafe(groups[k]) for k in keys]
    return rows.join(groups, cond).select(rows[id_col], "group_id", "group_size")


def duplicate_hire_candidates(hires: DataFrame) -> DataFrame:
    """Hires equal on normalised name, trimmed datetime, department and job."""
    keyed = hires.where(F.col("name").isNotNull()).select(
        "id", name_key("name").alias("_name"), trim_space(F.col("datetime")).alias("_dt"),
        "department_id", "job_id")
    return _attach_groups(keyed, ["_name", "_dt", "department_id", "job_id"])


def label_conflicts(table: DataFrame, label: str, key_name: str, id_name: str) -> DataFrame:
    """Rows whose label, normalised, is shared with another row."""
    keyed = table.where(F.col(label).isNotNull()).select(
        F.col("id"), F.col(label), name_key(label).alias(key_name))
    sizes = (keyed.groupBy(key_name).agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") >= 2))
    return keyed.join(sizes, key_name).select(
        F.col("id").alias(id_name), label, key_name, "group_size")


def department_name_conflicts(departments: DataFrame) -> DataFrame:
    return label_conflicts(departments, "name", "name_key", "department_id")


def job_title_conflicts(jobs: DataFrame) -> DataFrame:
    return label_conflicts(jobs, "title", "title_key", "job_id")


def offset_boundary_hires(hires: DataFrame) -> DataFrame:
    """Hires whose year or quarter moves when the written offset is applied."""
    parted = add_hire_ts(hires.select("id", "datetime"), name="local", parts="_p")
    timed = evaluate_once(parted, _off=zone_offset_minutes(F.element_at("_p", 8)))
    shifted = timed.where(F.col("local").isNotNull() & (F.col("_off") != 0)).withColumn(
        "utc", F.timestamp_add("MINUTE", -F.col("_off"), F.col("local")))
    out = shifted.select(
        "id", "datetime", F.year("local").alias("local_year"),
        F.quarter("local").alias("local_quarter"), F.year("utc").alias("utc_year"),
        F.quarter("utc").alias("utc_quarter"))
    return out.where((F.col("local_year") != F.col("utc_year"))
                     | (F.col("local_quarter") != F.col("utc_quarter")))


def impute_missing_department(hires: DataFrame, departments: DataFrame) -> DataFrame:
    """For hires without a known department, the department their job most
    often hires into (ties to the smallest id), with support and confidence."""
    known = departments.select(F.col("id").alias("department_id"))
    training = hires.where(F.col("job_id").isNotNull()).join(known, "department_id")
    pair_counts = training.groupBy("job_id", "department_id").agg(F.count(F.lit(1)).alias("n"))
    best = pair_counts.groupBy("job_id").agg(
        F.max(F.struct("n", (-F.col("department_id")).alias("neg"))).alias("_b"),
        F.sum("n").alias("job_total"))
    model = best.select("job_id", (-F.col("_b.neg")).alias("predicted_department_id"),
                        F.col("_b.n").alias("support"), "job_total")
    missing = hires.join(known, "department_id", "left_anti").where(F.col("job_id").isNotNull())
    return missing.join(model, "job_id").select(
        "id", "job_id", F.col("predicted_department_id").cast("int"),
        F.col("support").cast("bigint"),
        (F.col("support") / F.col("job_total")).cast("double").alias("confidence"))


def hire_entity_resolution(hires: DataFrame) -> DataFrame:
    """Connected components of hires linked by equal normalised name and
    either equal hire date or equal (department, job).

    Links are never listed pair by pair: every hire is linked to the smallest
    id that shares a key with it, and those links are joined to components.
    """
    timed = with_hire_time(hires.where(F.col("name").isNotNull()).select("id", "name", "datetime",
                                                                         "department_id", "job_id"))
    nodes = timed.select(
        "id",
        F.when(F.col("hire_ts").isNotNull(),
               F.struct(name_key("name").alias("n"), F.to_date("hire_ts").alias("d"))).alias("k1"),
        F.when(F.col("department_id").isNotNull() & F.col("job_id").isNotNull(),
               F.struct(name_key("name").alias("n"), F.col("department_id").alias("dep"),
                        F.col("job_id").alias("job"))).alias("k2"),
    )
    links = None
    for key in ("k1", "k2"):
        keyed = nodes.where(F.col(key).isNotNull()).select(key, "id")
        found = keyed.join(keyed.groupBy(key).agg(F.min("id").alias("b")), key).select(F.col("id").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    labels = connected_components(links)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("entity_id"), "entity_size")
