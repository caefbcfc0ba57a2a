"""Full refreshes published as versions of all three tables, and what each changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.operators.validation import TableCheck
from hireflow.plans.importer import check_all_tables
from hireflow.schemas import COLUMNS, DDL, TABLES
from hireflow.sinks.staging import stage
from hireflow.sinks.versions import publish
from hireflow.sources.landing import data_lines, parse_lines, route_objects


def refresh_by_year(loaded: dict[str, DataFrame], files: DataFrame, lines: DataFrame, database: str) -> DataFrame:
    """Publishes `loaded` as version 0 of `database`, then one full refresh per calendar year with deliveries.

    A refresh replaces all three tables with an import of every object
    modified by the end of its year. If one fails, the version before stays in
    force and the ones after it are not made. The bucket is read and its lines
    are checked once, for all refreshes. Returns the log of :func:`version_log`.
    """
    years = [r[0] for r in route_objects(files).where("routed").select(F.year("modified_at").alias("year")).distinct().orderBy("year").collect()]
    checked = stage(check_all_tables(parse_lines(data_lines(files, lines))), "checked-lines")
    made = [publish({t: (loaded[t], None) for t in TABLES}, database)]
    for year in years:
        known = checked.where(F.year("modified_at") <= year)
        checks = {t: TableCheck(known.where(F.col("table_name") == t), t, ("file", "file_id", "line_no"), materialize=False) for t in TABLES}
        made.append(publish({t: (check.table_rows(), DDL[t]) for t, check in checks.items()}, database))
    return version_log(made, [None, *[f"{year:04}-12-31" for year in years]])


def version_log(versions: list[dict[str, DataFrame]], as_of: list[str | None]) -> DataFrame:
    """Per version and table: how many rows it has, and how many ids are new, gone or changed since the version before.

    All versions of an id are compared in one pass: each with the one before
    it, and a version without a next one tells that the id is gone there.
    """
    spark, last = versions[0][TABLES[0]].sparkSession, len(versions) - 1
    rows = reduce(DataFrame.unionByName, [
        frame.select(F.lit(table).alias("table_name"), F.lit(number).alias("version"), F.col("id").cast("long").alias("id"),
                     F.array(*[F.col(c).cast("string") for c in COLUMNS[table][1:]]).alias("row"))
        for number, tables in enumerate(versions) for table, frame in tables.items()])
    by_id = Window.partitionBy("table_name", "id").orderBy("version")
    follows = F.coalesce(F.lag("version").over(by_id) == F.col("version") - 1, F.lit(False))
    stays = F.coalesce(F.lead("version").over(by_id) == F.col("version") + 1, F.lit(False))
    compared = rows.select("table_name", "version", follows.alias("follows"), stays.alias("stays"),
                           (~F.col("row").eqNullSafe(F.lag("row").over(by_id))).alias("differs"))
    counts = compared.groupBy("table_name", "version").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(~F.col("follows")).alias("added"),
        F.count_if(F.col("follows") & F.col("differs")).alias("changed"), F.count_if(~F.col("stays")).alias("ends"))
    gone = counts.select("table_name", (F.col("version") + 1).alias("version"), F.col("ends").alias("removed"))
    every = spark.createDataFrame([(n, t, as_of[n]) for n in range(last + 1) for t in TABLES], "version INT, table_name STRING, as_of STRING")
    found = every.join(counts, ["version", "table_name"], "left").join(gone, ["version", "table_name"], "left")
    count = lambda name: F.coalesce(F.when(F.col("version") > 0, F.col(name)), F.lit(0)).cast("long").alias(name)
    return found.select("version", "table_name", F.col("as_of").cast("date").alias("as_of"),
                        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"), count("added"), count("removed"), count("changed"))
