"""Import of a bucket in committed batches, with the outcome of every batch.

Each table takes its objects in path order. An object's records form batches
of 1000, and a batch is committed as a whole or not at all. The first batch
that holds a bad record fails, and ends the import of its table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireflow.operators.validation import TableCheck, checked_lines
from hireflow.plans.importer import assign_batches
from hireflow.schemas import COLUMNS, LOAD_BATCH_SIZE, TABLES
from hireflow.sinks.staging import stage
from hireflow.sources.records import read_records

OBJECT_ORDER = ("file", "file_id", "line_no")


@dataclass
class BatchImport:
    log: DataFrame                  # file_id, batch, table_name, records, status
    tables: dict[str, DataFrame]    # rows of the committed batches
    cut_off: DataFrame              # objects that end inside quotes, which give no records


def import_in_batches(files: DataFrame, lines: DataFrame, batch_size: int = LOAD_BATCH_SIZE) -> BatchImport:
    """Imports all three tables from a bucket whose records may span lines.

    A record is bad for any reason a full import rejects it for. Repeated ids
    and names count against committed rows and earlier records of the batch:
    up to the first failing batch, these are all earlier records. That batch is
    found by one minimum per table, so no batch waits for another.
    """
    records = read_records(files, lines)
    checked = checked_lines(assign_batches(records.rows, batch_size), TABLES)
    columns = dict.fromkeys(c for t in TABLES for c in COLUMNS[t])
    checked = stage(checked.select(*TableCheck.KEEP, "table_name", "batch", *columns), "batched-records")
    place = F.struct("file", "file_id", "batch")
    checks = {t: TableCheck(checked.where(F.col("table_name") == t), t, OBJECT_ORDER, materialize=False) for t in TABLES}
    rejects = reduce(DataFrame.unionByName, [check.rejects("file_id", "batch") for check in checks.values()])
    # At most one row per table.
    failed = F.broadcast(stage(rejects.groupBy("table_name").agg(F.min(place).alias("failed")), "failed-batches"))
    batches = checked.groupBy("table_name", "file", "file_id", "batch").agg(F.count(F.lit(1)).alias("records"))
    status = (F.when(place == F.col("failed"), "failed").when(place > F.col("failed"), "skipped").otherwise("committed"))
    log = batches.join(failed, "table_name", "left").select("file_id", "batch", "table_name", "records", status.alias("status"))
    committed = {
        t: (check.loaded().withColumn("table_name", F.lit(t)).join(failed, "table_name", "left")
            .where(F.col("failed").isNull() | (place < F.col("failed"))).select(*COLUMNS[t]))
        for t, check in checks.items()}
    return BatchImport(log, committed, records.cut_off)


def import_spanning_records(files: DataFrame, lines: DataFrame, table: str) -> tuple[TableCheck, DataFrame]:
    """Checks of one table's records, which may span lines, and the objects left out because they end inside quotes.

    For a repeated id the record of the first object, in path order, is kept.
    """
    records = read_records(files, lines, (table,))
    return TableCheck(checked_lines(records.rows, table), table, OBJECT_ORDER), records.cut_off
