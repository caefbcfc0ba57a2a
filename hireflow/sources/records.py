"""CSV records of landing objects whose quoted fields may hold line breaks.

A field that starts with a double quote runs to the next lone one, over any
number of lines. Whether a line begins inside quotes depends on all lines
before it in its object. To find out without reading an object in one task,
its lines are cut into blocks. Each block works out how it ends if it begins
outside quotes, and how if it begins inside; combining these for the blocks of
an object in turn gives the state in which every block really begins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireflow.functions.csvtext import clean_line, is_data_line, record_fields
from hireflow.functions.evaluate import evaluate_once
from hireflow.schemas import TABLES
from hireflow.sinks.staging import stage
from hireflow.sources.landing import route_objects

# Whole fields with their commas, then a quoted field that is still open at the end.
_WHOLE_FIELDS = r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),)*+'
_OPEN_FIELD = r'"(?:[^"]++|"")*+\z'
_OPENS = rf"(?s)\A{_WHOLE_FIELDS}{_OPEN_FIELD}"
_STAYS_OPEN = rf'(?s)\A(?:[^"]++|"")*+(?:\z|"[^,]*+,{_WHOLE_FIELDS}{_OPEN_FIELD})'

_OBJECT = ("file", "table_name", "modified_at")


@dataclass
class Records:
    """Records of routed objects, and the objects left out because they end inside quotes."""

    rows: DataFrame      # file, file_id, line_no, table_name, modified_at, line, text, fields, field_count
    cut_off: DataFrame   # file_id, file, table_name


def _begins(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Adds ``if_outside`` and ``if_inside``: whether a row begins inside quotes,
    given that the first row of its group begins outside or inside them.

    Rows have ``from_outside`` and ``from_inside``: whether they end inside
    quotes, given how they begin. A row that ends the same way in both cases
    settles what follows; one that ends the opposite way turns it round.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    settles = F.col("from_outside") == F.col("from_inside")
    turns = (F.col("from_outside") & ~F.col("from_inside")).cast("int")
    counted = rows.withColumn("_turns", F.coalesce(F.sum(turns).over(before), F.lit(0)))
    known = F.last(F.when(settles, F.struct(F.col("from_outside").alias("inside"), "_turns")), ignorenulls=True)
    counted = counted.withColumn("_known", known.over(before))
    odd = (F.col("_turns") - F.coalesce(F.col("_known._turns"), F.lit(0))) % 2 == 1
    after_known = F.col("_known.inside") != odd
    return (counted.withColumn("if_outside", F.when(F.col("_known").isNull(), odd).otherwise(after_known))
            .withColumn("if_inside", F.when(F.col("_known").isNull(), ~odd).otherwise(after_known))
            .drop("_turns", "_known"))


def _ends(begins_inside: str) -> Column:
    return F.when(F.col(begins_inside), F.col("from_inside")).otherwise(F.col("from_outside"))


def read_records(files: DataFrame, lines: DataFrame, tables=TABLES, block_lines: int = 1 << 20) -> Records:
    """Records of the objects routed to `tables`.

    An object's text is its lines in line_no order, without a byte order mark
    at its start. A line feed outside quotes ends a record, and one carriage
    return before it is dropped; lines outside quotes that are blank carry no
    record. ``line_no`` is a record's first line, ``line`` its text as
    delivered. An object that ends inside quotes gives no record. The result
    does not depend on `block_lines`.
    """
    objects = route_objects(files, tables).where("routed").select(
        "file_id", F.col("path").alias("file"), "table_name", "modified_at")
    has_quote = F.col("text").contains('"')
    marked = (lines.where(F.col("line").isNotNull()).join(objects, "file_id")
              .withColumn("text", F.when(F.col("line_no") == 1, F.regexp_replace("line", "^﻿", "")).otherwise(F.col("line")))
              .withColumn("from_outside", has_quote & F.col("text").rlike(_OPENS))
              .withColumn("from_inside", ~has_quote | F.col("text").rlike(_STAYS_OPEN))
              .withColumn("block", F.floor(F.col("line_no") / block_lines)))
    in_block = stage(_begins(marked, ["file_id", "block"], "line_no"), "quoted-lines")
    blocks = in_block.groupBy("file_id", "block").agg(
        F.max_by(_ends("if_outside"), "line_no").alias("from_outside"), F.max_by(_ends("if_inside"), "line_no").alias("from_inside"))
    blocks = _begins(blocks, ["file_id"], "block").select("file_id", "block", F.col("if_outside").alias("begins"), _ends("if_outside").alias("ends"))
    last = blocks.groupBy("file_id").agg(F.max_by("ends", "block").alias("cut_off"))
    state = stage(blocks.join(last, "file_id").select("file_id", "block", "begins", "cut_off"), "quoted-blocks")

    inside = F.when(F.col("begins"), F.col("if_inside")).otherwise(F.col("if_outside"))
    known = (in_block.join(state.where("NOT cut_off").drop("cut_off"), ["file_id", "block"]).withColumn("begins", inside)
             .withColumn("ends", _ends("begins")).select("file_id", *_OBJECT, "block", "line_no", "line", "text", "begins", "ends"))
    single = known.where("NOT begins AND NOT ends").select("file_id", *_OBJECT, "line_no", "line", "text")
    rows = single.unionByName(_joined(known.where("begins OR ends")))
    text = clean_line(F.col("text"), F.lit(0))  # the byte order mark is gone already
    rows = rows.withColumn("text", text).where(is_data_line(F.col("text")))
    rows = evaluate_once(rows, fields=record_fields(F.col("text"))).withColumn("field_count", F.size("fields"))
    cut_off = state.where("cut_off").select("file_id").distinct().join(objects, "file_id").select("file_id", "file", "table_name")
    return Records(rows, cut_off)


def _joined(parts: DataFrame) -> DataFrame:
    """Records made of the lines of `parts`, each of which begins or ends inside quotes."""
    opens = F.when(~F.col("begins"), F.col("line_no"))
    so_far = Window.partitionBy("file_id", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (parts.groupBy("file_id", "block").agg(F.max(opens).alias("last"))
               .select("file_id", "block", F.max("last").over(earlier).alias("carried")))
    first = F.coalesce(F.max(opens).over(so_far), F.col("carried"))
    together = (parts.join(carried, ["file_id", "block"]).withColumn("first", first)
                .groupBy("file_id", *_OBJECT, "first").agg(F.array_sort(F.collect_list(F.struct("line_no", "line", "text"))).alias("lines")))
    return together.select("file_id", *_OBJECT, F.col("first").alias("line_no"),
                           *[F.array_join(F.col(f"lines.{x}"), "\n").alias(x) for x in ("line", "text")])
