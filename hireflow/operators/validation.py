"""The load rules of the hiring tables, as distributed checks.

Checks run in a fixed order, each on the lines that passed the one before:

1. ``too_many_fields`` — more fields than the table has columns;
2. ``bad_type`` — an integer column holds text that is not a whole number
   in 32-bit range;
3. ``null_key`` — the id is NULL;
4. ``duplicate_key`` — the id was already on an earlier line;
5. ``duplicate_value`` — a department name or job title equals an earlier one.

"Earlier" is an ordering given by the caller as a list of columns: the full
import uses ``(file, line_no)``, arrival-ordered loads put ``modified_at``
first. Keys are resolved with aggregations (``min`` of a struct), which Spark
combines map-side, so one id or name held by a third of all lines never lands
on a single task; rejected copies are found with an equi-join that adaptive
execution splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.functions.csvtext import field_at, int32_of
from hireflow.functions.evaluate import evaluate_once
from hireflow.schemas import (
    BAD_TYPE, COLUMNS, DUPLICATE_KEY, DUPLICATE_VALUE, INT_COLUMNS, NULL_KEY, TOO_MANY_FIELDS,
    UNIQUE_COLUMN,
)
from hireflow.sinks.staging import stage

ARRIVAL_ORDER = ("file", "line_no")


def _as_tables(tables) -> tuple[str, ...]:
    return (tables,) if isinstance(tables, str) else tuple(tables)


def _columns_of(tables: tuple[str, ...]) -> list[str]:
    return list(dict.fromkeys(c for t in tables for c in COLUMNS[t]))


def field_values(parsed: DataFrame, tables) -> DataFrame:
    """One text column per table column (``<name>_text``), NA tokens as NULL.

    Fields bind to columns by position, per the line's table; a column the
    line's table lacks is NULL. Lines of several tables are handled in one
    pass.
    """
    tables = _as_tables(tables)
    cols = []
    for name in _columns_of(tables):
        owners = [t for t in tables if name in COLUMNS[t]]
        if len(tables) == 1:
            value = field_at(F.col("fields"), COLUMNS[owners[0]].index(name) + 1)
        else:
            value = None
            for t in owners:
                branch = field_at(F.col("fields"), COLUMNS[t].index(name) + 1)
                cond = F.col("table_name") == t
                value = F.when(cond, branch) if value is None else value.when(cond, branch)
        cols.append(value.alias(f"{name}_text"))
    return parsed.select("*", *cols)


def typed_values(valued: DataFrame, tables) -> DataFrame:
    """Typed table columns plus ``bad_type``; typed ids are NULL on a bad line.

    Plain digits (most ids) go through a direct cast; other text ('7.0',
    '1e3', surrounding spaces) is read by :func:`int32_of`. All ids of a line
    share one conversion, so the generated code stays small, and each is
    converted once per row (:func:`evaluate_once`).
    """
    tables = _as_tables(tables)
    ints = [c for c in _columns_of(tables) if any(c in INT_COLUMNS[t] for t in tables)]
    converted = F.transform(F.array(*[F.col(f"{n}_text") for n in ints]), lambda x: F.when(
        x.rlike("^[0-9]{1,9}$"), x.try_cast("int")).otherwise(int32_of(x)))
    staged = evaluate_once(valued, _ids=converted)
    bad = F.lit(False)
    for i, n in enumerate(ints):
        bad = bad | (F.col(f"{n}_text").isNotNull() & F.col("_ids")[i].isNull())
    staged = staged.withColumn("bad_type", bad)
    values = [(F.when(~F.col("bad_type"), F.col("_ids")[ints.index(n)]) if n in ints else F.col(f"{n}_text")).alias(n)
              for n in _columns_of(tables)]
    return staged.select("*", *values).drop("_ids")


def row_reason(tables) -> Column:
    """The first failing row-level check (1-3), NULL when the line passes."""
    tables = _as_tables(tables)
    if len(tables) == 1:
        width = F.lit(len(COLUMNS[tables[0]]))
    else:
        width = None
        for t in tables:
            cond = F.col("table_name") == t
            n = F.lit(len(COLUMNS[t]))
            width = F.when(cond, n) if width is None else width.when(cond, n)
    return (F.when(F.col("field_count") > width, F.lit(TOO_MANY_FIELDS))
            .when(F.col("bad_type"), F.lit(BAD_TYPE))
            .when(F.col("id").isNull(), F.lit(NULL_KEY)))


def checked_lines(parsed: DataFrame, tables) -> DataFrame:
    """Parsed lines of one table (or several, in one pass) with typed columns
    and ``reason`` for checks 1-3."""
    tables = _as_tables(tables)
    mine = parsed.where(F.col("table_name").isin(*tables))
    typed = typed_values(field_values(mine, tables), tables)
    return typed.withColumn("reason", row_reason(tables))


def _order_struct(order: tuple[str, ...], extra: list[str] = ()) -> Column:
    return F.struct(*[F.col(c) for c in (*order, *extra)])


def first_per_key(rows: DataFrame, key: str, order=ARRIVAL_ORDER,
                  carry: list[str] | None = None) -> DataFrame:
    """The earliest row per non-NULL `key`, carrying `carry` columns.

    A single aggregation of ``min(struct(order..., carry...))``: partial
    aggregates combine map-side, so a hot key costs one row per task.
    """
    carry = [c for c in (carry or rows.columns) if c not in order and c not in (key, "_copies")]
    best = F.min(_order_struct(order, carry)).alias("_first")
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(best, F.count(F.lit(1)).alias("_copies"))
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *carry)], "_copies"))


def later_copies(rows: DataFrame, winners: DataFrame, key: str, order=ARRIVAL_ORDER) -> DataFrame:
    """Rows whose `key` is held by an earlier row (the winners' positions).

    Only keys seen more than once can have later copies, so only those
    winners take part in the join; when they are few, adaptive execution
    broadcasts them and the lines are never shuffled for this step.
    """
    w = winners.where(F.col("_copies") > 1).select(
        F.col(key).alias("_k"), *[F.col(c).alias(f"_w_{c}") for c in order])
    same = F.lit(True)
    for c in order:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    return (rows.join(w, rows[key] == w["_k"])
            .where(~same).drop("_k", *[f"_w_{c}" for c in order]))


class TableCheck:
    """Check results for one table: loaded rows and rejected lines.

    ``lines`` are :func:`checked_lines` output. With ``materialize=True``
    (the default) the checked lines are written once with a reliable
    checkpoint: every result below branches from them (winners, copies,
    rejects), and reading the checkpoint is cheaper than parsing and typing
    the raw lines again in every branch. A caller that already knows the
    earliest line of each id passes it as ``key_winners``, with ``_copies``.
    """

    KEEP = ("file", "file_id", "line_no", "modified_at", "line", "field_count", "bad_type", "reason")

    def __init__(self, lines: DataFrame, table: str, order=ARRIVAL_ORDER,
                 materialize: bool = True, key_winners: DataFrame | None = None):
        self.table = table
        self.order = tuple(order)
        if materialize:
            keep = [c for c in (*COLUMNS[table], *self.KEEP) if c in lines.columns]
            lines = stage(lines.select(*keep), "checked-lines")
        self.lines = lines
        self.valid = lines.where(F.col("reason").isNull())
        carry = [*COLUMNS[table], "file", "file_id", "line_no", "modified_at", "line", "batch"]
        carry = list(dict.fromkeys(c for c in carry if c in lines.columns))
        self._carry = carry
        self.key_winners = first_per_key(self.valid, "id", self.order, carry) if key_winners is None else key_winners
        unique = UNIQUE_COLUMN[table]
        if unique:
            self.value_winners = first_per_key(self.key_winners, unique, self.order, carry)
        else:
            self.value_winners = None

    def keep_winners(self) -> "TableCheck":
        """Keeps the per-key winners (one row per id, about the size of the
        table) in executor memory and disk, for a caller that reads loaded
        rows, rejects and counts from the same check. Lost blocks are
        recomputed from the materialised lines."""
        self.key_winners = self.key_winners.persist()
        if self.value_winners is not None:
            self.value_winners = first_per_key(self.key_winners, UNIQUE_COLUMN[self.table],
                                               self.order, self._carry).persist()
        return self

    def release(self) -> None:
        self.key_winners.unpersist()
        if self.value_winners is not None:
            self.value_winners.unpersist()

    def loaded(self) -> DataFrame:
        """Rows that load: key winners, minus later copies of a unique value."""
        unique = UNIQUE_COLUMN[self.table]
        if unique is None:
            return self.key_winners
        cols = self.key_winners.columns
        return (self.key_winners.where(F.col(unique).isNull())
                .unionByName(self.value_winners.select(*cols)))

    def rejects(self, *more: str) -> DataFrame:
        """``file, line_no, table_name, reason, line`` for every rejected line, and `more` of its columns."""
        out = ["file", "line_no", F.lit(self.table).alias("table_name"), "reason", "line", *more]
        stateless = self.lines.where(F.col("reason").isNotNull()).select(*out)
        dup_key = (later_copies(self.valid, self.key_winners, "id", self.order)
                   .withColumn("reason", F.lit(DUPLICATE_KEY)).select(*out))
        result = stateless.unionByName(dup_key)
        unique = UNIQUE_COLUMN[self.table]
        if unique:
            dup_value = (later_copies(self.key_winners.where(F.col(unique).isNotNull()),
                                      self.value_winners, unique, self.order)
                         .withColumn("reason", F.lit(DUPLICATE_VALUE)).select(*out))
            result = result.unionByName(dup_value)
        return result

    def table_rows(self) -> DataFrame:
        """The loaded rows with only the table's columns."""
        return self.loaded().select(*COLUMNS[self.table])
