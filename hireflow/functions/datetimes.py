"""Reading hire times written as text.

Hire times arrive as free text. A text is *readable* when, trimmed of white
space, it is ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD``, optionally followed by
``T`` or one space and ``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss.fraction``, then
optionally ``Z`` or a ``+hh:mm`` / ``-hh:mm`` offset, and names a real date and
time. The value is the wall-clock time as written: an offset is kept aside,
never applied, so ``2021-12-31T23:30:00-05:00`` stays in 2021.

Everything here is a built-in Column expression (regular expressions and a
``try_cast`` to ``timestamp_ntz``), so it runs inside whole-stage codegen and
never depends on the session time zone or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireflow.functions.evaluate import evaluate_once

# Groups: 1 year, 2 month, 3 day, 4 hour, 5 minute, 6 second, 7 fraction, 8 zone.
HIRE_TIME_PATTERN = (
    r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)
# The same shape with surrounding white space (any Unicode space) allowed,
# so trimming and matching take one pass.
_PADDED_PATTERN = r"(?U)^\s*" + HIRE_TIME_PATTERN[1:-1] + r"\s*$"

_SEP = "\u0001"
_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, 9))


def _split_parts(text: Column) -> Column:
    return F.split(F.regexp_replace(text, _PADDED_PATTERN, _REPLACEMENT), _SEP)


def _parts_if_matched(split: Column, text: Column) -> Column:
    # A text that does not match comes back unchanged, as one element (the
    # separator never occurs in readable text).
    return F.when((F.size(split) == 8) & ~text.contains(_SEP), split)


def hire_time_parts(text: Column | str) -> Column:
    """ARRAY of the 8 parts (year, month, day, hour, minute, second, fraction,
    zone) of a readable-looking text, '' for absent parts; NULL when the text
    does not have the shape."""
    col = F.col(text) if isinstance(text, str) else text
    return _parts_if_matched(_split_parts(col), col)


def _or_default(part: Column, default: str) -> Column:
    return F.when(part == "", F.lit(default)).otherwise(part)


def ts_from_parts(parts: Column) -> Column:
    """Timestamp without zone from :func:`hire_time_parts`; NULL for
    impossible dates or times (2021-02-30, 24:00)."""
    p = [F.element_at(parts, i) for i in range(1, 9)]
    fraction = F.rpad(F.substring(p[6], 1, 6), 6, "0")
    canonical = F.concat(
        p[0], F.lit("-"), _or_default(p[1], "01"), F.lit("-"), _or_default(p[2], "01"),
        F.lit(" "), _or_default(p[3], "00"), F.lit(":"), _or_default(p[4], "00"), F.lit(":"),
        _or_default(p[5], "00"), F.lit("."), fraction,
    )
    return canonical.try_cast("timestamp_ntz")


def hire_ts(text: Column | str) -> Column:
    """Timestamp (without zone) of a hire time text, NULL when unreadable.

    As a single expression the parts are re-derived for every use; on a
    DataFrame prefer :func:`add_hire_ts`, which computes them once per row.
    """
    return ts_from_parts(hire_time_parts(text))


def add_hire_ts(df: DataFrame, text: str = "datetime", name: str = "hire_ts",
                parts: str | None = None) -> DataFrame:
    """Adds column `name` (hire time of column `text`), running the pattern
    once per row; keeps the parsed parts as column `parts` when given."""
    parts_col = parts or f"_{name}_parts"
    split = evaluate_once(df, **{f"_{name}_split": _split_parts(F.col(text))})
    parted = split.withColumn(parts_col, _parts_if_matched(F.col(f"_{name}_split"), F.col(text)))
    timed = evaluate_once(parted, **{name: ts_from_parts(F.col(parts_col))})
    timed = timed.drop(f"_{name}_split")
    return timed if parts else timed.drop(parts_col)


def hire_zone(text: Column | str) -> Column:
    """The written zone suffix: 'Z', '+hh:mm', '-hh:mm', or '' when none."""
    return F.coalesce(F.element_at(hire_time_parts(text), 8), F.lit(""))


def has_time_part(text: Column | str) -> Column:
    return F.coalesce(F.element_at(hire_time_parts(text), 4) != "", F.lit(False))


def zone_offset_minutes(zone: Column) -> Column:
    """Minutes east of UTC for '+hh:mm' / '-hh:mm'; 0 for 'Z'; NULL for ''."""
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = (F.substring(zone, 2, 2).cast("int") * 60
               + F.substring(zone, 5, 2).cast("int"))
    return (F.when(zone == "Z", F.lit(0))
            .when(zone.rlike(r"^[+-]\d{2}:\d{2}$"), sign * minutes))


def hire_year(ts: Column) -> Column:
    return F.year(ts)


def hire_quarter(ts: Column) -> Column:
    return F.quarter(ts)


def strict_hire_ts(text: Column | str) -> Column:
    """Like :func:`hire_ts`, but fails the query on present, unreadable text."""
    col = F.col(text) if isinstance(text, str) else text
    ts = hire_ts(col)
    return F.when(
        col.isNotNull() & ts.isNull(),
        F.raise_error(F.concat(F.lit("unreadable hire datetime: "), col)),
    ).otherwise(ts)
