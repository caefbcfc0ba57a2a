"""Headerless CSV lines as Column expressions.

A landing object is read line by line; no line break ever sits inside quotes,
so each line is parsed on its own with built-in string functions. Fields are
separated by commas outside double quotes. A field that starts and ends with a
double quote loses them, and each doubled quote inside becomes one quote.
Other text is kept exactly as written, spaces included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hireflow.functions.text import is_blank, trim_space

# A comma and the field after it. Text between quotes is taken as a whole, up
# to the end of the line if the quote isn't closed; one pass reads a line.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|$))*+)'

# A quoted start and what follows its closing quote.
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"(.*)$'

# A comma and the field after it, in records that may span lines: only a field
# that starts with a quote is quoted.
_RECORD_FIELD = r'(?s),("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'

# Missing-value tokens that load as NULL, compared exactly and case-sensitively
# (the default NA strings of the pandas CSV reader).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Optional sign, digits, optional fraction, optional exponent.
_DECIMAL_NUMBER = r"^([+-]?)([0-9]+)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"
INT32_MIN, INT32_MAX = -2147483648, 2147483647


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a byte order mark on line 1 and one trailing carriage return."""
    no_bom = F.when((line_no == 1) & line.startswith("\ufeff"), F.substr(line, F.lit(2))
                    ).otherwise(line)
    return F.when(no_bom.endswith("\r"), F.substr(no_bom, F.lit(1), F.length(no_bom) - 1)
                  ).otherwise(no_bom)


def is_data_line(cleaned: Column) -> Column:
    """Lines that are empty or only white space carry no row."""
    return ~is_blank(cleaned)


def unquote(field: Column) -> Column:
    """Text of a field: one that starts with a quote loses it and the next lone
    quote; doubled quotes in between become one. A quote that isn't closed stays."""
    inner, rest = (F.regexp_extract(field, _QUOTED, i) for i in (1, 2))
    return F.when(field.rlike(_QUOTED), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def csv_fields(cleaned: Column) -> Column:
    """ARRAY<STRING> of a line's fields, unquoted; an empty field is ''.

    Lines without a double quote (most of them) take a plain split on
    commas; only quoted lines pay for the quote-aware pattern.
    """
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), cleaned), F.lit(_FIELD), F.lit(1)), unquote)
    return F.when(cleaned.contains('"'), quoted).otherwise(F.split(cleaned, ",", -1))


def record_fields(text: Column) -> Column:
    """ARRAY<STRING> of the fields of a whole record, which may hold line breaks
    inside quotes. Quotes elsewhere than at a field's start are plain text."""
    quoted = F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_RECORD_FIELD), F.lit(1)), unquote)
    return F.when(text.contains('"'), quoted).otherwise(F.split(text, ",", -1))


def csv_record(values: list[Column]) -> Column:
    """One record of text values, which :func:`record_fields` reads back. NULL is
    an empty field; only fields that need quotes have them."""
    def field(value: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(value.isNull(), "").when(value.rlike('[,"\n\r]'), quoted).otherwise(value)

    return F.concat_ws(",", *[field(v) for v in values])


def na_to_null(field: Column) -> Column:
    return F.when(~field.isin(*NA_TOKENS), field)


def field_at(fields: Column, position: int) -> Column:
    """1-based field, NULL when the line is shorter, NA tokens made NULL."""
    raw = F.when(F.size(fields) >= position, F.element_at(fields, position))
    return na_to_null(raw)


def int32_of(text: Column) -> Column:
    """The 32-bit integer a text names ('7.0' -> 7, '1e3' -> 1000), else NULL.

    Decided from the digits and the exponent, without rounding: those digits
    that stand after the decimal point once it is moved must all be zero.
    """
    t = trim_space(text)
    sign, before, after, power = (F.regexp_extract(t, _DECIMAL_NUMBER, i) for i in (1, 2, 3, 4))
    digits = F.concat(before, after)
    exponent = F.when(power == "", F.lit(0)).otherwise(power.try_cast("int"))
    kept = F.length(before) + exponent
    moved = F.when(kept > F.length(digits), F.concat(digits, F.repeat(F.lit("0"), F.least(exponent - F.length(after), F.lit(11))))
                   ).otherwise(F.substr(digits, F.lit(1), F.greatest(kept, F.lit(0))))
    rest = F.substr(digits, F.greatest(kept, F.lit(0)) + 1)
    number = F.concat(sign, F.lit("0"), moved).try_cast("decimal(38,0)")
    whole = t.rlike(_DECIMAL_NUMBER) & (rest.rlike("^0*$")) & number.between(INT32_MIN, INT32_MAX)
    return F.when(whole, number.cast("int"))


def bad_int32(text: Column) -> Column:
    """True when a present text is not a whole number in 32-bit range."""
    return text.isNotNull() & int32_of(text).isNull()
