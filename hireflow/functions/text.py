"""Text helpers shared by the loaders and the quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space, as in most scripting languages' str.strip().
# A run is tried from its first character only, so long runs take no longer.
_EDGE_SPACE = r"(?U)^\s++|(?<!\s)\s++$"
_INNER_SPACE = r"(?U)\s+"


def trim_space(col: Column) -> Column:
    """Remove surrounding white space of any kind (tabs, NBSP, ...)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def is_blank(col: Column) -> Column:
    """True for an empty string or one made only of white space."""
    return col.rlike(r"(?U)^\s*$")


def name_key(col: Column | str) -> Column:
    """Comparison key for names: trimmed, inner white space runs made one
    space, lower-cased. NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(trim_space(c), _INNER_SPACE, " "))
