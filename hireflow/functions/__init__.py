"""Column-level building blocks: parsing hire times, CSV lines and ids."""

from hireflow.functions.csvtext import (
    NA_TOKENS, bad_int32, clean_line, csv_fields, field_at, int32_of, is_data_line, na_to_null,
)
from hireflow.functions.evaluate import evaluate_once
from hireflow.functions.datetimes import (
    HIRE_TIME_PATTERN, add_hire_ts, has_time_part, hire_quarter, hire_time_parts, hire_ts, hire_year,
    hire_zone, strict_hire_ts, ts_from_parts, zone_offset_minutes,
)
from hireflow.functions.text import is_blank, name_key, trim_space

__all__ = [
    "NA_TOKENS", "bad_int32", "clean_line", "csv_fields", "field_at", "int32_of",
    "is_data_line", "na_to_null", "HIRE_TIME_PATTERN", "add_hire_ts", "evaluate_once", "has_time_part", "hire_quarter",
    "hire_time_parts", "hire_ts", "ts_from_parts", "hire_year", "hire_zone", "strict_hire_ts", "zone_offset_minutes",
    "is_blank", "name_key", "trim_space",
]
