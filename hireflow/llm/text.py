"""Text columns shared by the corpus jobs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Everything in ASCII that is neither a letter nor a digit separates words;
# every other character, accented or not, belongs to one.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z made lower case and nothing else changed; NULL is empty text."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: Column) -> Column:
    """The words of `text`, lower-cased, in order; none for NULL."""
    return F.filter(F.split(ascii_lower(text), _SEPARATORS), lambda w: w != "")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of `folder`, stored as `<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
