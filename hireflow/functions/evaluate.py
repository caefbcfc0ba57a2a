"""Evaluating an expensive expression once per row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, **columns: F.Column) -> DataFrame:
    """Adds `columns`, each evaluated exactly once per row.

    The values are produced by a one-row generator. Predicates that read
    them stay above the generator, so the optimizer cannot inline an
    expensive expression (a regular-expression split, say) into every
    filter and projection that uses its result.
    """
    row = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(row)))
