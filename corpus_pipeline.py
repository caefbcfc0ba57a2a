"""Makes a training corpus out of raw documents.

Each stage works on what the one before it kept: toxic texts go, then copies,
near-copies and texts with benchmark passages; the rest is interleaved by
source. Between stages the documents are written to shared storage, so a lost
executor costs at most the tasks that it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.decontaminate import contamination
from hireflow.llm.exact_dedup import drop_copies
from hireflow.llm.mixing import mix, tempered_parts
from hireflow.llm.near_dedup import near_duplicates
from hireflow.llm.text import table
from hireflow.llm.toxicity import drop_toxic
from hireflow.sinks.staging import Staged


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, judged by what the table `labels` marks as such."""
    return drop_toxic(docs, table(spark, folder, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the table `benchmark`."""
    return _without(docs, contamination(docs, table(spark, folder, "benchmark")).where("n_hit > 0"))


def interleave_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents in the order in which to train on them, with that `position`.

    Columns of the documents that are called slot or position give way to
    those of the mix. A document without an id has no position and comes first.
    """
    places = mix(docs, tempered_parts(docs)).groupBy("doc_id").agg(F.min("slot").alias("slot"), F.min("position").alias("position"))
    return (docs.drop("slot", "position").join(places, "doc_id", "left")
            .repartitionByRange("position").sortWithinPartitions("position"))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_passages),
    ("mixing", interleave_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training corpus made of the table `documents` in `folder`."""
    docs, before = table(spark, folder, "documents"), None
    for name, stage in STAGES:
        written = Staged(stage(spark, docs, folder), name)
        if before:
            before.discard()
        docs, before = written.df, written
    return docs
