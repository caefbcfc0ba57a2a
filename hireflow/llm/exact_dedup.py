"""Exact duplicates through an extendible-hash index on shared files.

Every distinct text has one index entry, found by a 64-bit key. The index is
divided into buckets by the leading bits of the key. A directory says how many
bits each bucket uses: a bucket that holds too many entries is split in two by
one more bit, so a dense key range ends in many small buckets and a sparse one
in few. Tasks own ranges of keys and write them in order, each bucket to a
folder of its own; entries whose keys collide are chained, each with its own
text. A text is looked up in the one bucket that the directory names for it, so
a small delivery reads only the buckets that its texts fall into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import ascii_lower, table
from hireflow.sinks.staging import Staged, scratch_folder


def _slot(max_depth: int):
    return F.shiftrightunsigned(F.col("key"), 64 - max_depth)


def directory(entries: DataFrame, bucket_entries: int, max_depth: int) -> DataFrame:
    """(slot, depth, bucket): the bucket of every value of the first `max_depth` bits.

    Starting from one bucket for all keys, a bucket is split while it holds
    more than `bucket_entries` and has bits left. It is named by its first
    slot. At most 2**max_depth rows.
    """
    slots = entries.groupBy(_slot(max_depth).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(max_depth))).alias("depth"))
    levels = levels.withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {max_depth} - depth), {max_depth} - depth)"))
    held = levels.groupBy("depth", "bucket").agg(F.sum("n").alias("held"))
    fits = (F.col("held") <= bucket_entries) | (F.col("depth") == max_depth)
    return (levels.join(held, ["depth", "bucket"]).where(fits)
            .groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b"))
            .select("slot", "b.depth", "b.bucket"))


@dataclass
class TextIndex:
    """`entries` has one row per distinct text: bucket, key, chain (0, 1, ... for texts
    whose keys collide), text_sha256, keep_id (the largest doc_id) and group_size."""

    entries: DataFrame
    directory: DataFrame
    max_depth: int

    def look_up(self, docs: DataFrame) -> DataFrame:
        """(doc_id, text_sha256, keep_id, group_size) for the rows of `docs` (doc_id, text) whose text is in the index."""
        rows = (docs.select("doc_id", ascii_lower(F.col("text")).alias("norm"))
                .select("doc_id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("text_sha256")))
        placed = (rows.withColumn("slot", _slot(self.max_depth))
                  .join(F.broadcast(self.directory.select("slot", "bucket")), "slot"))
        return (placed.join(self.entries, ["bucket", "key", "text_sha256"])
                .select("doc_id", "text_sha256", "keep_id", "group_size"))


def build_index(docs: DataFrame, bucket_entries: int = 1_000_000, max_depth: int = 12) -> TextIndex:
    """The index of `docs` (doc_id, text), written to shared files.

    Texts are compared whole, after lower-casing A-Z; copies are combined
    before they are shuffled.
    """
    spark, text = docs.sparkSession, ascii_lower(F.col("text"))
    entries = Staged(
        docs.select("doc_id", text.alias("norm")).select("doc_id", "norm", F.xxhash64("norm").alias("key"))
        .groupBy("key", "norm").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("norm", 256).alias("text_sha256"), "keep_id", "group_size"),
        "index-entries")
    buckets = Staged(directory(entries.df, bucket_entries, max_depth), "index-directory").df
    chained = (entries.df.withColumn("slot", _slot(max_depth))
               .join(F.broadcast(buckets.select("slot", "bucket")), "slot").drop("slot")
               .repartitionByRange("bucket", "key")
               .withColumn("chain", F.expr("row_number() OVER (PARTITION BY bucket, key ORDER BY text_sha256) - 1")))
    path = f"{scratch_folder(spark, 'index')}/buckets"
    chained.write.partitionBy("bucket").parquet(path)
    entries.discard()
    return TextIndex(spark.read.schema(chained.schema).parquet(path), buckets, max_depth)


def exact_duplicates(docs: DataFrame, bucket_entries: int = 1_000_000) -> DataFrame:
    """What to do with each row of `docs` (doc_id, text; other columns are ignored).

    Texts are equal when they are identical after lower-casing A-Z; NULL is
    empty text. Of equal texts the row with the largest doc_id stays. Returns
    one row per input row: doc_id, keep_id, group_size, kept, text_sha256.
    Repeated rows of the staying id are all marked as kept. If no row of a
    group has an id, keep_id is NULL and its rows are kept.
    """
    return build_index(docs, bucket_entries).look_up(docs).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of `docs` (doc_id, text and any other columns) for each text, unchanged.

    The row with the largest doc_id stays, once if it is repeated. Rows without
    an id can't be told apart and all stay.
    """
    dropped = exact_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    named = docs.where(F.col("doc_id").isNotNull()).join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(table(spark, folder, "documents"))


# The same decision stated as one query over `documents`.
DOCUMENT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS norm
  FROM documents)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER w AS kept, sha256(norm) AS text_sha256
FROM d WINDOW w AS (PARTITION BY norm)
"""
