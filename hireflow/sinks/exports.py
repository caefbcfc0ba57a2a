"""Exports: JSON records, a partitioned copy, and batched database writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.functions.datetimes import add_hire_ts
from hireflow.sinks.staging import stage
from hireflow.sinks.tables import table_location


def json_records(df: DataFrame) -> DataFrame:
    """One JSON object per row, keys in column order, NULLs kept as null."""
    return df.select(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("record"))


def with_position(sorted_df: DataFrame, name: str = "position") -> DataFrame:
    """Adds a 1-based position following the DataFrame's sort order.

    The sorted rows are written once; each row's index within its
    partition comes from ``monotonically_increasing_id`` and each partition's
    offset from a running sum over per-partition counts (one row per
    partition, so that table's size is bounded by the partition count).
    Numbering never gathers rows into one task and stays on the JVM.
    """
    staged = stage(sorted_df.withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()), "positions")
    counts = staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_base"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_base", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    position = F.col("_off") + (F.col("_mid") - F.col("_base")) + 1
    return (staged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, position).drop("_pid", "_mid", "_base", "_off"))


def ordered_json_records(sorted_df: DataFrame) -> DataFrame:
    """``position, record`` for a sorted report (position 1 first)."""
    positioned = with_position(sorted_df, "_position")
    return positioned.select(F.col("_position").cast("int").alias("position"),
                             F.to_json(F.struct(*sorted_df.columns),
                                       {"ignoreNullFields": "false"}).alias("record"))


def write_ordered_json_lines(records: DataFrame, folder: str) -> None:
    """JSON lines in position order: part files follow a range partitioning
    on position, so reading the part files in name order gives the order."""
    (records.repartitionByRange("position").sortWithinPartitions("position")
     .select(F.col("record").alias("value")).write.mode("overwrite").text(folder))


def store_by_hire_year(hires: DataFrame, database: str, name: str) -> DataFrame:
    """Writes `hires` unchanged as table `database.name`, partitioned by the
    year of its datetime (unreadable or NULL times in the NULL partition),
    replacing any earlier copy. Rows are grouped by year before writing so
    each task writes few partitions; adaptive execution splits large years.
    Every run writes a new folder, which the view `database.name` then shows."""
    spark = hires.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    folder = f"{table_location(spark, database, name)}/{uuid.uuid4().hex}"
    (add_hire_ts(hires, name="_ts").withColumn("hire_year", F.year("_ts")).drop("_ts")
     .hint("rebalance", F.col("hire_year"))
     .write.partitionBy("hire_year").parquet(folder))
    query = f"SELECT * FROM parquet.`{folder}`"
    spark.sql(f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` AS {query}")
    spark.sql(f"ALTER VIEW `{database}`.`{name}` AS {query}")
    return spark.read.parquet(folder)


def rows_per_partition(copy: DataFrame) -> DataFrame:
    """``hire_year, rows`` of a copy written by :func:`store_by_hire_year`."""
    return (copy.groupBy(F.col("hire_year").cast("int").alias("hire_year"))
            .agg(F.count(F.lit(1)).alias("rows")))


def batch_partitions(df: DataFrame, batch_size: int = 1000, order_by: str = "id") -> DataFrame:
    """`df` laid out so that each partition is exactly one batch of at most
    `batch_size` consecutive rows in `order_by` order (partition i = batch i).

    Rows are numbered without gathering them (:func:`with_position`); the
    exact batch-to-partition mapping needs a partitioner by key, which only
    the pair-RDD API offers, so rows cross into Python once here. This layout
    feeds sinks whose unit of commit is a partition.
    """
    numbered = with_position(df.orderBy(order_by), "_pos")
    total = numbered.count()
    batches = max(1, -(-total // batch_size))
    keyed = numbered.withColumn("_batch", F.floor((F.col("_pos") - 1) / batch_size).cast("long"))
    pairs = keyed.rdd.map(lambda r: (r["_batch"], r)).partitionBy(batches, int)
    return df.sparkSession.createDataFrame(pairs.values(), keyed.schema).drop("_pos", "_batch")


def write_jdbc_batched(df: DataFrame, url: str, table: str, batch_size: int = 1000,
                       driver: str | None = None, order_by: str = "id",
                       column_types: str | None = None) -> None:
    """Appends `df` to a database table in transactions of at most
    `batch_size` rows.

    Each batch is one partition (:func:`batch_partitions`), written by one
    task in one transaction: Spark's JDBC writer commits once per partition
    and rolls back a failed task. A task lost after its commit is run again,
    so the table needs a unique key to turn the second copy away.
    """
    writer = (batch_partitions(df, batch_size, order_by).write.mode("append").format("jdbc")
              .option("url", url).option("dbtable", table).option("batchsize", batch_size)
              .option("isolationLevel", "READ_COMMITTED"))
    if driver:
        writer = writer.option("driver", driver)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()
