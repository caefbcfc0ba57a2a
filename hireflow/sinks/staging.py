"""Intermediate results kept as Parquet on storage that every executor reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireflow.session import scratch_path


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds `path`, and `path` as it wants it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm_path


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new shared folder of this run, deleted when the application ends."""
    path = scratch_path(spark, purpose)
    fs, jvm_path = file_system(spark, path)
    fs.mkdirs(jvm_path)
    fs.deleteOnExit(jvm_path)
    return path


class Staged:
    """A DataFrame written once; later steps read only the columns they need.

    Unlike a cached or locally checkpointed frame, it survives the loss of
    any executor. The files go when `discard` is called, or else when the
    application ends.
    """

    def __init__(self, df: DataFrame, purpose: str):
        self._spark = df.sparkSession
        self._folder = scratch_folder(self._spark, purpose)
        df.write.parquet(f"{self._folder}/data")
        self.df = self._spark.read.schema(df.schema).parquet(f"{self._folder}/data")

    def discard(self) -> None:
        fs, jvm_path = file_system(self._spark, self._folder)
        fs.delete(jvm_path, True)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to shared storage and read back, for as long as the application runs."""
    return Staged(df, purpose).df
