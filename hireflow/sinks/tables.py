"""Catalog tables and file exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Columns of `df` selected and cast to the schema `ddl`, in its order."""
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_location(spark, database: str, name: str) -> str:
    """Where table `database.name` is stored: under the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{name}"


def overwrite_table(df: DataFrame, database: str, name: str, ddl: str | None = None) -> DataFrame:
    """Replaces catalog table `database.name` with `df` (Parquet) and returns what was written.

    Every write goes to a new folder, and the table points to it once it is
    complete. So jobs that replace the same table at the same time don't
    disturb each other, and frames read from an earlier version stay valid.
    """
    written, folder = write_table(df, database, name, ddl)
    point_table(written, database, name, folder)
    return written


def write_table(df: DataFrame, database: str, name: str, ddl: str | None = None) -> tuple[DataFrame, str]:
    """Writes `df` to a new folder of table `database.name`, which doesn't show it yet; (what was written, folder)."""
    if ddl:
        df = conform(df, ddl)
    spark = df.sparkSession
    folder = f"{table_location(spark, database, name)}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def point_table(written: DataFrame, database: str, name: str, folder: str) -> None:
    """Makes catalog table `database.name` show the Parquet files in `folder`."""
    spark, table = written.sparkSession, f"`{database}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema.fields)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    create = f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{folder}'"
    spark.sql(create)
    if spark.table(table).dtypes != written.dtypes:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(create)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")


def write_json_lines(records: DataFrame, folder: str, column: str = "record") -> None:
    """Writes one JSON document per line (a text column) into `folder`."""
    records.select(F.col(column).alias("value")).write.mode("overwrite").text(folder)
