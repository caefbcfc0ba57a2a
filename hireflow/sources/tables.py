"""Loaded hiring tables: from a folder of Parquet files or from the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireflow.schemas import DEPARTMENTS, HIRED_EMPLOYEES, JOBS


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` stored as `<folder>/<name>.parquet`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hiring_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hired_employees, departments, jobs) from a folder of Parquet files."""
    return (read_parquet_table(spark, folder, HIRED_EMPLOYEES),
            read_parquet_table(spark, folder, DEPARTMENTS),
            read_parquet_table(spark, folder, JOBS))


class TableNotFound(LookupError):
    """Raised when a requested name is not exactly a table of the database."""


def read_table(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Every row and column of table `name` in `database`.

    The name must equal a catalog table's name exactly, case included.
    Temporary views, other databases and path-like names such as
    ``parquet.`/some/path``` fail with :class:`TableNotFound`.
    """
    names = {t.name for t in spark.catalog.listTables(database)
             if not t.isTemporary and t.tableType != "TEMPORARY"}
    if not isinstance(name, str) or name not in names:
        raise TableNotFound(f"'{name}' table not found in database '{database}'")
    return spark.read.table(f"`{database}`.`{name}`")
