"""Publishing several tables at the same moment, as one version.

All tables of a version are written first, each to a folder of its own. Then
one small record that names these folders appears, in a single rename. Until
then readers see the version before; a failed write leaves it in force.
"""

from __future__ import annotations

import json
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireflow.sinks.staging import file_system
from hireflow.sinks.tables import point_table, table_location, write_table

_RECORDS = "_versions"


class NoVersion(LookupError):
    """Raised when a database has no version with the requested number."""


def publish(frames: dict[str, tuple[DataFrame, str | None]], database: str) -> dict[str, DataFrame]:
    """Writes the tables of `frames` (name: rows and their schema, or None to keep theirs) as one new version.

    Returns what was written, by name. The catalog's tables are pointed to the
    new folders afterwards, one by one: readers that need tables of the same
    version use :func:`read_version`.
    """
    with ThreadPoolExecutor(max_workers=len(frames)) as pool:
        running = {name: pool.submit(write_table, df, database, name, ddl) for name, (df, ddl) in frames.items()}
    written = {name: future.result() for name, future in running.items()}
    spark = next(iter(frames.values()))[0].sparkSession
    write_record(spark, table_location(spark, database, _RECORDS), {name: {"folder": folder, "schema": df.schema.jsonValue()} for name, (df, folder) in written.items()})
    for name, (df, folder) in written.items():
        point_table(df, database, name, folder)
    return {name: df for name, (df, _) in written.items()}


def write_record(spark: SparkSession, folder: str, content: dict) -> None:
    """Adds a record to `folder`; readers see all of it or nothing."""
    # Names grow with time, and no two are the same, so writers never meet.
    name = f"{time.time_ns():020}-{uuid.uuid4().hex}"
    fs, unfinished = file_system(spark, f"{folder}/_{name}")
    out = fs.create(unfinished)
    out.write(bytearray(json.dumps(content).encode()))
    out.close()
    if not fs.rename(unfinished, file_system(spark, f"{folder}/{name}.json")[1]):
        raise OSError(f"could not publish {name} in {folder}")


def records(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the records in `folder`, oldest first."""
    fs, place = file_system(spark, folder)
    if not fs.exists(place):
        return []
    return sorted(x.getPath().toString() for x in fs.listStatus(place) if x.getPath().getName().endswith(".json"))


def read_record(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.option("wholetext", True).text(path).first()[0])


def versions(spark: SparkSession, database: str) -> list[str]:
    """The records of all published versions, oldest first: version 0, 1, ..."""
    return records(spark, table_location(spark, database, _RECORDS))


def read_version(spark: SparkSession, database: str, number: int = -1) -> dict[str, DataFrame]:
    """All tables of one version, by default the latest."""
    known = versions(spark, database)
    if not -len(known) <= number < len(known):
        raise NoVersion(f"database '{database}' has no version {number}")
    return {name: spark.read.schema(StructType.fromJson(x["schema"])).parquet(x["folder"])
            for name, x in read_record(spark, known[number]).items()}
