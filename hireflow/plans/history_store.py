"""A version history of hires that grows with each delivery.

The history is stored in buckets of ids. A delivery is merged into the buckets
that hold its ids; these are written anew, all others stay as they are. A
record then names the folder of every bucket, so readers see a delivery as a
whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.plans.history import hire_version_history, merge_history
from hireflow.schemas import HIRED_EMPLOYEES
from hireflow.sinks.staging import Staged
from hireflow.sinks.versions import read_record, records, write_record
from hireflow.sources.landing import route_objects

_OBJECT = ["modified_at", "path", "size_bytes"]
HISTORY_DDL = ("id INT, version INT, name STRING, datetime STRING, department_id INT, job_id INT, "
               "valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, is_current BOOLEAN")


def read_history(spark: SparkSession, root: str, buckets: list[int] | None = None) -> DataFrame:
    """The history under `root` as of its last delivery, or only some of its buckets; empty before the first."""
    known = records(spark, f"{root}/records")
    folders = read_record(spark, known[-1])["buckets"] if known else {}
    paths = [f"{folder}/bucket={b}" for b, folder in folders.items() if buckets is None or int(b) in buckets]
    return spark.read.schema(HISTORY_DDL).parquet(*paths) if paths else spark.createDataFrame([], HISTORY_DDL)


def _new_objects(merged: DataFrame, objects: DataFrame) -> DataFrame | None:
    """The `objects` that are not `merged` yet; None if they can't be merged on top.

    That is so if an object has changed or gone, or if a new one is older than
    one that is merged already.
    """
    fresh = objects.join(merged, _OBJECT, "left_anti")
    first, last = fresh.agg(F.min(F.struct(*_OBJECT[:2]))).first()[0], merged.agg(F.max(F.struct(*_OBJECT[:2]))).first()[0]
    in_turn = first is None or last is None or first > last
    return fresh if in_turn and merged.join(objects, _OBJECT, "left_anti").isEmpty() else None


def merge_deliveries(files: DataFrame, lines: DataFrame, root: str, buckets: int = 64) -> DataFrame:
    """Brings the history under `root` up to date with a landing bucket and returns it.

    Only objects that came since the last call are read. Where that can't give
    the same history as reading everything (see :func:`_new_objects`), it is
    built anew.
    """
    spark = files.sparkSession
    objects = route_objects(files, (HIRED_EMPLOYEES,)).where("routed").select("file_id", *_OBJECT)
    known = records(spark, f"{root}/records")
    last = read_record(spark, known[-1]) if known else None
    fresh = _new_objects(spark.read.parquet(last["objects"]), objects) if last and last["of"] == buckets else None
    if fresh is None:
        last, fresh = None, objects
    elif fresh.isEmpty():
        return read_history(spark, root)
    delivered = Staged(hire_version_history(files.join(fresh, "file_id", "left_semi"), lines), "delivered-versions")
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    touched = [r["bucket"] for r in delivered.df.select(bucket.alias("bucket")).distinct().collect()]  # at most `buckets`
    merged = merge_history(read_history(spark, root, touched), delivered.df) if last else delivered.df
    folder = f"{root}/{uuid.uuid4().hex}"
    (merged.withColumn("bucket", bucket).repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/versions"))
    objects.drop("file_id").write.parquet(f"{folder}/objects")
    folders = (last["buckets"] if last else {}) | {str(b): f"{folder}/versions" for b in touched}
    write_record(spark, f"{root}/records", {"of": buckets, "buckets": folders, "objects": f"{folder}/objects"})
    delivered.discard()
    return read_history(spark, root)
