"""Tables written back as headerless CSV objects of bounded size."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.functions.csvtext import csv_record
from hireflow.schemas import COLUMNS
from hireflow.sinks.exports import with_position
from hireflow.sinks.staging import file_system
from hireflow.sources.landing import bucket_from_folder
from hireflow.sources.records import read_records


def write_csv_objects(rows: DataFrame, table: str, root: str, most_records: int = 10_000) -> None:
    """Writes `rows` in ascending id order as objects ``<root>/<table>/<number>/<table>.csv``.

    Each holds `most_records` records, the last perhaps fewer, so no file
    outgrows one small write however large the table is; no row gives no
    object. Tasks write the files under the names that Spark gives them. The
    caller then only renames them, which moves no data.
    """
    spark, work = rows.sparkSession, f"{root.rstrip('/')}/{table}"
    numbered = with_position(rows.orderBy("id"), "_position")
    record = csv_record([F.col(c).cast("string") for c in COLUMNS[table]])
    objects = numbered.select(F.expr(f"(_position - 1) div {most_records} + 1").alias("object"), "_position", record.alias("value"))
    (objects.repartition("object").sortWithinPartitions("object", "_position").drop("_position")
     .write.partitionBy("object").option("lineSep", "\n").text(work))
    fs, folder = file_system(spark, work)

    def name(part) -> None:
        number = int(part.getPath().getName().removeprefix("object="))
        for file in fs.listStatus(part.getPath()):
            target = file_system(spark, f"{work}/{number:09}/{table}.csv")[1]
            fs.mkdirs(target.getParent())
            if not fs.rename(file.getPath(), target):
                raise OSError(f"could not name {target}")
        fs.delete(part.getPath(), False)  # empty by now

    parts = [x for x in fs.listStatus(folder) if x.isDirectory()]
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(name, parts))


def read_csv_objects(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, object_no, record_no, record``: every record of the objects under `root`, as written."""
    records = read_records(*bucket_from_folder(spark, root)).rows
    number = F.element_at(F.split("file", "/"), -2).cast("long")
    in_object = Window.partitionBy("file_id").orderBy("line_no")  # at most one object's records
    return records.select("table_name", number.alias("object_no"), F.row_number().over(in_object).alias("record_no"),
                          F.col("line").alias("record"))
