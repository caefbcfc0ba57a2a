"""The landing bucket: CSV objects and their lines.

The bucket is described by two DataFrames, as a listing and a line reader
produce them:

* ``files``: ``file_id, path, size_bytes, modified_at`` — one row per object.
* ``lines``: ``file_id, line_no, line`` — one row per physical line, 1-based.

:func:`bucket_from_folder` builds both from a real folder or object store;
everything else works on the two frames, so the same plans run on a listing
table, a folder of files or a stream of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireflow.functions.csvtext import clean_line, csv_fields, is_data_line
from hireflow.functions.evaluate import evaluate_once
from hireflow.schemas import TABLES


def csv_objects(files: DataFrame) -> DataFrame:
    """Objects an import considers: paths ending in '.csv', case-sensitive.

    Empty objects and objects under folders starting with '_' or '.' are kept.
    """
    return (files.where(F.col("path").endswith(".csv"))
            .select("file_id", "path", "size_bytes", "modified_at"))


def table_name_of(path: F.Column) -> F.Column:
    """Last '/' segment of a path with every '.csv' removed ('jobs.csv.csv' -> 'jobs')."""
    return F.replace(F.substring_index(path, "/", -1), F.lit(".csv"), F.lit(""))


def route_objects(files: DataFrame, tables=TABLES) -> DataFrame:
    """CSV objects with their target table; `routed` is false for unknown names."""
    return (csv_objects(files)
            .withColumn("table_name", table_name_of(F.col("path")))
            .withColumn("routed", F.col("table_name").isin(*tables)))


def data_lines(files: DataFrame, lines: DataFrame, tables=TABLES,
               routed_only: bool = True) -> DataFrame:
    """Lines that carry a row: ``file, file_id, line_no, table_name, modified_at,
    line`` (raw text) and ``text`` (without BOM and trailing CR).

    Blank and white-space-only lines are skipped. With ``routed_only=False``
    lines of objects whose name matches no table are kept too.
    """
    objects = route_objects(files, tables)
    if routed_only:
        objects = objects.where("routed")
    objects = objects.select("file_id", F.col("path").alias("file"), "table_name", "modified_at")
    # The object listing is small next to the lines; the planner broadcasts it
    # when its measured size is under the broadcast threshold, else shuffles.
    return keep_data_lines(lines.join(objects, "file_id"))


def keep_data_lines(rows: DataFrame) -> DataFrame:
    """Rows with ``file, file_id, line_no, table_name, modified_at, line``:
    adds the cleaned ``text`` and drops blank lines (and rows without a line)."""
    text = clean_line(F.col("line"), F.col("line_no"))
    return (rows.where(F.col("line").isNotNull()).withColumn("text", text)
            .where(is_data_line(F.col("text")))
            .select("file", "file_id", "line_no", "table_name", "modified_at", "line", "text"))


def parse_lines(data: DataFrame) -> DataFrame:
    """Adds ``fields`` (ARRAY<STRING>) and ``field_count`` to data lines."""
    parsed = evaluate_once(data, fields=csv_fields(F.col("text")))
    return parsed.withColumn("field_count", F.size("fields"))


def line_ranks(data: DataFrame, block_lines: int = 1 << 20) -> DataFrame:
    """Adds ``rank``: 0-based position of each data line within its object,
    in line_no order.

    A window over a whole object would put a large object on one task, so
    lines are cut into blocks of `block_lines` line numbers: blocks are counted,
    a running sum over the (small) block counts gives each block's offset,
    and rows are numbered within blocks only. The result does not depend on
    how the objects were split for reading.
    """
    blocked = data.withColumn("_block", F.floor(F.col("line_no") / F.lit(block_lines)))
    counts = blocked.groupBy("file_id", "_block").agg(F.count(F.lit(1)).alias("_n"))
    by_block = Window.partitionBy("file_id").orderBy("_block")
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    ).select("file_id", "_block", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy("file_id", "_block").orderBy("line_no")
    return (blocked.join(offsets, ["file_id", "_block"])
            .withColumn("rank", F.col("_offset") + F.row_number().over(in_block) - 1)
            .drop("_block", "_offset"))


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """``path, size_bytes, modified_at`` of every object under `root`.

    Uses the Hadoop file system listing, which — unlike Spark's file
    sources — keeps empty objects and names starting with '_' or '.'. Only
    metadata is read, as any object-store listing does.
    """
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = fs.listFiles(hadoop_path, True)
    rows = []
    while found.hasNext():
        status = found.next()
        rows.append((status.getPath().toString(), int(status.getLen()),
                     int(status.getModificationTime())))
    listing = spark.createDataFrame(rows, "path STRING, size_bytes BIGINT, modified_ms BIGINT")
    # UTC wall-clock time without zone, whatever the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    modified = F.timestamp_add("MILLISECOND", F.col("modified_ms"), epoch)
    return listing.select("path", "size_bytes", modified.alias("modified_at"))


def bucket_from_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) for every object under `root` (any Hadoop file system).

    Lines are read as text from the listed paths with each line's object
    path, split on line feeds only (a carriage return stays on its line, as
    the load rules expect). Spark's text reader already drops a byte order
    mark at the start of an object, which the load rules drop too. Line
    numbers come from the per-split counting of :func:`_number_lines`, so
    they are exact however objects are split.
    """
    listing = list_objects(spark, root)
    files = listing.withColumn("file_id", F.xxhash64("path")).select(
        "file_id", "path", "size_bytes", "modified_at")
    paths = [r["path"] for r in listing.where(F.col("size_bytes") > 0).select("path").collect()]
    if not paths:
        return files, spark.createDataFrame([], "file_id BIGINT, line_no BIGINT, line STRING")
    text = (spark.read.option("lineSep", "\n").text(paths)
            .select(F.col("value").alias("line"),
                    F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_split"),
                    F.monotonically_increasing_id().alias("_seq")))
    lines = _number_lines(text).join(
        files.select("file_id", F.col("path").alias("_path")), "_path"
    ).select("file_id", "line_no", "line")
    return files, lines


def _number_lines(text: DataFrame) -> DataFrame:
    """1-based line numbers per file from (split start, position in split)."""
    staged = text.withColumn("_path", F.expr("url_decode(replace(_path, '+', '%2B'))"))
    counts = staged.groupBy("_path", "_split").agg(F.count(F.lit(1)).alias("_n"))
    by_split = Window.partitionBy("_path").orderBy("_split")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(by_split.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).drop("_n")
    in_split = Window.partitionBy("_path", "_split").orderBy("_seq")
    return (staged.join(offsets, ["_path", "_split"])
            .withColumn("line_no", F.col("_offset") + F.row_number().over(in_split))
            .select("_path", "line_no", "line"))
