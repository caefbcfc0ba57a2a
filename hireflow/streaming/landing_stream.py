"""Continuous import of landing objects as they arrive.

The stream's rows are landing lines with their object's metadata:
``file_id, file, modified_at, line_no, line``. An object that arrives empty
is announced by one row whose ``line_no`` and ``line`` are NULL, so it still
gets a report row.

Import (:func:`start_import_stream`) runs two queries. The first checks each
line by itself and appends it to a log. The second reads that log as a stream
and keeps the earliest valid line of every id in Spark's state store, combined
before the shuffle, so that an id on a third of all lines costs one row per
task. "Earlier" means arrived earlier: (modified_at, path, line_no). A
micro-batch never reads what earlier ones wrote. The tables, rejects, load
report and quarterly counts are read from the log and the latest state of each
id; they depend neither on how arrivals are grouped into micro-batches nor on
the order in which objects are processed.

A restart from the checkpoints repeats nothing: the log is written by Spark's
exactly-once file sink, and changed ids go to a partition named by the batch
id, which a replayed micro-batch rewrites.

Dedup and watermarked counts use the state store in the same way; their sinks
keep every update and the result is the latest value per key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from hireflow.functions.csvtext import clean_line, is_data_line
from hireflow.functions.datetimes import add_hire_ts
from hireflow.operators.validation import TableCheck, checked_lines, field_values, row_reason, typed_values
from hireflow.plans.importer import load_report
from hireflow.schemas import COLUMNS, HIRED_EMPLOYEES, TABLES, UNIQUE_COLUMN
from hireflow.sinks.staging import file_system
from hireflow.sources.landing import keep_data_lines, parse_lines, table_name_of

ARRIVAL_ORDER = ("modified_at", "file", "line_no")
# What the log keeps of every line: its place, its checks and the columns of all tables.
_VALUES_DDL = "name STRING, title STRING, datetime STRING, department_id INT, job_id INT"
_LOG_DDL = ("file_id BIGINT, file STRING, modified_at TIMESTAMP_NTZ, line_no BIGINT, line STRING, table_name STRING, "
            f"routed BOOLEAN, is_data BOOLEAN, reason STRING, id INT, {_VALUES_DDL}")
_FIRST_DDL = f"modified_at TIMESTAMP_NTZ, file STRING, line_no BIGINT, file_id BIGINT, line STRING, {_VALUES_DDL}"
STREAM_SCHEMA = "file_id BIGINT, file STRING, modified_at TIMESTAMP_NTZ, line_no BIGINT, line STRING"


def landing_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """A stream of landing lines from a folder that receives one Parquet file
    set per arriving object."""
    return (spark.readStream.schema(STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def _with_tables(rows: DataFrame, tables=TABLES) -> DataFrame:
    return (rows.withColumn("table_name", table_name_of(F.col("file")))
            .withColumn("routed", F.col("table_name").isin(*tables)))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows under `path`; none if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def _start(writer: DataStreamWriter, spark: SparkSession, trigger: dict | None) -> StreamingQuery:
    """Starts a query whose state has at most one partition per core.

    Every micro-batch opens and commits each partition of the state, however few rows it brings, and adaptive
    execution can't merge them. The number is kept in the checkpoint, so a restart doesn't change it.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        return (writer.trigger(**trigger) if trigger else writer).start()
    finally:
        spark.conf.set(setting, before)


def logged_lines(rows: DataFrame, tables=TABLES) -> DataFrame:
    """Every row of a landing stream with the outcome of the checks that need no other line.

    Rows that carry no record (blank lines, unknown tables, empty objects) stay,
    without their text and with ``is_data`` false, since they tell that an object exists.
    """
    routed = _with_tables(rows, tables).withColumn("text", clean_line(F.col("line"), F.col("line_no")))
    is_data = F.coalesce(F.col("routed") & is_data_line(F.col("text")), F.lit(False))
    marked = (routed.withColumn("is_data", is_data).withColumn("text", F.when(F.col("is_data"), F.col("text")))
              .withColumn("line", F.when(F.col("is_data"), F.col("line"))))
    # Fields bind by the line's own table, whichever tables the stream imports.
    typed = typed_values(field_values(parse_lines(marked), TABLES), TABLES)
    checked = typed.withColumn("reason", F.when(F.col("is_data"), row_reason(TABLES)))
    return checked.select(*[c.split()[0] for c in _LOG_DDL.split(", ")])


def first_lines(log: DataFrame) -> DataFrame:
    """The earliest valid line of every id of every table (``first``), and how many lines have the id."""
    # Only names and titles that are taken need their line again, as rejects.
    line = F.when(F.col("table_name").isin(*[t for t in TABLES if UNIQUE_COLUMN[t]]), F.col("line"))
    columns = [c.split()[0] for c in _FIRST_DDL.split(", ")]
    return (log.where("is_data AND reason IS NULL").withColumn("line", line).groupBy("table_name", "id")
            .agg(F.min(F.struct(*columns)).alias("first"), F.count(F.lit(1)).alias("copies")))


class ImportStream:
    """What a streaming import has written under `root`: ``lines`` and ``first_lines``."""

    def __init__(self, root: str, tables=TABLES):
        self.root = root.rstrip("/")
        self.tables = tuple(tables)
        self.lines_path, self.firsts_path = f"{self.root}/lines", f"{self.root}/first_lines"

    def keep_first_lines(self, changed: DataFrame, batch_id: int) -> None:
        """Writes the ids that one micro-batch had lines of."""
        _write_partition(changed, self.firsts_path, batch_id)

    def _check(self, spark: SparkSession, table: str) -> TableCheck:
        lines = _read(spark, self.lines_path, _LOG_DDL).where((F.col("table_name") == table) & F.col("is_data"))
        firsts = _read(spark, self.firsts_path, f"table_name STRING, id INT, first STRUCT<{_FIRST_DDL}>, copies BIGINT")
        latest = (firsts.where(F.col("table_name") == table).groupBy("id")
                  .agg(F.min("first").alias("first"), F.max("copies").alias("_copies"))
                  .select("id", "first.*", "_copies")
                  .select(*COLUMNS[table], *ARRIVAL_ORDER, "file_id", "line", "_copies"))
        return TableCheck(lines, table, ARRIVAL_ORDER, materialize=False, key_winners=latest)

    def kept(self, spark: SparkSession, table: str = HIRED_EMPLOYEES) -> DataFrame:
        """The table as loaded so far; empty before its first object arrives."""
        return self._check(spark, table).table_rows()

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Lines of all tables that are not loaded, with the reason."""
        parts = [self._check(spark, table).rejects() for table in self.tables]
        result = parts[0]
        for part in parts[1:]:
            result = result.unionByName(part)
        return result

    def quarter_counts(self, spark: SparkSession) -> DataFrame:
        """Kept hires per (year, quarter) of a readable hire time."""
        timed = add_hire_ts(self.kept(spark), name="_ts").where(F.col("_ts").isNotNull())
        return timed.groupBy(F.year("_ts").alias("year"), F.quarter("_ts").alias("quarter")).agg(
            F.count(F.lit(1)).alias("hires"))

    def report(self, spark: SparkSession) -> DataFrame:
        """One row per object that has arrived, as the full import reports it."""
        log = _read(spark, self.lines_path, _LOG_DDL)
        objects = log.select("file_id", F.col("file").alias("path"), "table_name", "routed").distinct()
        return load_report(objects, log.where("is_data"), {t: self._check(spark, t) for t in self.tables})


@dataclass
class ImportQueries:
    """The two running queries of a streaming import, used like one."""

    lines: StreamingQuery
    firsts: StreamingQuery

    def log_all_available(self) -> None:
        """Waits until all lines that have arrived are in the log; the second query follows at its own pace."""
        self.lines.processAllAvailable()

    def processAllAvailable(self) -> None:
        self.lines.processAllAvailable()
        self.firsts.processAllAvailable()

    def awaitTermination(self) -> None:
        self.lines.awaitTermination()
        self.firsts.awaitTermination()

    def stop(self) -> None:
        self.lines.stop()
        self.firsts.stop()


def start_import_stream(stream: DataFrame, root: str, checkpoint: str,
                        tables=TABLES, trigger: dict | None = None) -> ImportQueries:
    """Starts the streaming import; outputs go under `root`."""
    spark, sink = stream.sparkSession, ImportStream(root, tables)
    fs, folder = file_system(spark, sink.lines_path)
    fs.mkdirs(folder)
    lines = (logged_lines(stream, tables).writeStream.format("parquet").option("path", sink.lines_path)
             .option("checkpointLocation", f"{checkpoint}/lines"))
    log = spark.readStream.schema(_LOG_DDL).parquet(sink.lines_path)
    firsts = (first_lines(log).writeStream.outputMode("update").foreachBatch(sink.keep_first_lines)
              .option("checkpointLocation", f"{checkpoint}/first_lines"))
    return ImportQueries(_start(lines, spark, trigger), _start(firsts, spark, trigger))


def valid_hire_rows(stream: DataFrame) -> DataFrame:
    """Hire lines passing the row-level checks, typed, from a landing stream."""
    rows = _with_tables(stream, (HIRED_EMPLOYEES,)).where("routed")
    parsed = parse_lines(keep_data_lines(rows))
    return checked_lines(parsed, HIRED_EMPLOYEES).where(F.col("reason").isNull())


def start_dedup_stream(stream: DataFrame, root: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Distinct hire records (NULL equal to NULL) with first arrival and copies,
    kept in the state store and emitted as they change."""
    keys = ["id", "name", "datetime", "department_id", "job_id"]
    agg = (valid_hire_rows(stream).groupBy(*keys)
           .agg(F.min("modified_at").alias("first_seen"), F.count(F.lit(1)).alias("copies")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        _write_partition(batch, root, batch_id)

    writer = (agg.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, stream.sparkSession, trigger)


def dedup_result(spark: SparkSession, root: str) -> DataFrame:
    keys = ["id", "name", "datetime", "department_id", "job_id"]
    updates = spark.read.parquet(root)
    cond = [F.col(k) for k in keys]
    return updates.groupBy(*cond).agg(F.min("first_seen").alias("first_seen"),
                                      F.max("copies").alias("copies"))


def start_watermarked_counts(stream: DataFrame, root: str, checkpoint: str,
                             lateness: str = "45 days",
                             trigger: dict | None = None) -> StreamingQuery:
    """Hires per department and hire day; a hire whose time is more than
    `lateness` behind the latest hire time seen is dropped as too late.

    Watermarks need a zone-aware timestamp, so the wall-clock hire time is
    read as if it were UTC; days are then UTC days, which equal the written
    calendar days whatever the session time zone.
    """
    timed = add_hire_ts(valid_hire_rows(stream)).where(F.col("hire_ts").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    event = F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("hire_ts")))
    counts = (timed.withColumn("event_time", event).withWatermark("event_time", lateness)
              .groupBy("department_id", F.window("event_time", "1 day").alias("day"))
              .agg(F.count(F.lit(1)).alias("hires")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        day = F.date_from_unix_date(F.floor(F.unix_micros(F.col("day.start")) / 86_400_000_000)
                                    .cast("int"))
        out = batch.select("department_id", day.alias("hire_date"), "hires")
        _write_partition(out, root, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    return _start(writer, stream.sparkSession, trigger)


def watermarked_counts_result(spark: SparkSession, root: str) -> DataFrame:
    updates = spark.read.parquet(root)
    return updates.groupBy("department_id", "hire_date").agg(F.max("hires").alias("hires"))
