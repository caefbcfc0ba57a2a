"""A history merged delivery by delivery equals one built from the whole bucket."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from hireflow import runs
from hireflow.plans.history import hire_version_history
from hireflow.plans.history_store import merge_deliveries, read_history
from hireflow.sinks.versions import read_record, records


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_deliveries_in_turn_equal_one_run(spark, odd, tmp_path):
    files, lines = runs.landing(spark, odd)
    whole, root = rows(hire_version_history(files, lines)), str(tmp_path)
    assert read_history(spark, root).isEmpty()
    times = [r[0] for r in files.where("path LIKE '%/hired_employees.csv'").select("modified_at").distinct().orderBy("modified_at").collect()]
    for until in (times[len(times) // 3], times[-2], times[-1]):
        known = files.where(F.col("modified_at") <= F.lit(until))
        assert rows(merge_deliveries(known, lines, root, 8)) == rows(hire_version_history(known, lines))
    made = len(records(spark, f"{root}/records"))
    assert made == 3 and rows(merge_deliveries(files, lines, root, 8)) == whole
    # An object that is gone again: what it brought goes too.
    fewer = files.where(F.col("modified_at") != F.lit(times[0]))
    assert rows(merge_deliveries(fewer, lines, root, 8)) == rows(hire_version_history(fewer, lines))


def test_only_touched_buckets_are_written(spark, tmp_path):
    files = [(i, f"{i}/hired_employees.csv", 0, f"2024-01-0{i + 1}") for i in range(2)]
    lines = [(0, n, f"{n},a,,1,1") for n in range(1, 200)] + [(1, 1, "7,b,,1,1")]
    listing = spark.createDataFrame(files, "file_id BIGINT, path STRING, size_bytes BIGINT, modified_at STRING").withColumn(
        "modified_at", F.col("modified_at").cast("timestamp_ntz"))
    text = spark.createDataFrame(lines, "file_id BIGINT, line_no BIGINT, line STRING")
    for n in (1, 2):
        found = merge_deliveries(listing.where(f"file_id < {n}"), text, str(tmp_path), 8)
    assert found.count() == 200 and found.where("id = 7").count() == 2
    first, second = (read_record(spark, x)["buckets"] for x in records(spark, f"{tmp_path}/records"))
    assert len(first) == 8 and sum(first[b] != second[b] for b in first) == 1
    assert len(list(Path(tmp_path).glob("*/versions/bucket=*"))) == 9
