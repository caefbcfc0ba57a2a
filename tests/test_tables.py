"""Writing tables side by side, and the load rules' edge cases."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from hireflow import runs
from hireflow.functions.csvtext import csv_fields, int32_of
from hireflow.operators.components import connected_components
from hireflow.sinks.tables import overwrite_table
from hireflow.sources.landing import bucket_from_folder


@pytest.mark.parametrize("text, value", [
    ("7.00000000001", None), ("0.00000000001", None), ("1e3", 1000), ("15e-1", None), ("150e-1", 15), ("7.0", 7),
    ("\x018", None), (" 8 ", 8), ("-2147483648", -2147483648), ("2147483648", None), ("0e99999999999", 0), ("5e99999999999", None),
    ("+0012", 12), ("1e400", None), ("100e-2", 1), ("abc", None)])
def test_whole_numbers(spark, text, value):
    frame = spark.createDataFrame([(text,)], "t string")
    assert frame.select(int32_of(F.col("t"))).first()[0] == value


@pytest.mark.parametrize("line, fields", [
    ('"abc"x,1', ["abcx", "1"]), ('a,"b,""c""",', ["a", 'b,"c"', ""]), ('"' + "x," * 40_000 + '",2', ["x," * 40_000, "2"])])
def test_quoted_fields(spark, line, fields):
    assert spark.createDataFrame([(line,)], "t string").select(csv_fields(F.col("t"))).first()[0] == fields


def test_writers_keep_their_own_rows(spark):
    def write(i):
        return [r.id for r in overwrite_table(spark.range(i, i + 1), "side_by_side", "numbers").collect()]

    overwrite_table(spark.range(1), "side_by_side", "numbers")
    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(write, range(8))) == [[i] for i in range(8)]


def test_imports_run_together(spark, odd):
    jobs = [runs.run_import_departments, runs.run_import_jobs, runs.run_import_tables]
    alone = [job(spark, odd) for job in jobs]
    with ThreadPoolExecutor(3) as pool:
        together = list(pool.map(lambda job: job(spark, odd), jobs))
    runs.run_upsert_landing_hires(spark, odd)
    for one, other in zip(alone, together, strict=True):
        assert one.count() == other.count() > 0 and one.exceptAll(other).isEmpty()


def test_object_names_with_signs(spark, tmp_path):
    for name in ("a+b", "a b", "a%20b"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "jobs.csv").write_text("1,x\n2,y\n")
    files, lines = bucket_from_folder(spark, str(tmp_path))
    assert files.count() == 3 and lines.count() == 6
    report = runs.run_import_folder(spark, str(tmp_path), "from_folder").collect()
    assert sorted((r.status, r.rows_loaded) for r in report) == [("failed", 0), ("failed", 0), ("loaded", 2)]


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(900, 901)], chain.schema))).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}
