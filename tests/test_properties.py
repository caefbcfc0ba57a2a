"""Properties checked on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hireflow import runs
from hireflow.functions import add_hire_ts, csv_fields
from tests import bruteforce as bf
from tests.compare import spark_rows

_PATTERN = re.compile(
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$", re.ASCII)


def python_hire_ts(text):
    if text is None:
        return None
    m = _PATTERN.match(text.strip())
    if not m:
        return None
    y, mo, d, h, mi, s, frac, _ = m.groups()
    try:
        return dt.datetime(int(y), int(mo or 1), int(d or 1), int(h or 0), int(mi or 0),
                           int(s or 0), int((frac or "0")[:6].ljust(6, "0")))
    except ValueError:
        return None


def _dates():
    parts = st.tuples(st.integers(1900, 2100), st.integers(0, 13), st.integers(0, 32),
                      st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
                      st.sampled_from(["", ".5", ".123456789"]),
                      st.sampled_from(["", "Z", "+05:30", "-03:00"]),
                      st.sampled_from(["T", " ", "/"]), st.integers(0, 5), st.booleans())

    def render(p):
        y, mo, d, h, mi, s, frac, zone, sep, cut, pad = p
        text = [f"{y:04d}", f"-{mo:02d}", f"-{d:02d}", f"{sep}{h:02d}:{mi:02d}", f":{s:02d}{frac}"]
        out = "".join(text[:cut + 1]) + (zone if cut >= 0 else "")
        return f"  {out} " if pad else out
    return st.one_of(parts.map(render), st.text(max_size=12))


# Random texts here are made up for the test; some look like real hire times.
@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_dates(), min_size=1, max_size=40))
def test_hire_time_matches_python_reading(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "datetime STRING")
    got = [r.hire_ts for r in add_hire_ts(df).collect()]
    assert got == [python_hire_ts(t) for t in texts]


_FIELD = st.one_of(st.text(alphabet='ab ,"x', max_size=6),
                   st.text(alphabet='ab ,x', max_size=6).map(lambda s: '"' + s.replace('"', '""') + '"'))


# Random CSV lines made up for the test, with balanced quoting.
@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(_FIELD, min_size=1, max_size=6).map(",".join), min_size=1, max_size=30))
def test_csv_fields_match_python_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "text STRING")
    got = [r.f for r in df.select(csv_fields(F.col("text")).alias("f")).collect()]
    assert got == [bf.split_fields(x) for x in lines]


def test_reports_do_not_depend_on_session_time_zone(spark, sf001):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = spark_rows(runs.run_hires_by_quarter(spark, sf001))
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        other = spark_rows(runs.run_hires_by_quarter(spark, sf001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other


def _bucket_rows(spark, objects):
    """Landing tables from [(path, [lines])] (contents invented for the test)."""
    import datetime as _dt
    files, lines = [], []
    for i, (path, content) in enumerate(objects, start=1):
        files.append((i, path, sum(len((x + "\n").encode()) for x in content),
                      _dt.datetime(2024, 1, 1) + _dt.timedelta(minutes=(i * 7) % 5)))
        lines += [(i, n, x) for n, x in enumerate(content, start=1)]
    schema_f = "file_id BIGINT, path STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ"
    schema_l = "file_id BIGINT, line_no BIGINT, line STRING"
    return (files, lines, spark.createDataFrame(files, schema_f),
            spark.createDataFrame(lines, schema_l))


_ID = st.sampled_from(["1", "2", "3", "2.0", "1e0", " 3 ", "x", "", "NA", "4.5", "99999999999"])
_TEXT = st.sampled_from(["A", "a", "A ", "NA", "", "none", '"q, r"', '"s ""t"""', "B"])


def _line(table):
    width = {"departments": 2, "jobs": 2, "hired_employees": 5}[table]
    field = st.one_of(_ID, _TEXT)
    body = st.lists(field, min_size=1, max_size=width + 1).map(",".join)
    return st.one_of(body, body.map(lambda x: x + "\r"), st.sampled_from(["", "  ", "﻿1,A"]))


_OBJECT = st.sampled_from(["a/jobs.csv", "b/jobs.csv", "c/departments.csv", "d/hired_employees.csv",
                           "e/hired_employees.csv", "f/Jobs.csv"]).flatmap(
    lambda p: st.tuples(st.just(p), st.lists(_line(bf.table_of(p) if bf.table_of(p) in bf.COLUMNS
                                                   else "jobs"), max_size=8)))


# Buckets of made-up lines: repeated ids and names, bad ids, NA tokens, odd rows.
@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(_OBJECT, min_size=1, max_size=5, unique_by=lambda o: o[0]))
def test_import_matches_model_on_random_buckets(spark, objects):
    from collections import Counter
    from hireflow.plans import importer
    files, lines, files_df, lines_df = _bucket_rows(spark, objects)
    want_tables, want_rejects = bf.import_tables(files, lines)
    plan = importer.plan_import(files_df, lines_df)
    for table, cols in bf.COLUMNS.items():
        got = Counter(tuple(r) for r in plan.table(table).collect())
        assert got == Counter(tuple(v[c] for c in cols) for _, _, v in want_tables[table])
    assert Counter(tuple(r) for r in plan.rejects().collect()) == Counter(want_rejects)
    assert Counter(tuple(r) for r in plan.report().collect()) == Counter(bf.load_report(files, lines))
