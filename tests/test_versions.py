"""Versions of the tables, restated counts, and jobs that run side by side."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F

from hireflow import runs
from hireflow.schemas import TABLES
from hireflow.sinks.versions import NoVersion, publish, read_version, versions
from tests import bruteforce as bf
from tests.test_properties import python_hire_ts


def test_failed_write_leaves_all_tables_in_force(spark):
    old = {t: (spark.createDataFrame([(1, t)], "id INT, name STRING"), None) for t in TABLES}
    publish(old, "published")
    new = {t: (spark.createDataFrame([(2, t)], "id INT, name STRING"), None) for t in TABLES}
    broken = new | {TABLES[1]: (new[TABLES[1]][0].withColumn("name", F.raise_error(F.lit("made up for the test")).cast("string")), None)}
    with pytest.raises(Exception, match="made up"):
        publish(broken, "published")
    assert len(versions(spark, "published")) == 1
    for t in TABLES:
        assert [tuple(r) for r in spark.table(f"published.{t}").collect()] == [(1, t)]
    publish(new, "published")
    assert [read_version(spark, "published", n)[TABLES[0]].first().id for n in (0, 1, -1)] == [1, 2, 2]
    with pytest.raises(NoVersion):
        read_version(spark, "published", 2)


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_version_log_matches_separate_imports(spark, data, request):
    folder = request.getfixturevalue(data)
    files, lines = bf.load_bucket(folder)
    con = duckdb.connect()
    made = [{t: {r[0]: r[1:] for r in con.execute(f"SELECT {', '.join(bf.COLUMNS[t])} FROM '{folder}/{t}.parquet'").fetchall()} for t in TABLES}]
    routed = [f for f in files if f[1].endswith(".csv") and bf.table_of(f[1]) in TABLES]
    years = sorted({f[3].year for f in routed})
    for year in years:
        tables, _ = bf.import_tables([f for f in files if f[3].year <= year], lines)
        made.append({t: {v["id"]: tuple(v[c] for c in bf.COLUMNS[t][1:]) for _, _, v in rows} for t, rows in tables.items()})
    expected = Counter()
    for n, (tables, before) in enumerate(zip(made, [made[0], *made], strict=False)):
        for t in TABLES:
            new, old = tables[t], before[t]
            expected[(n, t, dt.date(years[n - 1], 12, 31) if n else None, len(new), len(new.keys() - old.keys()), len(old.keys() - new.keys()),
                      sum(new[i] != old[i] for i in new.keys() & old.keys()))] += 1
    assert Counter(map(tuple, runs.run_refresh_version_log(spark, folder).collect())) == expected


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_restatements_match_recounts(spark, data, request):
    folder = request.getfixturevalue(data)
    files, lines = bf.load_bucket(folder)
    rows = [r for r in bf.checked(files, lines, ("hired_employees",)) if r["reason"] is None]
    rows.sort(key=lambda r: (r["modified_at"], r["file"].encode(), r["line_no"]))
    expected, before, standing = Counter(), Counter(), {}
    for month in sorted({r["modified_at"].date().replace(day=1) for r in rows}):
        standing |= {r["values"]["id"]: r["values"] for r in rows if r["modified_at"].date().replace(day=1) == month}
        now = Counter()
        for v in standing.values():
            if ts := python_hire_ts(v["datetime"]):
                now[v["department_id"], ts.year, (ts.month + 2) // 3] += 1
        expected.update((month, *g, before[g], now[g]) for g in {*before, *now} if before[g] != now[g])
        before = now
    assert Counter(map(tuple, runs.run_quarterly_count_restatements(spark, folder).collect())) == expected


@pytest.mark.parametrize("job", [runs.run_read_table, runs.run_store_hires_by_year, runs.run_export_table_json, runs.run_export_hires_by_quarter_json])
def test_jobs_run_side_by_side(spark, odd, job):
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda _: Counter(map(tuple, job(spark, odd).collect())), range(4)))
    assert results[0] and all(r == results[0] for r in results)
