"""Jobs without a reference SQL, checked against brute force or their bounds."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest

from hireflow import runs
from hireflow.plans import history, importer
from hireflow.sources.tables import TableNotFound, read_table
from tests import bruteforce as bf
from tests.compare import duck


@pytest.fixture(scope="module")
def hires_pd(sf001):
    return duck(sf001).execute("SELECT * FROM hired_employees").df()


def _norm_name(s):
    return " ".join(s.split()).lower()


def test_entity_resolution_matches_union_find(spark, sf001):
    con = duck(sf001)
    from hireflow.plans import reference_sql as ref
    rows = con.execute(ref._with(
        "SELECT id, name, CAST(hire_ts AS DATE) AS d, department_id, job_id FROM timed "
        "WHERE name IS NOT NULL")).fetchall()
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    firsts = {}
    for i, name, d, dep, job in rows:
        keys = []
        if d is not None:
            keys.append(("d", _norm_name(name), d))
        if dep is not None and job is not None:
            keys.append(("j", _norm_name(name), dep, job))
        for k in keys:
            if k in firsts:
                union(i, firsts[k])
            else:
                firsts[k] = i
    comps = defaultdict(list)
    for i in parent:
        comps[find(i)].append(i)
    want = {(i, min(m), len(m)) for m in comps.values() if len(m) >= 2 for i in m}
    got = {tuple(r) for r in runs.run_hire_entity_resolution(spark, sf001).collect()}
    assert got == want


def test_distinct_name_estimates_within_bounds(spark, sf001):
    exact = dict(duck(sf001).execute(
        "SELECT h.department_id, count(DISTINCT trim(h.name)) FROM hired_employees h "
        "JOIN departments d ON h.department_id = d.id WHERE h.name IS NOT NULL GROUP BY 1").fetchall())
    got = dict(runs.run_approx_distinct_names_per_department(spark, sf001).collect())
    assert set(got) == set(exact)
    for dep, n in exact.items():
        if n < 100:
            assert got[dep] == n
        assert abs(got[dep] - n) <= 0.05 * n


def test_median_hire_times_within_rank_bounds(spark, sf001):
    from hireflow.plans import reference_sql as ref
    rows = duck(sf001).execute(ref._with(
        "SELECT h.department_id, h.hire_ts FROM timed h JOIN departments d "
        "ON h.department_id = d.id WHERE h.hire_year = 2021")).fetchall()
    per = defaultdict(list)
    for dep, ts in rows:
        per[dep].append(ts)
    got = runs.run_approx_median_hire_time_per_department(spark, sf001).collect()
    assert {r.department_id for r in got} == set(per)
    for r in got:
        values = sorted(per[r.department_id])
        n = len(values)
        assert r.hires == n
        for p, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(p * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_stratified_sample_sizes_and_repeatability(spark, sf001):
    first = runs.run_stratified_hire_sample(spark, sf001).collect()
    second = runs.run_stratified_hire_sample(spark, sf001).collect()
    assert sorted(first) == sorted(second)
    sizes = dict(duck(sf001).execute(
        "SELECT h.department_id, count(*) FROM hired_employees h JOIN departments d "
        "ON h.department_id = d.id GROUP BY 1").fetchall())
    per = Counter(r.department_id for r in first)
    assert len({r.id for r in first}) == len(first)
    for dep, n in sizes.items():
        assert per[dep] == min(100, n)
    assert all(r.stratum_size == sizes[r.department_id] for r in first)


def test_upsert_keeps_newest_version(spark, sf001):
    files, lines = bf.load_bucket(sf001)
    rows = [r for r in bf.checked(files, lines, ("hired_employees",)) if r["reason"] is None]
    newest = {}
    for r in sorted(rows, key=lambda r: (r["modified_at"], r["file"], r["line_no"])):
        newest[r["values"]["id"]] = r["values"]
    table = duck(sf001).execute("SELECT id, name, datetime, department_id, job_id "
                                "FROM hired_employees").fetchall()
    want = {t[0]: (*t[1:], "table") for t in table}
    for i, v in newest.items():
        want[i] = (v["name"], v["datetime"], v["department_id"], v["job_id"], "landing")
    got = {r.id: tuple(r)[1:] for r in runs.run_upsert_landing_hires(spark, sf001).collect()}
    assert got == want


def test_version_history_matches_brute_force(spark, odd):
    files, lines = bf.load_bucket(odd)
    rows = [r for r in bf.checked(files, lines, ("hired_employees",)) if r["reason"] is None]
    cols = ("name", "datetime", "department_id", "job_id")
    by_id = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["modified_at"], r["file"], r["line_no"])):
        by_id[r["values"]["id"]].append(r)
    want = set()
    for i, rs in by_id.items():
        versions = []
        for r in rs:
            vals = tuple(r["values"][c] for c in cols)
            if not versions or versions[-1][0] != vals:
                versions.append((vals, r["modified_at"]))
        for k, (vals, start) in enumerate(versions):
            end = versions[k + 1][1] if k + 1 < len(versions) else None
            want.add((i, k + 1, *vals, start, end, end is None))
    got = {tuple(r) for r in runs.run_hire_version_history(spark, odd).collect()}
    assert got == want


def test_diff_reports_every_changed_id(spark, sf001):
    files, lines = runs.landing(spark, sf001)
    new = importer.plan_import(files, lines).table("hired_employees")
    old = spark.read.parquet(f"{sf001}/hired_employees.parquet")
    diff = {r.id: (r.change, list(r.changed_columns)) for r in history.diff_hires(new, old).collect()}
    n = {r.id: tuple(r)[1:] for r in new.collect()}
    o = {r.id: tuple(r)[1:] for r in old.collect()}
    cols = ["name", "datetime", "department_id", "job_id"]
    for i in set(n) | set(o):
        if i not in o:
            assert diff[i] == ("added", [])
        elif i not in n:
            assert diff[i] == ("removed", [])
        elif n[i] != o[i]:
            assert diff[i] == ("changed", [c for c, a, b in zip(cols, n[i], o[i]) if a != b])
        else:
            assert i not in diff


def test_export_table_json_round_trips(spark, odd):
    records = runs.run_export_table_json(spark, odd).collect()
    parsed = [json.loads(r.record) for r in records]
    assert all(list(p) == ["id", "name", "datetime", "department_id", "job_id"] for p in parsed)
    table = duck(odd).execute("SELECT * FROM hired_employees").fetchall()
    assert Counter(tuple(p.values()) for p in parsed) == Counter(table)


def test_ordered_json_export_follows_report_order(spark, sf001):
    report = [tuple(r) for r in runs.run_hires_by_quarter(spark, sf001).collect()]
    records = sorted(runs.run_export_hires_by_quarter_json(spark, sf001).collect())
    assert [r.position for r in records] == list(range(1, len(report) + 1))
    assert [tuple(json.loads(r.record).values()) for r in records] == report


def test_read_table_requires_exact_name(spark, sf001):
    rows = runs.run_read_table(spark, sf001)
    assert rows.count() == duck(sf001).execute("SELECT count(*) FROM hired_employees").fetchone()[0]
    spark.range(1).createOrReplaceTempView("temp_hires")
    for bad in ("HIRED_EMPLOYEES", "temp_hires", "parquet.`/tmp`", "nope", "hiring_source.jobs"):
        with pytest.raises(TableNotFound, match="not found"):
            read_table(spark, bad, runs.source_database(sf001))


def test_late_lines_match_brute_force(spark, sf001):
    from datetime import timedelta
    got = {(r.file, r.line_no): r.lag_days for r in runs.run_late_hire_lines(spark, sf001).collect()}
    files, lines = bf.load_bucket(sf001)
    from hireflow.plans import reference_sql as ref
    con = duck(sf001)
    rows = [r for r in bf.checked(files, lines, ("hired_employees",)) if r["reason"] is None]
    texts = sorted({r["values"]["datetime"] for r in rows if r["values"]["datetime"] is not None})
    con.execute("CREATE TABLE t AS SELECT unnest(?::VARCHAR[]) AS datetime", [texts])
    parsed = dict(con.execute(ref.HIRE_TIMES_CTE.join(["WITH ", ""]).replace(
        "FROM hired_employees", "FROM t") + " SELECT datetime, hire_ts FROM hire_times").fetchall())
    want = {}
    for r in rows:
        ts = parsed.get(r["values"]["datetime"])
        if ts is None:
            continue
        lag = r["modified_at"] - ts
        if lag > timedelta(days=45):
            want[(r["file"], r["line_no"])] = lag.days
    assert got == want


def test_history_merge_equals_history_of_all_deliveries(spark, odd):
    files, lines = runs.landing(spark, odd)
    times = sorted(r.modified_at for r in files.select("modified_at").collect())
    cut = times[len(times) // 2]
    early, late = files.where(files.modified_at <= cut), files.where(files.modified_at > cut)
    merged = history.merge_history(history.hire_version_history(early, lines),
                                   history.hire_version_history(late, lines))
    whole = history.hire_version_history(files, lines)
    assert Counter(tuple(r) for r in merged.collect()) == Counter(tuple(r) for r in whole.collect())


def test_batch_partitions_hold_consecutive_batches_of_at_most_1000(spark, sf001):
    from pyspark.sql import functions as F
    from hireflow.sinks.exports import batch_partitions
    hires = spark.read.parquet(f"{sf001}/hired_employees.parquet")
    laid = batch_partitions(hires, 1000, "id").withColumn("_p", F.spark_partition_id())
    parts = defaultdict(list)
    for r in laid.select("_p", "id").collect():
        parts[r._p].append(r.id)
    ids = sorted(r.id for r in hires.select("id").collect())
    assert sorted(i for p in parts.values() for i in p) == ids
    expected = [ids[k:k + 1000] for k in range(0, len(ids), 1000)]
    assert sorted(sorted(p) for p in parts.values()) == expected


def test_cluster_profiles_cover_hiring_departments(spark, sf001):
    first = sorted(tuple(r) for r in runs.run_cluster_department_hiring_profiles(spark, sf001).collect())
    second = sorted(tuple(r) for r in runs.run_cluster_department_hiring_profiles(spark, sf001).collect())
    assert first == second
    series_departments = {r.department_id for r in runs.run_forecast_next_quarter_hires(spark, sf001).collect()}
    assert {r[0] for r in first} == series_departments
    clusters = {r[1] for r in first}
    assert clusters == set(range(len(clusters))) and 1 <= len(clusters) <= 4
    assert all(r[3] >= 0 for r in first)


def test_refresh_and_report_equals_report_on_imported_tables(spark, odd):
    got = [tuple(r) for r in runs.run_refresh_and_report(spark, odd).collect()]
    files, lines = runs.landing(spark, odd)
    plan = importer.plan_import(files, lines)
    from hireflow.plans import reports
    want = [tuple(r) for r in reports.hires_by_quarter(
        plan.table("hired_employees"), plan.table("departments"), plan.table("jobs"), 2021).collect()]
    assert got == want
    above = spark.table("hiring.departments_above_mean").count()
    assert above >= 0


def test_resumable_import_equals_full_import(spark, odd):
    import tempfile
    from hireflow.plans import incremental
    files, lines = runs.landing(spark, odd)
    state = tempfile.mkdtemp(prefix="run-")
    left = incremental.run_incremental_import(spark, files, lines, state, objects_per_group=1,
                                              max_objects=1, newest_first=True)
    partial = incremental.incremental_table(spark, state).count()
    assert left >= 1 and partial > 0
    # A rerun over an object already finished skips it: nothing is pending.
    done = incremental.finished_objects(spark, state).select("file_id").first()["file_id"]
    again = files.where(files.file_id == done)
    assert incremental.run_incremental_import(spark, again, lines, state) == 0
    assert incremental.incremental_table(spark, state).count() == partial
    assert incremental.run_incremental_import(spark, files, lines, state, objects_per_group=2) == 0
    plan = importer.plan_import(files, lines)
    got = Counter(tuple(r) for r in incremental.incremental_table(spark, state).collect())
    assert got == Counter(tuple(r) for r in plan.table("hired_employees").collect())
    rejects = Counter(tuple(r) for r in incremental.incremental_rejects(spark, state).collect())
    want = Counter(tuple(r) for r in plan.rejects().where("table_name = 'hired_employees'").collect())
    assert rejects == want
