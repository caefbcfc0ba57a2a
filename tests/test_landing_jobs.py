"""Landing-bucket jobs checked against the plain-Python model."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from hireflow import runs
from tests import bruteforce as bf


@pytest.fixture(scope="module", params=["sf001", "odd"])
def bucket(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, bf.load_bucket(folder)


def test_duplicate_lines(spark, bucket):
    folder, (files, lines) = bucket
    groups = defaultdict(list)
    for path, _, _, _, _, text in bf.data_lines(files, lines, ("hired_employees",)):
        groups[text].append(path)
    want = {(t, len(p), len(set(p)), min(p)) for t, p in groups.items() if len(p) >= 2}
    got = {tuple(r) for r in runs.run_landing_duplicate_lines(spark, folder).collect()}
    assert got == want


def test_inventory(spark, bucket):
    folder, (files, lines) = bucket
    data = Counter()
    meta = {fid: path for fid, path, _, _ in files}
    for fid, n, line in lines:
        path = meta[fid]
        if path.endswith(".csv") and not bf.is_blank(bf.clean(line, n)):
            data[path] += 1
    want = {}
    for _, path, size, mod in files:
        if not path.endswith(".csv"):
            continue
        t = bf.table_of(path)
        o, b, d, e, lo, hi = want.get(t, (0, 0, 0, 0, mod, mod))
        want[t] = (o + 1, b + size, d + data[path], e + (size == 0), min(lo, mod), max(hi, mod))
    got = {r.table_name: (r.objects, r.bytes, r.data_lines, r.empty_objects, r.first_arrival,
                          r.last_arrival) for r in runs.run_landing_inventory_by_table(spark, folder).collect()}
    assert got == want


def test_key_checks(spark, bucket):
    folder, (files, lines) = bucket
    rows = [r for r in bf.checked(files, lines, ("hired_employees",))
            if r["field_count"] <= 5 and r["reason"] != "bad_type"]
    want, seen = set(), set()
    for r in sorted(rows, key=lambda r: (r["file"], r["line_no"])):
        i = r["values"]["id"]
        if i is None:
            want.add((r["file"], r["line_no"], None, "null_key"))
        elif i in seen:
            want.add((r["file"], r["line_no"], i, "duplicate_key"))
        else:
            seen.add(i)
    got = {tuple(r) for r in runs.run_check_hire_primary_key(spark, folder).collect()}
    assert got == want


def test_unique_name_checks(spark, bucket):
    folder, (files, lines) = bucket
    _, rejects = bf.import_tables(files, lines)
    rows = {(r["file"], r["line_no"]): r for r in bf.checked(files, lines)}
    want = {(f, n, t, rows[(f, n)]["values"]["name" if t == "departments" else "title"])
            for f, n, t, reason, _ in rejects if reason == "duplicate_value"}
    got = {tuple(r) for r in runs.run_check_unique_names(spark, folder).collect()}
    assert got == want


def test_null_tokens_and_coercion(spark, bucket):
    folder, (files, lines) = bucket
    cols = bf.COLUMNS["hired_employees"]
    text, typed = set(), set()
    for path, n, _, _, _, t in bf.data_lines(files, lines, ("hired_employees",)):
        fields = bf.split_fields(t)
        if len(fields) > 5:
            continue
        vals = [None if i >= len(fields) or fields[i] in bf.NA else fields[i] for i in range(5)]
        text.add((path, n, *vals))
        ints = [bf.to_int32(vals[cols.index(c)]) for c in ("id", "department_id", "job_id")]
        bad = not all(ok for _, ok in ints)
        typed.add((path, n, *[None if bad else v for v, _ in ints], bad))
    assert {tuple(r) for r in runs.run_normalize_null_tokens(spark, folder).collect()} == text
    assert {tuple(r) for r in runs.run_coerce_hire_types(spark, folder).collect()} == typed


def test_lag_quantiles_within_rank_bounds(spark, bucket):
    folder, _ = bucket
    from hireflow.functions import add_hire_ts
    from hireflow.plans.landing_reports import valid_hire_lines
    from pyspark.sql import functions as F
    files, lines = runs.landing(spark, folder)
    timed = add_hire_ts(valid_hire_lines(files, lines)).where("hire_ts IS NOT NULL")
    lags = defaultdict(list)
    for r in timed.select("file", F.timestamp_diff("MICROSECOND", "hire_ts", "modified_at")
                          .alias("us")).collect():
        lags[r.file].append(r.us / 86_400_000_000)
    got = runs.run_approx_late_lag_quantiles(spark, folder).collect()
    assert {r.file for r in got} == set(lags)
    for r in got:
        values = sorted(lags[r.file])
        n = len(values)
        assert r.lines == n
        for p, v in ((0.5, r.p50_lag_days), (0.9, r.p90_lag_days), (0.99, r.p99_lag_days)):
            ranks = [i + 1 for i, x in enumerate(values) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - math.ceil(p * n)) for k in ranks) <= max(1, int(0.01 * n))


def test_rejects_by_reason(spark, bucket):
    folder, (files, lines) = bucket
    _, rejects = bf.import_tables(files, lines)
    counts, objects = Counter(), defaultdict(set)
    for f, _, t, reason, _ in rejects:
        counts[(t, reason)] += 1
        objects[(t, reason)].add(f)
    want = {(t, r, n, len(objects[(t, r)])) for (t, r), n in counts.items()}
    assert {tuple(r) for r in runs.run_rejects_by_reason(spark, folder).collect()} == want
