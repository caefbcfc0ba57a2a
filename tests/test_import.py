"""The import jobs agree with a plain-Python model of the load rules."""

from __future__ import annotations

from collections import Counter

import pytest

from hireflow import runs
from hireflow.operators.validation import TableCheck, checked_lines
from hireflow.plans import importer, landing_reports
from hireflow.sources.landing import data_lines, parse_lines
from tests import bruteforce as bf

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    files, lines = runs.landing(spark, folder)
    return folder, files, lines, bf.load_bucket(folder)


def _values(rows, cols):
    return Counter(tuple(v[c] for c in cols) for _, _, v in rows)


def test_tables_match_model(case):
    _, files, lines, (bf_files, bf_lines) = case
    want, _ = bf.import_tables(bf_files, bf_lines)
    plan = importer.plan_import(files, lines, materialize=True)
    for table, cols in bf.COLUMNS.items():
        got = Counter(tuple(r) for r in plan.table(table).collect())
        assert got == _values(want[table], cols), table


def test_rejects_match_model(case):
    _, files, lines, (bf_files, bf_lines) = case
    _, want = bf.import_tables(bf_files, bf_lines)
    got = importer.plan_import(files, lines).rejects().collect()
    assert Counter(tuple(r) for r in got) == Counter(want)


def test_report_matches_model_and_counts_add_up(case):
    _, files, lines, (bf_files, bf_lines) = case
    plan = importer.plan_import(files, lines, materialize=True)
    report = [tuple(r) for r in plan.report().collect()]
    assert Counter(report) == Counter(bf.load_report(bf_files, bf_lines))
    loaded = {t: plan.table(t).count() for t in bf.COLUMNS}
    for table, n in loaded.items():
        assert sum(r[4] for r in report if r[1] == table) == n
    rejected = plan.rejects().count()
    assert sum(r[3] for r in report) == sum(loaded.values()) + rejected


def test_parse_matches_model(case):
    _, files, lines, (bf_files, bf_lines) = case
    got = Counter((r.file, r.line_no, r.table_name, r.field_count, tuple(r.fields))
                  for r in landing_reports.parse_landing_csv(files, lines).collect())
    want = Counter((p, n, t, len(bf.split_fields(x)), tuple(bf.split_fields(x)))
                   for p, n, t, _, _, x in bf.data_lines(bf_files, bf_lines))
    assert got == want


def test_arrival_order_import_matches_model(case):
    _, files, lines, (bf_files, bf_lines) = case
    want, _ = bf.import_tables(bf_files, bf_lines, order=("modified_at", "file", "line_no"))
    parsed = parse_lines(data_lines(files, lines, tables=("hired_employees",)))
    check = TableCheck(checked_lines(parsed, "hired_employees"), "hired_employees",
                       ("modified_at", "file", "line_no"))
    got = Counter(tuple(r) for r in check.table_rows().collect())
    assert got == _values(want["hired_employees"], bf.COLUMNS["hired_employees"])


def test_batches_follow_data_line_order(case):
    _, files, lines, (bf_files, bf_lines) = case
    got = {(r.file, r.line_no): (r.batch, r.row_in_batch)
           for r in landing_reports.assign_load_batches(files, lines).collect()}
    ranks = {}
    for path, line_no, *_ in sorted(bf.data_lines(bf_files, bf_lines), key=lambda x: (x[0], x[1])):
        k = ranks.get(path, 0)
        ranks[path] = k + 1
        assert got[(path, line_no)] == (k // 1000 + 1, k % 1000 + 1)
    assert len(got) == sum(ranks.values())


def test_keep_prefix_is_prefix_of_full_import(case):
    _, files, lines, (bf_files, bf_lines) = case
    result = importer.import_hires_keep_prefix(files, lines)
    full = {r.id for r in importer.plan_import(files, lines).table("hired_employees").collect()}
    kept = {r.id for r in result.rows.collect()}
    assert kept <= full
    if result.failed_file is None:
        assert kept == full
