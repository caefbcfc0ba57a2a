"""Withdrawing an object changes what two full imports, with and without it, differ in."""

from __future__ import annotations

import datetime

import pytest

from hireflow.plans.withdrawals import withdrawal_impact
from hireflow.runs import run_delivery_withdrawal_impact
from hireflow.schemas import LANDING_FILES_DDL, LANDING_LINES_DDL
from tests import bruteforce as bf

# Objects made up for the test: names move between ids, and ids between names, when one is withdrawn.
OBJECTS = {
    "a/departments.csv": ["1,Sales", "2,Legal", "3,"],
    "b/departments.csv": ["4,Sales", "1,Legal", "3,Ops", "5,Ops"],
    "c/departments.csv": ["6,Legal", "5,IT", "2,Sales", "7,Ops"],
    "d/departments.csv": [],
    "a/jobs.csv": ["1,Cook", "1,Baker"],
    "b/jobs.csv": ["2,Baker", "3,Cook", "x,Clerk"],
    "a/hired_employees.csv": ["1,Ann,2021-01-01T00:00:00Z,1,1", "2,Bo,,1,1", "2,Bo,,1,2"],
    "b/hired_employees.csv": ["1,Ann,2021-01-01T00:00:00Z,1,1", "2,Bo,,,1", "3,Cy,,1,1"],
    "b/other.csv": ["1,Sales"],
}
FILES = [(i, path, 1, datetime.datetime(2024, 1, 1)) for i, path in enumerate(OBJECTS)]
LINES = [(i, n, line) for i, own in enumerate(OBJECTS.values()) for n, line in enumerate(own, 1)]


def impact(files, lines) -> set[tuple]:
    """Imports everything once without each object."""
    def rows(kept):
        tables, _ = bf.import_tables(kept, [x for x in lines if x[0] in {f[0] for f in kept}])
        return {t: {v["id"]: v for _, _, v in found} for t, found in tables.items()}

    full, found = rows(files), set()
    for file in files:
        table = bf.table_of(file[1])
        if not file[1].endswith(".csv") or table not in full:
            continue
        old, new = full[table], rows([f for f in files if f is not file])[table]
        changed = sum(old[i] != new[i] for i in old.keys() & new.keys())
        found.add((file[0], file[1], table, len(old.keys() - new.keys()), len(new.keys() - old.keys()), changed))
    return found


def test_names_and_ids_that_others_take_over(spark):
    found = withdrawal_impact(spark.createDataFrame(FILES, LANDING_FILES_DDL), spark.createDataFrame(LINES, LANDING_LINES_DDL))
    want = impact(FILES, LINES)
    assert {tuple(r) for r in found.collect()} == want
    assert any(r[4] for r in want) and any(r[5] for r in want)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_buckets(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert {tuple(r) for r in run_delivery_withdrawal_impact(spark, folder).collect()} == impact(*bf.load_bucket(folder))
