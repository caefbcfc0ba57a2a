"""Records that span lines, and the batch-committed import, against a plain reading of whole objects."""

from __future__ import annotations

import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from hireflow import runs
from hireflow.plans.batch_import import import_in_batches, import_spanning_records
from hireflow.schemas import COLUMNS, LANDING_FILES_DDL, LANDING_LINES_DDL
from hireflow.sources.records import read_records
from tests import bruteforce as bf


def plain_import(files, lines, tables=tuple(bf.COLUMNS)):
    """Per table: [(path, file_id, first line, values, failing check)] in object order."""
    by_file = {}
    for file_id, line_no, line in sorted(lines):
        by_file.setdefault(file_id, []).append(line)
    found = {t: [] for t in tables}
    for path, file_id in sorted((p.encode(), f) for f, p, *_ in files):
        table = bf.table_of(path.decode())
        if not path.endswith(b".csv") or table not in tables or file_id not in by_file:
            continue
        for first, fields in quoted_records(by_file[file_id]) or []:
            found[table].append((path.decode(), file_id, first, fields))
    return found


def quoted_records(lines):
    """[(first line, fields)]: like the rules say, one field at a time; None if the object ends inside quotes."""
    text, at, line, records = "".join(x + "\n" for x in lines).removeprefix("﻿"), 0, 1, []
    while at < len(text):
        begin, first, fields = at, line, []
        while True:
            value = ""
            if text[at] == '"':
                at += 1
                while True:
                    end = text.find('"', at)
                    if end < 0:
                        return None
                    value += text[at:end]
                    at = end + 1
                    if text[at] != '"':
                        break
                    value, at = value + '"', at + 1
            end = min(x for x in (text.find(",", at), text.find("\n", at)) if x >= 0)
            fields.append(value + text[at:end])
            at = end + 1
            if text[end] == "\n":
                break
        line += text.count("\n", begin, at)
        if text[end - 1] == "\r" and end > begin:
            fields[-1] = fields[-1][:-1]
        if text[begin:at].strip():
            records.append((first, fields))
    return records


def judged(rows, table):
    """The same rows with typed values and the first failing check, in order."""
    ids, names = set(), set()
    for path, file_id, first, fields in rows:
        columns = bf.COLUMNS[table]
        values = {c: None if i >= len(fields) or fields[i] in bf.NA else fields[i] for i, c in enumerate(columns)}
        numbers = {c: bf.to_int32(values[c]) for c in bf.INTS[table]}
        reason = ("too_many_fields" if len(fields) > len(columns) else "bad_type" if not all(ok for _, ok in numbers.values())
                  else "null_key" if numbers["id"][0] is None else "duplicate_key" if numbers["id"][0] in ids else None)
        values |= {c: n for c, (n, _) in numbers.items()}
        name = values.get(bf.UNIQUE[table])
        if reason is None:
            ids.add(values["id"])
            if name is not None and name in names:
                reason = "duplicate_value"
            names.add(name)
        yield path, file_id, first, tuple(values[c] for c in columns), reason


def commit_log(files, lines, size):
    log, kept = [], {}
    for table, rows in plain_import(files, lines).items():
        batches, place = {}, Counter()
        for path, file_id, first, values, reason in judged(rows, table):
            batches.setdefault((path, file_id, place[file_id] // size + 1), []).append((values, reason))
            place[file_id] += 1
        status, kept[table] = "committed", []
        for (_, file_id, batch), found in batches.items():
            status = "skipped" if status in ("failed", "skipped") else "failed" if any(r for _, r in found) else "committed"
            log.append((file_id, batch, table, len(found), status))
            kept[table] += [v for v, _ in found if status == "committed"]
    return Counter(log), {t: Counter(rows) for t, rows in kept.items()}


def bucket(folder):
    con = duckdb.connect()
    return (con.execute(f"SELECT file_id, path FROM '{folder}/intake_files.parquet'").fetchall(),
            con.execute(f"SELECT file_id, line_no, line FROM '{folder}/intake_lines.parquet'").fetchall())


@pytest.mark.parametrize("data", ["odd", "sf001"])
def test_hires_match_plain_reading(spark, data, request):
    folder = request.getfixturevalue(data)
    rows = plain_import(*bucket(folder))["hired_employees"]
    expected = Counter((*values, file_id, first) for _, file_id, first, values, reason in judged(rows, "hired_employees") if not reason)
    assert Counter(map(tuple, runs.run_import_multiline_hires(spark, folder).collect())) == expected
    assert any("\n" in (row[1] or "") for row in expected)


def test_commit_log_matches_plain_import(spark, sf001):
    log, kept = commit_log(*bucket(sf001), 1000)
    assert Counter(map(tuple, runs.run_import_commit_log(spark, sf001).collect())) == log
    for table, rows in kept.items():
        assert Counter(map(tuple, spark.table(f"hiring_committed.{table}").collect())) == rows


def made_up_bucket(seed):
    """Objects of random quotes, commas and line breaks, made up for the test."""
    rng = random.Random(seed)
    files, lines = [], []
    for i in range(60):
        files.append((i, f"{i % 7}/{rng.choice(['jobs', 'departments', 'hired_employees'])}.csv", 0, None))
        for n in range(1, rng.randrange(2, 14)):
            text = "".join(rng.choice(['"', '""', ",", "a", "1", " ", "\r", '",', ',"', "2"]) for _ in range(rng.randrange(7)))
            lines.append((i, n, ("﻿" if n == 1 and i % 5 == 0 else "") + rng.choice([text, f"{n},x", f'{n},"x', 'y"'])))
    return files, lines


@pytest.mark.parametrize("block_lines", [1 << 20, 3, 1])
def test_records_do_not_depend_on_blocks(spark, block_lines):
    files, lines = made_up_bucket(5)
    found = read_records(spark.createDataFrame(files, LANDING_FILES_DDL), spark.createDataFrame(lines, LANDING_LINES_DDL),
                         block_lines=block_lines)
    expected = Counter((file_id, first, tuple(fields)) for rows in plain_import(files, lines).values() for _, file_id, first, fields in rows)
    assert Counter((r.file_id, r.line_no, tuple(r.fields)) for r in found.rows.collect()) == expected
    by_file = {i: [x for f, _, x in lines if f == i] for i, *_ in files}
    assert {r.file_id for r in found.cut_off.collect()} == {i for i, own in by_file.items() if own and quoted_records(own) is None}


def test_small_batches_and_empty_bucket(spark):
    files, lines = made_up_bucket(6)
    files += [(100 + i, f"!first/{i}/{table}.csv", 0, None) for i, table in enumerate(bf.COLUMNS)]
    lines += [(100 + i, n, f"{900 + n},name {n}") for i in range(3) for n in range(1, 6)]
    result = import_in_batches(spark.createDataFrame(files, LANDING_FILES_DDL), spark.createDataFrame(lines, LANDING_LINES_DDL), 2)
    log, kept = commit_log(files, lines, 2)
    assert Counter(map(tuple, result.log.collect())) == log and len({x[4] for x in log}) == 3
    for table, rows in kept.items():
        assert Counter(map(tuple, result.tables[table].select(*COLUMNS[table]).collect())) == rows
    nothing = spark.createDataFrame([], LANDING_FILES_DDL), spark.createDataFrame([], LANDING_LINES_DDL)
    check, cut_off = import_spanning_records(*nothing, "jobs")
    assert check.loaded().count() == cut_off.where(F.lit(True)).count() == 0
