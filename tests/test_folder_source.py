"""Reading a real folder of CSV objects gives the same bucket as the tables."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from hireflow.sources.landing import bucket_from_folder
from tests.bruteforce import load_bucket


def test_folder_listing_and_lines_round_trip(spark, odd):
    files, lines = load_bucket(odd)
    root = tempfile.mkdtemp(prefix="run-")
    by_file = {}
    for fid, n, text in lines:
        by_file.setdefault(fid, []).append((n, text))
    written = {}
    for fid, path, _, _ in files:
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        body = "".join(t + "\n" for _, t in sorted(by_file.get(fid, [])))
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(body)
        written[path] = sorted(by_file.get(fid, []))
    got_files, got_lines = bucket_from_folder(spark, root)
    listed = {r.path.split(root, 1)[1].lstrip("/"): (r.file_id, r.size_bytes)
              for r in got_files.collect()}
    assert set(listed) == set(written)
    for path, (_, size) in listed.items():
        assert size == sum(len((t + "\n").encode()) for _, t in written[path])
    ids = {fid: path for path, (fid, _) in listed.items()}
    got = Counter((ids[r.file_id], r.line_no, r.line) for r in got_lines.collect())
    # The text reader drops a byte order mark opening an object.
    want = Counter((p, n, t[1:] if n == 1 and t.startswith("\ufeff") else t)
                   for p, rows in written.items() for n, t in rows)
    assert got == want


def test_line_numbers_exact_across_many_splits(spark):
    root = tempfile.mkdtemp(prefix="run-")
    os.makedirs(os.path.join(root, "drop"))
    # Made-up lines of uneven length, so split boundaries fall mid-line.
    content = [f"{i},name {'x' * (i % 37)},2021-01-01,1,1" for i in range(1, 20001)]
    with open(os.path.join(root, "drop", "hired_employees.csv"), "w", encoding="utf-8") as f:
        f.write("".join(x + "\n" for x in content))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        _, lines = bucket_from_folder(spark, root)
        got = sorted((r.line_no, r.line) for r in lines.collect())
        splits = spark.read.option("lineSep", "\n").text(root + "/drop").rdd.getNumPartitions()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert splits > 5
    assert got == list(enumerate(content, start=1))


def test_listing_times_are_utc_whatever_the_session_zone(spark):
    import datetime as dt
    root = tempfile.mkdtemp(prefix="run-")
    target = os.path.join(root, "jobs.csv")
    with open(target, "w", encoding="utf-8") as f:
        f.write("1,A\n")
    stamp = dt.datetime(2024, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc).timestamp()
    os.utime(target, (stamp, stamp))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        files, _ = bucket_from_folder(spark, root)
        got = files.first().modified_at
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 1, 12, 0, 0)
