"""Corpus jobs against brute force, exact round trips and held-out accuracy.

All texts built here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hireflow.llm import (
    decontaminate, exact_dedup, language, licenses, line_dedup, mixing, near_dedup, toxicity, warc,
)

DOCS = "doc_id long, text string, lang string, source string, kept string, score string"
STORY = " ".join(f"word{i} of{i % 7}" for i in range(60))
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def rows():
    """Copies, ties, a repeated row, NULLs, an empty and a very long text."""
    return [(1, "Same TEXT here", "en", "a", "x", "y"), (2, "same text here", "en", "a", None, None),
            (3, None, None, None, None, None), (4, "", "en", "b", "x", "y"), (5, STORY, "en", "b", "x", "y"),
            (6, STORY.replace("word30", "changed"), "en", None, "x", "y"), (7, "É same", "fr", "a", "x", "y"),
            (7, "É same", "fr", "a", "x", "y"), (8, "é same", "fr", "a", "x", "y"),
            (None, "without an id", "en", "a", "x", "y"), (9, "long " * 60_000, "en", "a", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def same_rows(df, sql, **tables):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    expected = con.execute(f"SELECT {', '.join(df.columns)} FROM ({sql})").fetchall()
    assert Counter(map(tuple, df.collect())) == Counter(expected)


def test_exact_copies_match_sql(spark, odd):
    same_rows(exact_dedup.document_copies(spark, odd), exact_dedup.DOCUMENT_COPIES_SQL, documents=f"{odd}/documents.parquet")


def test_exact_copies_odd_rows(docs):
    kept = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert {(1, 2, 2, False), (2, 2, 2, True), (3, 4, 2, False), (7, 7, 2, True), (8, 8, 1, True)} <= kept
    assert sorted(str(r.doc_id) for r in exact_dedup.drop_copies(docs).collect()) == sorted("2 4 5 6 7 8 9 None".split())


def test_index_splits_full_buckets(spark):
    texts = spark.range(400).select(F.col("id").alias("doc_id"), (F.col("id") % 300).cast("string").alias("text"))
    results, layouts = [], []
    for size in (20, 1000):
        index = exact_dedup.build_index(texts, bucket_entries=size, max_depth=10)
        held = Counter(r.bucket for r in index.entries.collect())
        assert sum(held.values()) == 300 and max(held.values()) <= size
        folders = {f.split("bucket=")[1].split("/")[0] for f in index.entries.inputFiles()}
        assert folders == {str(bucket) for bucket in held}
        layouts.append(len(held))
        results.append(sorted(map(tuple, exact_dedup.exact_duplicates(texts, bucket_entries=size).collect())))
    assert layouts[0] >= 15 and layouts[1] == 1 and results[0] == results[1] and len(results[0]) == 400


def test_index_finds_texts_of_a_later_delivery(spark):
    index = exact_dedup.build_index(spark.createDataFrame([(1, "One text"), (2, "another"), (3, "ANOTHER")], "doc_id long, text string"), 1, 4)
    later = spark.createDataFrame([(10, "one TEXT"), (11, "new"), (None, "another"), (12, None)], "doc_id long, text string")
    assert {(r.doc_id, r.keep_id, r.group_size) for r in index.look_up(later).collect()} == {(10, 1, 1), (None, 3, 2)}


def test_archives_match_sql(spark, odd):
    same_rows(warc.archived_pages(spark, odd), warc.ARCHIVED_PAGES_SQL, pages=f"{odd}/pages.parquet")


def test_archives_return_payloads(spark, scratch_dir):
    html = "<p>ö</p>\r\n\r\n" * 9000
    pages = spark.createDataFrame([(1, "http://a/b c", html), (2, None, html), (3, "x", None), (None, "y", "z")],
                                  "page_id long, url string, html string")
    chunks = warc.read_archives(warc.archive_pages(pages, f"file://{scratch_dir}")).collect()
    stored = sorted((r for r in chunks if r.record_id == 2), key=lambda r: r.chunk_no)
    assert len(stored) > 1 and b"".join(r.content for r in stored) == html.encode()
    assert stored[-1].payload_digest == hashlib.sha1(html.encode()).hexdigest()
    assert [(r.record_type, r.refers_to, r.payload_bytes) for r in chunks if r.record_id == 1] == [
        ("revisit", 2, len(html.encode()))]
    assert {r.record_id for r in chunks} == {1, 2, 3, None}


def test_site_lines(spark):
    pages = [(i, f"http://Site.org/{i}", f"<ul><li>Menu</li></ul><p>own <b>text</b> {i}</p>") for i in range(5)]
    pages += [(8, None, "<p>Menu</p>"), (9, "http://site.org", None)]
    found = {r.page_id: r for r in line_dedup.drop_boilerplate(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[3].text == "own text 3" and found[3].n_dropped == 1
    assert (found[8].text, found[9].text, found[9].n_lines) == ("Menu", "", 0)


def test_mix_stays_within_a_block(spark):
    rows = [(i, "a" if i % 3 else "b") for i in range(900)] + [(1000, None), (1000, None)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 5, "b": 2, "": 1}, 4).collect()
    assert len({r.position for r in found}) == len(rows)
    order = sorted({(r.slot, r.source) for r in found})
    assert [slot for slot, _ in order] == list(range(len(order)))
    for name, parts in (("a", 5), ("b", 2)):
        ahead = np.cumsum([s == name for _, s in order[:8]]) - np.arange(1, 9) * parts / 8
        assert abs(ahead).max() < 1


def test_mix_keeps_weights_until_sources_run_out(spark):
    sizes = {"hot": 340, **{f"s{i:02}": 33 + i % 3 * 8 for i in range(20)}, "tiny": 3}
    parts = {"hot": 200, "tiny": 3} | {s: 40 for s in sizes if s[0] == "s"}
    rows = [(f"{s}-{i}", s) for s, n in sizes.items() for i in range(n)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id string, source string"), parts, 4).collect()
    assert len(found) == len({r.position for r in found}) == len(rows)
    order = [source for _, source in sorted({(r.slot, r.source) for r in found})]
    assert len(order) == len({r.slot for r in found}) == max(r.slot for r in found) + 1
    left, placed, since = Counter(order), Counter(), 0
    for source in order:
        placed[source] += 1
        since += 1
        total = sum(parts[s] for s in left)
        assert all(abs(placed[s] - since * parts[s] / total) < 1 for s in left)
        if placed[source] == left[source]:  # from here on the others share the slots
            left, placed, since = left - placed, Counter(), 0


def brute_contamination(docs, items, size=10):
    runs: dict = {}
    for item, text in items:
        words = WORDS.findall((text or "").lower())
        for i in range(max(1, len(words) - size + 1) if words else 0):
            runs.setdefault(tuple(words[i:i + size]), set()).add(str(item))
    for doc, text in docs:
        words, hit, named = WORDS.findall((text or "").lower()), set(), set()
        for n in {len(run) for run in runs}:
            for i in range(len(words) - n + 1):
                if items_found := runs.get(tuple(words[i:i + n])):
                    hit.update(range(i, i + n))
                    named |= items_found
        yield doc, len(words), len(hit), tuple(sorted(named))


def test_benchmark_passages(spark):
    items = [(1, STORY[:200]), (2, "tiny item"), (3, None), (10, STORY[:200]), (4, "nowhere to be found")]
    texts = [(1, "xx " + STORY[:150]), (2, "a tiny item, a TINY item"), (3, None), (None, STORY), (2, "tiny"), (5, "")]
    found = decontaminate.contamination(spark.createDataFrame(texts, "doc_id long, text string"),
                                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert (Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found)
            == Counter(brute_contamination(texts, items)))


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_banded_alignment():
    rng = np.random.default_rng(2)
    for _ in range(500):
        a = rng.integers(0, 9, rng.integers(0, 25))
        b = np.delete(a, rng.integers(0, len(a), 2)) if len(a) else a
        b = np.insert(b, rng.integers(0, len(b) + 1, 3), 1)
        most = int(rng.integers(0, 9))
        assert near_dedup.edit_distance(a, b, most) == min(plain_distance(a, b), most + 1)


def test_texts_to_align_are_all_found(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    wanted = docs.where("doc_id % 7 = 0").select("doc_id")
    found = {r.doc_id for r in near_dedup.mostly_wanted(docs, wanted).collect()}
    assert set(range(0, 20_000, 7)) <= found and len(found) < 3_000


def test_near_copies(docs):
    groups = {r.doc_id: (r.group_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert groups[5] == (5, True) and groups[6] == (5, False)
    assert groups[3] == groups[4][:1] + (True,) and groups[2] == (1, False)
    assert groups[9] == (9, True)


def test_licences(spark):
    texts = [(1, "foo " * 50 + "Licensed under the Apache License, Version 2.0. " + "bar " * 30), (2, None), (3, "the License"),
             (4, "licensed under the GNU General Public License, version 3")]
    found = licenses.find_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.notice) for r in found] == [(1, "Apache-2.0"), (4, "GPL-3.0")]


def test_languages_held_out(spark, sf001):
    found = language.document_languages(spark, sf001)
    known = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_toxic_words_are_learned(spark):
    texts = [(i, f"plain words {i} and more of them {'vileword' if i % 4 == 0 else 'fine'} here") for i in range(800)]
    texts += [(900, None), (901, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).where("doc_id < 600")
    found = toxicity.toxicity(docs, docs, labels).where("doc_id >= 600 AND doc_id < 800").collect()
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in found) >= 0.97 * len(found)
    assert toxicity.toxicity(docs, docs, labels.limit(0)).where("score = 0").count() == len(texts)


def test_toxicity_is_learned_outside_the_driver(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: os.getpid())
    assert toxicity.fit_in_task(spark, [], np.zeros(0)) != os.getpid()


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert exact_dedup.exact_duplicates(none).count() == near_dedup.near_duplicates(none).count() == 0
    assert mixing.mix(none, {}).count() == licenses.find_notices(none).count() == 0
    assert language.identify_languages(none, none).count() == line_dedup.drop_boilerplate(pages).count() == 0
    assert decontaminate.contamination(none, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_pipeline_stages_keep_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    result = corpus_pipeline.run(spark, odd)
    assert result.columns == [*docs.columns, "slot", "position"]
    assert 0 < result.count() < docs.count()
    assert result.select("doc_id").distinct().count() == result.count()
