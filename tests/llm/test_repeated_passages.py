"""Repeated passages against a version that compares all windows. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from hireflow.llm.repeated_passages import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, size):
    places = Counter(tuple(words[i:i + size]) for _, text, *_ in rows if (words := WORD.findall(text or ""))
                     for i in range(len(words) - size + 1))
    for doc, text, *_ in rows:
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - size + 1):
            if places[tuple(words[i:i + size])] > 1:
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(400))
    story = [word() for _ in range(900)]
    texts = []
    for _ in range(120):  # passages of all lengths around the window's, in other surroundings
        at, length = rng.randrange(800), rng.randrange(5, 90)
        texts.append(" ".join([word() for _ in range(rng.randrange(40))] + story[at:at + length] + [word() for _ in range(rng.randrange(40))]))
    common = " ".join(story[:60])
    texts += [f"{word()} {common} {word()}" for _ in range(40)]
    texts += [None, "", " \t\n", "É x  y\tz\x0bw", "long " * 5000, "a b " * 60, common.upper(), common, common, " ".join(story[:35]), "x" * 100_000]
    return [*enumerate(texts), (None, common), (3, texts[3]), (3, texts[3]), (3, "another text with this id")]


@pytest.mark.parametrize("window", [35, 4])
def test_matches_brute_force(spark, rows, window):
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "doc_id long, text string, row string, n int")
    found = remove_repeats(docs.repartition(5), window)
    assert Counter(map(tuple, found.drop("spans").collect())) == Counter(brute_force(rows, window))


def test_spans_cover_what_went(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(1, f"one {passage} two"), (2, f"{passage} three"), (3, "four")], "doc_id int, text string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in remove_repeats(docs).collect()}
    assert spans == {1: [(1, 50)], 2: [(0, 50)], 3: []}


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
