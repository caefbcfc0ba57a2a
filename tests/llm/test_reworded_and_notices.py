"""Reworded benchmark passages and licence notices, against plain searches."""

from __future__ import annotations

import random

from hireflow.llm.decontaminate import contamination, reworded_passages
from hireflow.llm.licenses import NOTICES, find_notices

# Made-up texts: items, and documents that hold them whole, reworded or not at all.
ITEM = "the quick brown fox jumps over one lazy dog tonight while seven owls watch from afar"
DOCS = [(1, f"intro words {ITEM} and more"), (2, ITEM.replace("jumps", "leaps").replace("seven", "eight")),
        (3, "the quick fox brown jumps over one lazy dog tonight"), (4, None), (5, ""), (6, "owls watch the fox"),
        (7, "seven words about nothing that anyone would ever want to read tonight or tomorrow"), (3, "the fox")]


def near_places(text: str | None, passage: list[str], slack: int, least: float) -> bool:
    words, size = (text or "").split(), len(passage)
    if any(words[i:i + size] == passage for i in range(len(words))):
        return False  # the text has it as it is
    return any(len(set(passage) & set(words[max(i - slack, 0):i + size + slack])) >= least * len(set(passage))
               for i in range(len(words)))


def test_reworded_passages_are_those_of_a_plain_search(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame([("a", ITEM), ("b", "seven owls"), ("c", None)], "item_id string, text string")
    found = {(r.doc_id, tuple(r.words)) for r in reworded_passages(docs, items).collect()}
    words = ITEM.split()
    sought = [words[i:i + 10] for i in range(len(words) - 9)] + [["seven", "owls"]]
    assert found == {(doc, tuple(p)) for doc, text in DOCS for p in sought if near_places(text, p, 2, 0.8)}
    assert {doc for doc, _ in found} >= {2, 3}
    exact = {r.doc_id: r.n_hit for r in contamination(docs, items).collect() if r.n_hit}
    assert exact == {1: len(words)}


def test_every_notice_is_found_as_itself(spark):
    rng, names = random.Random(3), sorted(NOTICES)
    filler = lambda: " ".join(f"word{rng.randrange(10_000)}" for _ in range(200))
    docs = spark.createDataFrame([(i, f"{filler()} {NOTICES[name]} {filler()}") for i, name in enumerate(names)],
                                 "doc_id long, text string")
    found: dict[int, set[str]] = {}
    for row in find_notices(docs).collect():
        found.setdefault(row.doc_id, set()).add(row.notice)
    assert all(name in found[i] for i, name in enumerate(names))
    # A longer notice may hold a shorter one, but the GNU licences aren't taken for one another.
    for name in ("AGPL header", "GPL header", "LGPL header"):
        assert found[names.index(name)] == {name}
