"""Cases that are hard for the corpus jobs. All texts are made up for the test."""

from __future__ import annotations

import base64
import itertools
import random
import re
from collections import Counter, defaultdict
from urllib.parse import urlsplit

import numpy as np
import pytest

from hireflow.llm import line_dedup, near_dedup

INLINE = "a|abbr|b|code|em|font|i|small|span|strong|sub|sup|u"


@pytest.mark.parametrize("shared", [0.0, 0.6, 0.7])
@pytest.mark.parametrize("changes", [6, 11])
def test_near_copies_that_share_a_passage_with_all_texts(spark, shared, changes):
    """Pairs of 300 words, at least 0.8 alike, of which a part stands in every text."""
    rng = random.Random(int(shared * 10) + changes)
    words = lambda n: [f"w{rng.randrange(1 << 30)}" for _ in range(n)]
    passage, texts = words(int(300 * shared)), []
    for _ in range(150):
        own = words(300 - len(passage))
        copy = own.copy()
        for i in range(changes):
            copy[i * len(own) // changes] = "changed"
        texts += [passage + own, passage + copy]
    pairs = [near_dedup.similarity(" ".join(a).encode(), " ".join(b).encode(), 0.5) for a, b in itertools.batched(texts, 2)]
    assert min(pairs) >= 0.8
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(texts)], "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert sum(group[i] == group[i + 1] for i in range(0, 300, 2)) >= 0.95 * 150
    assert len(set(group.values())) >= 150


def test_no_link_between_texts_is_missed(spark):
    """Most of each text stands in all of them, so similar texts seldom meet by their sketches."""
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(1 << 30)}" for _ in range(n)]
    passage, texts = words(225), []
    for _ in range(300):
        own = words(75)
        copy = own.copy()
        for i in range(11):
            copy[i * 75 // 11] = "changed"
        texts += [" ".join(passage + own), " ".join(passage + copy)]
    assert all(near_dedup.similarity(a.encode(), b.encode(), 0.5) >= 0.8 for a, b in itertools.batched(texts, 2))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert all(group[i] == group[i + 1] for i in range(0, 600, 2))
    assert len(set(group.values())) == 300


def test_a_large_group_is_joined_by_few_alignments(spark, monkeypatch):
    """Texts of 60 words that differ in one; 150 are in one group, each of the other 30 is alone."""
    rng, aligned, align = random.Random(8), [], near_dedup.aligned_pairs
    words = [f"w{rng.randrange(1 << 30)}" for _ in range(60)]
    texts = [(i, " ".join([*words[:i % 60], f"changed{i}", *words[i % 60 + 1:]])) for i in range(180)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    groups = spark.createDataFrame([(i, 0 if i < 150 else i) for i in range(180)], "node long, component long")

    def counted(docs, pairs, least):
        aligned.append(pairs.count())
        return align(docs, pairs, least)

    monkeypatch.setattr(near_dedup, "aligned_pairs", counted)
    links = near_dedup.links_between_groups(docs, groups, 0.8)
    joined = near_dedup.connected_components(links.select("a", "b").union(groups))
    assert joined.select("component").distinct().count() == 1
    assert sum(aligned) < 2500  # of 4935 pairs in different groups


def test_unlike_texts_do_not_meet_by_a_passage_that_all_have():
    """Texts of 100 shingles, 66 of them in all texts; two of each text's own are changed in its copy."""
    rng = random.Random(6)
    words = lambda n: [f"w{rng.randrange(1 << 30)}" for _ in range(n)]
    passage, texts = words(70), []
    for _ in range(40):
        own = words(34)
        texts += [" ".join(passage + own).encode(), " ".join(passage + own[:10] + ["changed"] + own[11:]).encode()]
    common = np.sort(near_dedup.numbered_shingles(near_dedup.Words([" ".join(passage).encode()]))[3])
    sizes, given, keys = near_dedup.rarest_shingles(texts, common, np.full(len(common), 40), 0.8)
    assert set(sizes) == {100} and min(given) > 20
    found = [set(keys[end - n:end].tolist()) for end, n in zip(np.cumsum(given), given, strict=True)]
    assert all(len(a & b) >= min(len(a), len(b)) - 20 for a, b in itertools.batched(found, 2))
    assert not any(found[i] & found[j] for i in range(80) for j in range(i) if i // 2 != j // 2)


def brute_site_lines(pages, share=0.3, least=3):
    split = {}
    for page, url, html in pages:
        text = re.sub(r"(?is)<(script|style)\b.*?(</\1\s*>|\Z)|<!--.*?(-->|\Z)", "\n", html or "")
        text = re.sub(rf"(?i)<(?!/?(?:{INLINE})\b)[^<>]*>", "\n", text)
        lines = [re.sub("<[^<>]*>", "", x).strip(" \t\r\n\f\v") for x in text.split("\n")]
        split[page] = (urlsplit(url or "").hostname or "", [x for x in lines if x])
    carriers, sizes = defaultdict(Counter), Counter(host for host, _ in split.values())
    for host, lines in split.values():
        carriers[host].update(set(lines))
    for page, (host, lines) in split.items():
        kept = [x for x in lines if not host or carriers[host][x] < least or carriers[host][x] <= share * sizes[host]]
        yield page, host, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_site_lines_match_brute_force(spark):
    rng = random.Random(2)
    lines = ["<li>Menu</li>", "<p>Cookie <b>notice</b></p>", "\n footer \t\n", "<script>x < y</script>", "<!-- note -->", "plain", "a < b", "<br>"]
    pages = [(i, rng.choice(["http://Hot.org/", "https://b.net:80/x", None, "no url"]),
              "".join([*rng.choices(lines, weights=[9, 5, 3, 2, 2, 1, 1, 4], k=rng.randrange(9)), f"<p>own {i}</p>"])) for i in range(400)]
    pages += [(1000, None, None), (1001, "http://hot.org", ""), (1002, "http://hot.org", "<!-- open"), (1003, "http://hot.org", "<script>open")]
    found = line_dedup.drop_boilerplate(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert Counter(map(tuple, found.collect())) == Counter(brute_site_lines(pages))


@pytest.mark.parametrize("run", [" ", "<", "<!--", "\t\n", "<b>"])
def test_long_runs_in_pages(spark, run):
    html = "start" + run * 100_000 + "end"
    found = line_dedup.drop_boilerplate(spark.createDataFrame([(1, "http://a.org", html)], "page_id long, url string, html string"))
    assert found.first().text.startswith("start")
