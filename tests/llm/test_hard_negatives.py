"""Hard negatives against a search that scores every pair. All vectors are made up for the test."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np

from hireflow.llm.hard_negatives import hard_negatives, summaries

SCHEMA = "vec_id long, label int, embedding array<float>, means string"


def brute_force(rows, every):
    rows = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, label, v, _ in rows
            if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(n, i) for n, i, other in scored if other != label and -50 * p <= -100 * n <= -95 * p]
            for rank, (n, negative) in enumerate(fitting[:3], 1):
                yield anchor, positive, rank, negative, -p, -n


def test_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 24))
    rows = [(i, int(rng.integers(4)), (centres[i % 4] + rng.normal(size=24) * 0.8).astype(np.float32).tolist(), None) for i in range(600)]
    rows += [(600 + i, i % 2, rows[0][2], None) for i in range(60)]  # ties
    rows += [(700, 1, None, None), (701, None, rows[1][2], None), (None, 1, rows[1][2], None), (702, 1, [], None),
             (703, 1, [1.0, None], None), (704, 1, [float("nan")] * 24, None), (705, 2, [float("inf")] * 24, None),
             (706, 2, [1.5] * 3, None), (710, 2, [0.0] * 24, None), (720, 9, rows[2][2], None), (-10, 1, rows[3][2], None)]
    expected = Counter(brute_force(rows, 10))
    assert len(expected) > 200
    for most_anchors in (4096, 20):
        found = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), anchor_every=10, most_anchors=most_anchors)
        assert Counter(map(tuple, found.collect())) == expected


def test_no_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA)).collect() == []


def test_summaries_bound_scores():
    vectors = np.floor(np.random.default_rng(4).normal(size=(80, 21)) * 256)
    means, deviations = summaries(vectors)
    scores = vectors @ vectors.T
    for level in (slice(0, 4), slice(4, 20)):
        middle, spread = (x[:, level] @ x[:, level].T for x in (means, deviations))
        assert (middle - spread <= scores).all() and (scores <= middle + spread).all()
