"""Finding known licence notices inside documents.

Texts are compared by their shingles (runs of a few words). Overlapping windows
of words slide over the whole document, in several lengths, so that any
occurrence of a notice lies in a window not much longer than itself. Windows
and notices that share one of several MinHash bands are candidates; enough
bands are taken for a true occurrence to be found with a set probability.
Then the share of the notice's shingles that the window holds is counted.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hireflow.llm.arrays import Words, mix64, shingles, text_pieces
from hireflow.llm.text import table

# Well-known public notices, as they stand in source files and on web pages.
NOTICES = {
    "AGPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at"),
    "Apache-2.0 text": "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met"),
    "BSD-3-Clause": (
        "may be used to endorse or promote products derived from this software without specific prior written permission"),
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to",
    "EPL-2.0": (
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    "GNU license text": (
        "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not "
        "allowed"),
    "GPL-2.0": "licensed under the GNU General Public License, version 2",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation"),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "LGPL header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation"),
    "MIT": "Released under the MIT License",
    "MIT grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software"),
}
SHINGLE_WORDS = 3


class NoticeIndex:
    """MinHash bands of notices, by length of window.

    A notice of n shingles is sought in windows of `width` shingles, a power of
    two and at least 4/3 n, that start every width / 4: every occurrence lies
    whole in one of them. Such a window has a Jaccard similarity to the notice
    of at least least_share * n / (width + (1 - least_share) * n); with bands
    of one hash each, that fixes how many bands are needed to miss it with a
    probability of at most `miss`.
    """

    def __init__(self, notices: Mapping[str, str], least_share: float, miss: float):
        self.least_share = least_share
        self.sizes: dict[str, int] = {}
        self.shingles: dict[str, np.ndarray] = {}
        self.bands: dict[int, int] = defaultdict(int)
        self.found: dict[tuple[int, int, int], list[str]] = defaultdict(list)
        for name, text in notices.items():
            words = Words([text.encode()]).hashes
            if not len(words):
                continue
            self.sizes[name] = min(SHINGLE_WORDS, len(words))
            self.shingles[name] = np.unique(shingles(words, self.sizes[name]))
            n = len(words) - self.sizes[name] + 1
            width = max(4, 1 << math.ceil(math.log2(4 * n / 3)))
            alike = least_share * n / (width + (1 - least_share) * n)
            self.bands[width] = max(self.bands[width], math.ceil(math.log(miss) / math.log(1 - alike)))
        for name, own in self.shingles.items():
            n = len(own)
            width = max(4, 1 << math.ceil(math.log2(4 * n / 3)))
            for band in range(self.bands[width]):
                self.found[width, band, int(mix64(own, band + 100).min())].append(name)
        self.keys = {(w, b): np.array(sorted(k for x, y, k in self.found if (x, y) == (w, b)), dtype=np.uint64)
                     for w, b, _ in self.found}

    def candidates(self, words: Words, size: int, runs: np.ndarray) -> Iterator[tuple[int, int, int, str]]:
        """(text, first and last shingle of the window, notice) for windows that share a band with a notice."""
        ends = np.maximum(words.doc_starts[1:] - size + 1, words.doc_starts[:-1])
        counts = ends - words.doc_starts[:-1]
        valid = np.zeros(len(runs), dtype=bool)
        valid[np.arange(counts.sum()) + np.repeat(words.doc_starts[:-1] - np.cumsum(counts) + counts, counts)] = True
        for width, bands in self.bands.items():
            step = width // 4
            pieces = -(-counts // step)
            doc = np.repeat(np.arange(len(counts)), pieces)
            if not len(doc):
                continue
            blocks = words.doc_starts[doc] + step * (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
            for band in range(bands):
                if (width, band) not in self.keys:
                    continue
                values = mix64(runs, band + 100)
                values[~valid] = np.iinfo(np.uint64).max
                low = np.minimum.reduceat(values, blocks)
                window = low.copy()
                for ahead in range(1, 4):
                    same = doc[ahead:] == doc[:-ahead]
                    np.minimum(window[:-ahead], low[ahead:], out=window[:-ahead], where=same)
                keys = self.keys[width, band]
                at = np.minimum(np.searchsorted(keys, window), len(keys) - 1)
                for hit in np.flatnonzero(keys[at] == window):
                    for name in self.found[width, band, int(window[hit])]:
                        if self.sizes[name] == size:
                            yield int(doc[hit]), int(blocks[hit]), min(int(blocks[hit]) + width, int(ends[doc[hit]])), name

    def search(self, texts: list[bytes]) -> list[tuple[int, str, int, float]]:
        """(text, notice, first word of its best window, share of its shingles there)."""
        words, best = Words(texts), {}
        for size in sorted(set(self.sizes.values())):
            runs = shingles(words.hashes, size)
            for text, start, end, name in set(self.candidates(words, size, runs)):
                share = float(np.isin(self.shingles[name], runs[start:end]).mean())
                place = (share, int(words.doc_starts[text]) - start)
                if share >= self.least_share and place > best.get((text, name), (0.0, 0)):
                    best[text, name] = place
        found = [(text, name, -start, share) for (text, name), (share, start) in sorted(best.items())]
        return [row for row in found if not any(self._outdone(row, other) for other in found)]

    def _outdone(self, row: tuple, other: tuple) -> bool:
        """Whether `other` is a more complete notice at the same place, as the next version of a licence is."""
        return (row[0] == other[0] and other[3] > row[3]
                and -len(self.shingles[row[1]]) < other[2] - row[2] < len(self.shingles[row[1]]))


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, least_share: float = 0.8,
                 miss: float = 1e-3) -> DataFrame:
    """The notices that each text of `docs` (doc_id, text; other columns are ignored) holds.

    Returns doc_id, notice, first_word (where its best window starts, counted
    in words from 0) and share (of the notice's shingles in that window, at
    least `least_share`), one row per notice and row of `docs`. Texts without
    a notice, empty ones and NULL have no row; repeated rows are each reported.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, least_share, miss))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, names, starts, shares = [], [], [], []
            for first, texts in text_pieces(batch, "text"):
                for text, name, start, share in index.value.search(texts):
                    rows.append(first + text)
                    names.append(name)
                    starts.append(start)
                    shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                 pa.array(starts, pa.int64()), pa.array(shares, pa.float64())],
                ["doc_id", "notice", "first_word", "share"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, notice string, first_word long, share double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice found in the documents."""
    return find_notices(table(spark, folder, "documents"))
