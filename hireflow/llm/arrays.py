"""Texts of a batch as flat numpy arrays, so that whole batches are hashed at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True
_NOT_SPACE = np.ones(256, dtype=bool)
_NOT_SPACE[9:14] = _NOT_SPACE[32] = False
_ODD = 0x9E3779B97F4A7C15
# Powers of an odd number: the weight of each byte by its place in the word.
_WEIGHTS = np.cumprod(np.full(4096, 0x100000001B3, dtype=np.uint64), dtype=np.uint64)


def text_pieces(batch: pa.RecordBatch, column: str, piece_bytes: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """(first row, texts in UTF-8) of runs of rows with about `piece_bytes` each, so
    that working arrays stay small; a longer text is a run of its own. NULL is empty."""
    texts, first, size = [], 0, 0
    for row, text in enumerate(batch.column(column).cast(pa.binary()).to_pylist()):
        if texts and size + len(text or b"") > piece_bytes:
            yield first, texts
            texts, first, size = [], row, 0
        texts.append(text or b"")
        size += len(texts[-1])
    if texts:
        yield first, texts


def flat_bytes(texts: list[bytes], gap: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, A-Z in lower case if `lower`, each followed by `gap`
    spaces; and where each starts, with the total length at the end."""
    joined = (b" " * gap).join([*texts, b""])
    starts = np.concatenate(([0], np.cumsum([len(t) + gap for t in texts]))).astype(np.int64)
    data = np.frombuffer(joined, dtype=np.uint8)
    return _LOWER[data] if lower else data, starts


def mix64(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    x = (values + np.uint64(salt * _ODD % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    return x * np.uint64(0x94D049BB133111EB)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of `size` words."""
    count = max(len(words) - size + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(size):
        total = mix64(total + words[place:place + count], place + 1)
    return total


class Words:
    """The words (runs of letters, digits and non-ASCII characters) of some texts.
    If `exact`, words are all that stands between white space, with case kept.

    hashes: one 64-bit hash per word. stems: the same of the word's first
    `stem_bytes` bytes. doc_starts: for each text its first word, with the
    number of all words at the end.
    """

    def __init__(self, texts: list[bytes], stem_bytes: int = 0, exact: bool = False):
        data, starts = flat_bytes(texts, 1, lower=not exact)
        inside = (_NOT_SPACE if exact else _IN_WORD)[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        begins, ends = edges[::2], edges[1::2]
        self.doc_starts = np.searchsorted(begins, starts)
        if not len(begins):
            self.hashes = self.stems = np.zeros(0, dtype=np.uint64)
            return
        places = np.flatnonzero(inside)
        offsets = np.concatenate(([0], np.cumsum(ends - begins)[:-1]))
        within = np.arange(len(places)) - np.repeat(offsets, ends - begins)
        values = (data[places].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[within % len(_WEIGHTS)]
        self.hashes = mix64(np.add.reduceat(values, offsets))
        if stem_bytes:
            values[within >= stem_bytes] = 0
            self.stems = mix64(np.add.reduceat(values, offsets), 1)
