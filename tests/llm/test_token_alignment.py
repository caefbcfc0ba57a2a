"""Aligned tokens against a plain alignment of whole texts. All texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers

from hireflow.llm.token_alignment import align_tokens, gallop

TEXTS = ["The quick brown fox", "the  quick\n\n brown fox ", "Grüße aus Köln, 東京 and 🙂!", "don't stop 12345 x=y+z;", None, "", " ",
         "a▁b is not given back", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa----------------", "<|endoftext|> <s> <0x41>",
         "tab\there\x00null　wide\xa0space", "unbelievably internationalisation " * 30, "The quick brown fox", "\x1c! \x1c!", "x" * 30_000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def plain_alignment(texts, byte_file, piece_file):
    byte, piece = tokenizers.Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    byte.encode_special_tokens = True
    decode = {v: k for k, v in _alphabet().items()}
    found = []
    for text in texts:
        a = byte.encode(" " + text, add_special_tokens=False).ids if text else []
        b = piece.encode(text) if text else []
        bytes_a = [bytes(decode[x] for x in byte.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(piece.id_to_piece(i)[3:5], 16)]) if piece.is_byte(i)
                   else piece.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != f" {text}".encode() or b"".join(bytes_b) != f" {text}".encode():
            found.append([])
            continue
        ends_a, ends_b = (np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b))
        groups, i, j = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            past_i, past_j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[i:past_i], b[j:past_j]))
            i, j = past_i, past_j
        found.append(groups)
    counts = Counter(p for groups in found for p in {(x, y) for a, b in groups for x in a for y in b})
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    for groups in found:
        pairs = [(x, y) for a, b in groups for x in a for y in b]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
               sum(counts[p] == highest[p[0]] for p in pairs), sum(counts[p] for p in pairs),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def _alphabet():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in plain)}


def test_alignment_matches_plain_version(spark, files):
    rows = [(i, text, "en") for i, text in enumerate(TEXTS)] + [(None, "fox", "en"), (3, "repeated id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    expected = Counter((row[0], *x) for row, x in zip(rows, plain_alignment([r[1] for r in rows], *files), strict=True))
    for most_shared in (4_000_000, 50):
        found = align_tokens(docs.repartition(3), *files, most_shared=most_shared).select(
            "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
        assert Counter(map(tuple, found.collect())) == expected


def test_no_rows(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []


def test_gallop_finds_first_entry_not_below():
    rng = np.random.default_rng(1)
    within = np.unique(rng.integers(0, 5000, 900))
    values = rng.integers(0, within[-1] + 1, 2000)
    first = np.zeros(len(values), dtype=np.int64)
    assert (gallop(values, within, first, first + len(within) - 1) == np.searchsorted(within, values)).all()
