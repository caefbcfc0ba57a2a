"""Aligning the tokens that two tokenizers make of the same text.

Both tokenizers cut a text into tokens at certain byte offsets. Where both cut,
a group of tokens ends; within a group every token of one tokenizer is linked
with every token of the other. How many documents link a pair of ids tells
which ids stand for the same thing.

Neither tokenizer joins text across a single space between two words, so texts
are cut there, and each distinct piece is encoded and aligned only once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.arrays import text_pieces
from hireflow.llm.language_model import PATTERN
from hireflow.llm.text import table
from hireflow.sinks.staging import Staged

_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def gallop(values: np.ndarray, within: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Where in the sorted `within` the first entry stands that is not below each value.

    Each search begins at `first`, takes steps of doubled length until it has
    passed its value, and halves the last step. `last` is where it ends at the latest.
    """
    low, high, step = first.copy(), last.copy(), 1
    going = np.arange(len(values))
    while len(going):
        probe = np.minimum(low[going] + step - 1, last[going])
        below = within[probe] < values[going]
        high[going[~below]] = probe[~below]
        low[going[below]] = np.minimum(probe[below] + 1, last[going[below]])
        going = going[below & (probe < last[going])]
        step *= 2
    going = np.flatnonzero(low < high)
    while len(going):
        middle = (low[going] + high[going]) // 2
        below = within[middle] < values[going]
        low[going[below]], high[going[~below]] = middle[below] + 1, middle[~below]
        going = going[low[going] < high[going]]
    return low


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in `ends_a` and in `ends_b` of the offsets that both have.

    The ends of many pieces stand in a row; piece i has `sizes_a[i]` and
    `sizes_b[i]` of them. Its shorter list is looked up in the longer one.
    """
    found = []
    for own, own_sizes, other, other_sizes, drives in (
            (ends_a, sizes_a, ends_b, sizes_b, sizes_a <= sizes_b), (ends_b, sizes_b, ends_a, sizes_a, sizes_a > sizes_b)):
        at = np.flatnonzero(np.repeat(drives, own_sizes))
        past = np.cumsum(other_sizes)
        first, last = (np.repeat(x, own_sizes)[at] for x in (past - other_sizes, past - 1))
        place = gallop(own[at], other, first, last)
        same = other[place] == own[at]
        found.append((at[same], place[same]))
    (a, b), (b_more, a_more) = found
    return np.sort(np.concatenate((a, a_more))), np.sort(np.concatenate((b, b_more)))


def links(ids_a: np.ndarray, ids_b: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray,
          vocabulary_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(group, pair, times): every pair of ids linked in a group, as a * `vocabulary_b` + b.

    Group i has `sizes_a[i]` and `sizes_b[i]` ids. Repeated ids are counted, not
    written out, so a long group of few different ids stays small.
    """
    sides = []
    for ids, sizes in ((ids_a, sizes_a), (ids_b, sizes_b)):
        packed, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) << 32 | ids, return_counts=True)
        sides.append((packed >> 32, packed & 0xFFFFFFFF, times))
    (group, a, times_a), (group_b, b, times_b) = sides
    each = np.bincount(group_b, minlength=len(sizes_b))
    begin = (np.cumsum(each) - each)[group]
    wide = each[group]
    which = np.repeat(np.arange(len(a)), wide)
    other = np.arange(wide.sum()) + np.repeat(begin - np.cumsum(wide) + wide, wide)
    return group[which], a[which] * vocabulary_b + b[other], times_a[which] * times_b[other]


class Pieces(dict):
    """Numbers the pieces of texts as they come and keeps each one's alignment."""

    def __init__(self, byte_file: str, piece_file: str):
        super().__init__()
        # Byte-level entries write printable bytes as themselves and the others as letters from U+0100 on.
        plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = sorted(set(range(256)) - plain)
        letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        with open(byte_file, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"] for x in content["added_tokens"]}
        ranks = {bytes(letters[x] for x in entry): number for entry, number in content["model"]["vocab"].items() if entry not in special}
        self._encode_a = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self._encode_b = model.encode
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for entry, number in ranks.items():
            self.bytes_a[number] = entry
        self.bytes_b = [bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace("\u2581", " ").encode()
                        for i, name in enumerate(names)]
        self._lengths = [np.array([len(x) for x in side], dtype=np.int64) for side in (self.bytes_a, self.bytes_b)]
        # Each id as text, followed by what separates it from the next.
        self._written = [[np.array([f"{i}{mark}" for i in range(len(side))], dtype=object) for mark in (",", last)]
                         for side, last in ((self.bytes_a, "|"), (self.bytes_b, ";"))]
        self.forget()

    def forget(self) -> None:
        """Starts anew, so that the pieces of a large corpus don't pile up."""
        self.clear()
        self._new: list[str] = []
        self.groups: list[str] = []
        self.counts = np.zeros((0, 5), dtype=np.int64)  # whether it is aligned; ids of both kinds, groups, links
        self.pairs, self.times, self.ends = (np.zeros(n, dtype=np.int64) for n in (0, 0, 1))

    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        self._new.append(piece)
        return number

    def _encoded(self, pieces: list[str]) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """(number of pieces, their ids of either kind), in order; ids are missing for a piece that isn't given back unchanged."""
        text = "".join([f" {piece}" for piece in pieces])
        a, b = self._encode_a(text), self._encode_b(text[1:], num_threads=1)
        if b"".join([self.bytes_a[i] for i in a]) == text.encode() == b"".join([self.bytes_b[i] for i in b]):
            return [(len(pieces), np.array(a, dtype=np.int64), np.array(b, dtype=np.int64))]
        if len(pieces) == 1:
            return [(1, np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        middle = len(pieces) // 2
        return self._encoded(pieces[:middle]) + self._encoded(pieces[middle:])

    def align_new(self) -> None:
        """Encodes and aligns the pieces that came since the last call."""
        if not self._new:
            return
        # Pieces with white space at an end would merge with their neighbours, so these are encoded alone.
        runs = [[[x] for x in run] if alone else [list(run)]
                for alone, run in groupby(self._new, lambda x: not x or x[0].isspace() or x[-1].isspace())]
        encoded = [found for run in chain.from_iterable(runs) for found in self._encoded(run)]
        a, b = (np.concatenate([x[side] for x in encoded]) for side in (1, 2))
        good = np.flatnonzero(np.concatenate([np.full(n, len(ids) > 0) for n, ids, _ in encoded]))
        counts, per_piece = np.zeros((len(self._new), 5), dtype=np.int64), np.zeros(len(self._new), dtype=np.int64)
        texts = [""] * len(self._new)
        if len(good):
            ends_a, ends_b = np.cumsum(self._lengths[0][a]), np.cumsum(self._lengths[1][b])
            ends = np.cumsum([len(self._new[k].encode()) + 1 for k in good.tolist()])
            past_a, past_b = np.searchsorted(ends_a, ends) + 1, np.searchsorted(ends_b, ends) + 1
            if (ends_a[past_a - 1] != ends).any() or (ends_b[past_b - 1] != ends).any():
                raise ValueError("a vocabulary joins words across a space")
            sizes_a, sizes_b = np.diff(past_a, prepend=0), np.diff(past_b, prepend=0)
            at_a, at_b = common_ends(ends_a, ends_b, sizes_a, sizes_b)
            in_a, in_b = np.diff(at_a, prepend=-1), np.diff(at_b, prepend=-1)
            piece = np.searchsorted(past_a, at_a, "right")
            group, pairs, times = links(a, b, in_a, in_b, len(self.bytes_b))
            counts[good] = np.stack((np.ones(len(good), dtype=np.int64), sizes_a, sizes_b, np.bincount(piece, minlength=len(good)),
                                     np.bincount(piece, in_a * in_b, len(good)).astype(np.int64)), 1)
            per_piece[good] = np.bincount(piece[group], minlength=len(good))
            self.pairs, self.times = np.concatenate((self.pairs, pairs)), np.concatenate((self.times, times))
            written = np.empty(len(a) + len(b), dtype=object)
            groups_before = np.cumsum(in_a + in_b) - in_a - in_b
            for ids, sizes, last, begin, (inner, outer) in ((a, in_a, at_a, groups_before, self._written[0]),
                                                            (b, in_b, at_b, groups_before + in_a, self._written[1])):
                place = np.arange(len(ids)) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
                written[place] = inner[ids]
                written[place[last]] = outer[ids[last]]
            written, past = written.tolist(), (past_a + past_b).tolist()
            for k, begin, end in zip(good.tolist(), [0, *past], past, strict=False):
                texts[k] = "".join(written[begin:end])
        self.groups += texts
        self.counts = np.concatenate((self.counts, counts))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(per_piece)))
        self._new = []

    def align(self, texts: list[bytes]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Per text: ids of both kinds, groups and links; its groups' digest; and where its
        pairs end in the last two arrays, which hold each text's different pairs and how often it links them."""
        numbers = [[self[piece] for piece in _BETWEEN_WORDS.split(text.decode(errors="replace"))] if text else [] for text in texts]
        self.align_new()
        piece = np.fromiter(chain.from_iterable(numbers), dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), [len(x) for x in numbers])
        whole = np.bincount(text, 1 - self.counts[piece, 0], len(texts)) == 0
        whole &= np.array([len(x) > 0 for x in numbers], dtype=bool)
        piece, text = piece[whole[text]], text[whole[text]]
        totals = np.stack([np.bincount(text, self.counts[piece, column], len(texts)).astype(np.int64) for column in range(1, 5)], 1)
        # The last group has nothing after it.
        digests = [hashlib.sha256("".join([self.groups[i] for i in own])[:-1].encode()).hexdigest() if given_back else ""
                   for own, given_back in zip(numbers, whole.tolist(), strict=True)]
        each = self.ends[piece + 1] - self.ends[piece]
        at = np.arange(each.sum()) + np.repeat(self.ends[piece] - np.cumsum(each) + each, each)
        packed = np.repeat(text, each) << 40 | self.pairs[at]
        order = np.argsort(packed, kind="stable")
        packed = packed[order]
        starts = np.flatnonzero(np.diff(packed, prepend=-1))
        times = np.add.reduceat(self.times[at][order], starts) if len(starts) else starts
        different = packed[starts]
        ends = np.concatenate(([0], np.cumsum(np.bincount(different >> 40, minlength=len(texts)))))
        return totals, digests, ends, different & (1 << 40) - 1, times


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str, most_pieces: int = 300_000) -> DataFrame:
    """Every row of `docs` (doc_id, text) aligned: doc_id, row (a name of its own), n_a, n_b, n_groups, n_links,
    groups_sha256, and its different id pairs with how often it links them."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, task, done = Pieces(byte_file, piece_file), uuid.uuid4().hex, 0
        for batch in batches:
            for first, texts in text_pieces(batch, "text", 1 << 20):
                if len(pieces) > most_pieces:
                    pieces.forget()
                totals, digests, ends, pairs, times = pieces.align(texts)
                ends = pa.array(ends, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([f"{task}-{done + i}" for i in range(len(texts))]),
                     *(pa.array(x) for x in totals.T), pa.array(digests, pa.string()),
                     pa.ListArray.from_arrays(ends, pa.array(pairs)), pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))],
                    ["doc_id", "row", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                done += len(texts)

    return docs.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {id_type}, row string, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                 "pairs array<long>, times array<long>")


def pair_counts(aligned: DataFrame, vocabulary_b: int) -> DataFrame:
    """(pair, n, best): how many rows link each pair of ids, and whether no other
    pair of the same first id has more. At most one row per pair of ids of the vocabularies."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("a", F.expr(f"pair div {vocabulary_b}"))
    highest = counts.groupBy("a").agg(F.max("n").alias("highest"))
    return counts.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))


def _looked_up(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_best, count_sum) over those links whose pair is in `counts`, which is broadcast."""
    known = counts.toArrow()
    pairs = known.column("pair").to_numpy()
    order = np.argsort(pairs)
    shared = aligned.sparkSession.sparkContext.broadcast(
        (pairs[order], known.column("n").to_numpy()[order], known.column("best").to_numpy()[order]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, counts, best = shared.value
        for batch in batches:
            ids, times = (batch.column(x).flatten().to_numpy() for x in ("pairs", "times"))
            text = np.repeat(np.arange(len(batch)), np.asarray(batch.column("pairs").value_lengths()))
            at = np.minimum(np.searchsorted(pairs, ids), len(pairs) - 1)
            times = np.where(pairs[at] == ids, times, 0)
            sums = []
            for values in (times * best[at], times * counts[at]):
                total = np.zeros(len(batch), dtype=np.int64)
                np.add.at(total, text, values)
                sums.append(pa.array(total))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *sums], ["row", "n_best", "count_sum"])

    return aligned.where(F.size("pairs") > 0).select("row", "pairs", "times").mapInArrow(
        summed, "row string, n_best long, count_sum long")


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, most_shared: int = 4_000_000) -> DataFrame:
    """How the tokens of two tokenizers correspond in each row of `docs` (doc_id, text; other columns are ignored).

    `byte_file` is a byte-level vocabulary (a tokenizers JSON file whose ids
    follow the order of its merges) and
    `piece_file` a sentencepiece model that begins each text with a space and
    joins nothing across spaces; the first gets the same space. Returns one row
    per input row, repeated ones too: doc_id, n_a and n_b (ids of either),
    n_groups, n_links, n_best (links whose pair is in as many texts as any pair
    with the same first id), count_sum (over all links, in how many texts their
    pair is) and groups_sha256 (of all groups' ids). Texts that are NULL or
    empty, or that a tokenizer doesn't give back unchanged, have no tokens:
    zeros, and '' for the digest.

    The pairs' counts are looked up `most_shared` pairs at a time: what is
    broadcast has at most so many rows.
    """
    vocabulary_b = len(Pieces(byte_file, piece_file).bytes_b)
    aligned = Staged(aligned_texts(docs, byte_file, piece_file), "aligned-texts").df
    counts = Staged(pair_counts(aligned, vocabulary_b), "pair-counts").df
    parts = -(-counts.count() // most_shared)
    base = aligned.drop("pairs", "times")
    if not parts:
        return base.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.lit(0).cast("long").alias("n_best"),
                           F.lit(0).cast("long").alias("count_sum"), "groups_sha256")
    sums = None
    for part in range(parts):
        found = _looked_up(aligned, counts.where(F.col("pair") % parts == part))
        sums = found if sums is None else sums.unionByName(found)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return base.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")


def document_alignments(spark: SparkSession, folder: str, vocabulary_folder: str | None = None) -> DataFrame:
    """Every document's tokens under a byte-level and a sentencepiece vocabulary, aligned.

    `vocabulary_folder` holds byte_bpe_50k.json and piece_bpe_32k.model; by
    default it is the folder that TOKENIZER_DIR names.
    """
    files = vocabulary_folder or os.environ["TOKENIZER_DIR"]
    return align_tokens(table(spark, folder, "documents"), os.path.join(files, "byte_bpe_50k.json"),
                        os.path.join(files, "piece_bpe_32k.model"))
