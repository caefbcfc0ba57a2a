"""Passages that stand in the corpus more than once, by factoring texts against blocks of all texts.

Every text is cut into overlapping blocks of words. A block is built around an
anchor: a short run of words whose hash is the smallest in each of the block's
windows. So wherever a window occurs again, it lies in a block with the same
anchor. The blocks of all texts, indexed by anchor, are the reference.

A text is factored from left to right. A block that stands elsewhere as a whole
lengthens the current factor. Where only its anchor does, the factor begins or
ends within the block, and this boundary is found by comparing single windows.
Factors at least a window long are the repeated passages.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.arrays import Words, mix64, shingles, text_pieces
from hireflow.llm.near_dedup import mostly_wanted
from hireflow.llm.text import table
from hireflow.sinks.staging import Staged

ANCHOR_WORDS = 10
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Runs:
    """Hashes of any runs of words, from sums over the words before each place."""

    def __init__(self, hashes: np.ndarray):
        powers = np.cumprod(np.full(len(hashes), _BASE, dtype=np.uint64), dtype=np.uint64)
        self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)))
        self._back = np.cumprod(np.full(len(hashes) + 1, _INVERSE, dtype=np.uint64), dtype=np.uint64)

    def hashes(self, first: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return mix64((self._sums[first + length] - self._sums[first]) * self._back[first], 2)


@dataclass
class Blocks:
    """The blocks of some texts: first word, number of windows, anchor and hash of each; and how many each text has."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    content: np.ndarray
    per_text: np.ndarray


def blocks_of(words: Words, window: int) -> Blocks:
    """`first` counts from each text's own first word. Texts shorter than a window have no block."""
    sizes = np.diff(words.doc_starts)
    run = min(ANCHOR_WORDS, window)
    grams = shingles(words.hashes, run)
    # The smallest hash and, of equal ones, the first place: found for spans of doubled length.
    low = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    span, places = 1, window - run + 1
    while span < places and len(low):
        step = min(span, places - span)
        low = np.minimum(low[:max(len(low) - step, 0)], low[step:])
        span += step
    inside = np.repeat(np.arange(len(sizes)), np.maximum(sizes - window + 1, 0))
    windows_before = np.cumsum(np.maximum(sizes - window + 1, 0)) - np.maximum(sizes - window + 1, 0)
    start = np.arange(len(inside)) - windows_before[inside] + words.doc_starts[:-1][inside]
    at = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(inside, prepend=-1) != 0))
    count = np.diff(np.append(new, len(start)))
    content = Runs(words.hashes).hashes(start[new], count + window - 1)
    return Blocks(start[new] - words.doc_starts[:-1][inside[new]], count, mix64(grams[at[new]], 3), content,
                  np.bincount(inside[new], minlength=len(sizes)))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()), pa.array(values))


def parsed_texts(texts: DataFrame, window: int) -> DataFrame:
    """Words and blocks of every row of `texts` (row, doc_id, text), with the digest of its words joined by one space."""
    id_type = texts.schema["doc_id"].dataType.simpleString()

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in text_pieces(batch, "text"):
                words = Words(piece, exact=True)
                blocks = blocks_of(words, window)
                digests = [hashlib.sha256(b" ".join(text.split())).hexdigest() for text in piece]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(x).slice(at, len(piece)) for x in ("row", "doc_id")), pa.array(np.diff(words.doc_starts), pa.int64()),
                     pa.array(digests), _lists(blocks.first.astype(np.int32), blocks.per_text),
                     _lists(blocks.windows.astype(np.int32), blocks.per_text), _lists(blocks.anchor, blocks.per_text),
                     _lists(blocks.content, blocks.per_text)],
                    ["row", "doc_id", "n_words", "words_sha256", "first", "windows", "anchor", "content"])

    return texts.mapInArrow(parsed, f"row long, doc_id {id_type}, n_words long, words_sha256 string, first array<int>, "
                                    "windows array<int>, anchor array<long>, content array<long>")


def boundary_windows(texts: DataFrame, blocks: DataFrame, window: int) -> DataFrame:
    """(row, start, anchor, window, n): every window of `blocks` (row, first, windows, anchor, n), read from `texts` (row, text)."""
    names = ["first", "windows", "anchor", "n"]
    wanted = blocks.groupBy("row").agg(F.collect_list(F.struct(*names)).alias("b")).select("row", *[F.col(f"b.{x}").alias(x) for x in names])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, piece in text_pieces(batch, "text"):
                words, own = Words(piece, exact=True), batch.slice(at, len(piece))
                first, windows, anchor, n = (own.column(x).flatten().to_numpy() for x in names)
                text = np.repeat(np.arange(len(piece)), np.asarray(own.column("first").value_lengths()))
                block = np.repeat(np.arange(len(first)), windows)
                start = first[block] + np.arange(len(block)) - np.repeat(np.cumsum(windows) - windows, windows)
                content = Runs(words.hashes).hashes(start + words.doc_starts[text[block]], window)
                yield pa.RecordBatch.from_pydict({
                    "row": own.column("row").to_numpy()[text[block]], "start": start.astype(np.int32), "anchor": anchor[block],
                    "window": content.view(np.int64), "n": n[block]})

    return (mostly_wanted(texts, wanted, "row").join(wanted, "row").select("row", "text", *names)
            .mapInArrow(cut, "row long, start int, anchor long, window long, n long"))


def factors(texts: DataFrame, blocks: DataFrame, window: int) -> DataFrame:
    """(row, first, windows): the windows of all texts that stand elsewhere too, neighbouring ones together.

    `blocks` has every block of `texts` (row, text): row, first, windows, anchor, content.
    """
    anchors = Staged(blocks.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"), F.max("content").alias("b"))
                     .where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("differ")), "shared-anchors")
    shared = Staged(mostly_wanted(blocks, anchors.df, "anchor").join(anchors.df, "anchor"), "shared-blocks")
    anchors.discard()
    # Where all blocks of an anchor are the same, each stands elsewhere as a whole.
    whole = shared.df.where("NOT differ").select("row", "first", "windows")
    counted = Staged(shared.df.where("differ").groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "windows")).alias("at")), "counted-blocks")
    repeated = shared.df.where("differ").join(counted.df.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    # The others begin or end a factor, or none: each of their windows is looked up on its own.
    single = Staged(boundary_windows(texts, counted.df.select("at.*", "anchor", "n"), window), "boundary-windows")
    elsewhere = single.df.groupBy("anchor", "window").agg(F.sum("n").alias("all")).where("all > 1").select("anchor", "window")
    partly = single.df.where("n = 1").join(elsewhere, ["anchor", "window"])
    return (whole.unionByName(repeated.select("row", "first", "windows"))
            .unionByName(partly.select("row", F.col("start").alias("first"), F.lit(1).alias("windows"))))


def without_factors(texts: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """(row, n_removed, spans, text): `texts` (row, text) without the words that `found` (row, first, windows) covers.

    Spans are the first word and length of each stretch that went. Texts without any are left out.
    """
    wanted = found.groupBy("row").agg(F.collect_list("first").alias("first"), F.collect_list("windows").alias("windows"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, first, windows in zip(*(batch.column(x) for x in ("text", "first", "windows")), strict=True):
                words = text.as_py().encode().split()
                first, windows = (np.asarray(x.values) for x in (first, windows))
                change = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + windows + window - 1, -1)
                edges = np.flatnonzero(np.diff(np.cumsum(change) > 0, prepend=False)).tolist()
                stretches = list(zip(edges[::2], edges[1::2], strict=True))
                removed.append(sum(end - begin for begin, end in stretches))
                spans.append([{"first": begin, "length": end - begin} for begin, end in stretches])
                ends, begins = [begin for begin, _ in stretches], [end for _, end in stretches]
                kept.append(b" ".join([w for begin, end in zip([0, *begins], [*ends, len(words)], strict=True) for w in words[begin:end]]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct({"first": pa.int64(), "length": pa.int64()}))), pa.array(kept, pa.binary()).cast(pa.string())],
                ["row", "n_removed", "spans", "text"])

    return (mostly_wanted(texts, wanted, "row").join(wanted, "row").select("row", "text", "first", "windows")
            .mapInArrow(cut, "row long, n_removed long, spans array<struct<first: long, length: long>>, text string"))


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Every row of `docs` (doc_id, text; other columns are ignored) without passages that the corpus repeats.

    Words are what stands between white space, unchanged. A word goes if it
    lies in any `window` consecutive words that start at another place too, in
    the same text or another. All copies go; what is left is not judged again.
    Returns one row per input row, repeated ones too: doc_id, n_words,
    n_removed, spans (first word and length of each stretch that went) and
    kept_sha256 (of the words that stay, joined by one space). NULL has no
    words; texts shorter than `window` words lose none.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    parsed = Staged(parsed_texts(texts, window), "parsed-texts")
    block = F.inline(F.arrays_zip("first", "windows", "anchor", "content"))
    texts = texts.where("text IS NOT NULL").select("row", "text")
    cut = without_factors(texts, factors(texts, parsed.df.select("row", block), window), window)
    removed = cut.select("row", "n_removed", "spans", F.sha2("text", 256).alias("sha256")).dropDuplicates(["row"])
    nothing = F.array().cast(removed.schema["spans"].dataType)
    return parsed.df.select("row", "doc_id", "n_words", "words_sha256").join(removed, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"), F.coalesce("spans", nothing).alias("spans"),
        F.coalesce("sha256", "words_sha256").alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated in the corpus, and what stays of it."""
    return remove_repeats(table(spark, folder, "documents"))
