"""Near-duplicate documents by order-preserving MinHash and alignment.

A text is a sequence of shingles (runs of five words); repeats of a shingle are
told apart by their number. For each of several hash functions, the sketch is
the two shingles with the smallest hashes, in the order in which the text has
them. Texts therefore share sketches when they have the same passages in the
same order. Texts that share one are aligned, within a band around the
diagonal that is as wide as the similarity asked for allows.

That finds most links. The others are found by each text's rarest shingles: two
similar texts always share some of them, so no link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.arrays import Words, mix64, shingles, text_pieces
from hireflow.llm.text import table
from hireflow.operators.components import connected_components
from hireflow.sinks.staging import Staged

SHINGLE_WORDS, SKETCHES = 5, 32
FILTER_BITS = 1 << 26
# Shingles whose frequency is known when the rarest ones are picked: those seen twice in one of so many texts.
ONE_IN, MOST_COMMON = 16, 500_000
SHARED = 16  # rarest shingles that two similar texts have in common, unless that takes common ones
TRIES = 8  # pairs of texts that are aligned at once to link two groups
_LAST = np.iinfo(np.uint64).max


def _numbered(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Shingle hashes in which the first, second, ... occurrence in a text differ."""
    keys = mix64(values + mix64(doc.astype(np.uint64), 3))
    order = np.argsort(keys, kind="stable")
    new = np.concatenate(([True], np.diff(keys[order]) != 0))
    first = np.flatnonzero(new)
    number = np.empty(len(keys), dtype=np.uint64)
    number[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return mix64(values + number * np.uint64(0xD6E8FEB86659FD93))


def numbered_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which texts have shingles, where those of each start, the place of each shingle's text among them, and the shingles."""
    runs = np.maximum(np.diff(words.doc_starts) - SHINGLE_WORDS + 1, 0)
    long = np.flatnonzero(runs)
    starts = np.cumsum(runs[long]) - runs[long]
    doc = np.repeat(np.arange(len(long)), runs[long])
    if not len(doc):
        return long, starts, doc, np.zeros(0, dtype=np.uint64)
    at = np.arange(len(doc)) - starts[doc] + words.doc_starts[long][doc]
    return long, starts, doc, _numbered(shingles(words.hashes, SHINGLE_WORDS)[at], doc)


def sketch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: two hashes of all its words in order, its number of words, and
    its sketches (rows of zeros for texts under five words)."""
    words = Words(texts)
    counts = np.diff(words.doc_starts)
    identity = np.zeros((len(texts), 2), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        place = (np.arange(len(words.hashes)) - np.repeat(words.doc_starts[:-1], counts)).astype(np.uint64)
        for salt in range(2):
            identity[filled, salt] = np.add.reduceat(mix64(words.hashes + mix64(place, 5), 7 + salt), words.doc_starts[filled])
    sketches = np.zeros((len(texts), SKETCHES), dtype=np.uint64)
    long, starts, doc, values = numbered_shingles(words)
    if len(long):
        for i in range(SKETCHES):
            hashes = mix64(values, 20 + i)
            picked = []
            for _ in range(2):
                low = np.minimum.reduceat(hashes, starts)
                hits = np.flatnonzero(hashes == low[doc])
                picked.append(hits[np.searchsorted(hits, starts)])
                hashes[picked[-1]] = _LAST
            early, late = np.minimum(*picked), np.maximum(*picked)
            sketches[long, i] = mix64(values[early] + mix64(values[late], 9), 11)
    return identity, counts, sketches


def rarest_shingles(texts: list[bytes], common: np.ndarray, seen: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its number of shingles, and how many of the rarest are given; then those of all texts in a row.

    At most 1 - `least` of a text's shingles have no partner in a similar text. All texts rank shingles alike, so when that many of the rarest and some more are
    given, similar texts have as many in common as the one with fewer more. One more is enough; up to `SHARED` are given, but none that is `common`
    beyond the first, or else all texts with a widespread passage would meet there. `common` (sorted)
    was `seen` so often; any ranking is right, but a good one lets few unlike texts meet.
    """
    long, starts, doc, values = numbered_shingles(Words(texts))
    sizes, given = np.zeros((2, len(texts)), dtype=np.int64)
    if not len(long):
        return sizes, given, values
    sizes[long] = np.diff(np.append(starts, len(values)))
    rank = mix64(values, 13) >> np.uint64(8)
    is_common = np.zeros(len(values), dtype=bool)
    if len(common):
        place = np.minimum(np.searchsorted(common, values), len(common) - 1)
        is_common = common[place] == values
        rank |= np.where(is_common, np.minimum(seen[place], 255), 0).astype(np.uint64) << np.uint64(56)
    order = np.lexsort((rank, doc))
    unmatched = np.floor((1 - least) * sizes[long] + 1e-9).astype(np.int64)
    more = np.clip(np.add.reduceat(~is_common, starts, dtype=np.int64) - unmatched, 1, SHARED)
    given[long] = np.minimum(unmatched + more, sizes[long])
    return sizes, given, values[order[np.arange(len(values)) - starts[doc] < given[long][doc]]]


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Insertions, deletions and replacements that turn `a` into `b`; most + 1 if more than `most`.

    Only the band of `most` places to either side of the diagonal is computed,
    a whole column of it at a time as the bits of one integer.
    """
    if abs(len(a) - len(b)) > most:
        return most + 1
    shared = min(len(a), len(b))
    differ = np.flatnonzero(a[:shared] != b[:shared])
    head = int(differ[0]) if len(differ) else shared
    a, b = a[head:], b[head:]
    shared = min(len(a), len(b))
    differ = np.flatnonzero(a[len(a) - shared:][::-1] != b[len(b) - shared:][::-1])
    tail = int(differ[0]) if len(differ) else shared
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not len(a) or not len(b):
        return max(len(a), len(b))
    if len(a) < len(b):
        a, b = b, a
    most = min(most, len(a))
    width = 2 * most + 2
    everything = (1 << width) - 1
    where: dict[int, int] = {}
    for i, symbol in enumerate(a.tolist()):
        where[symbol] = where.get(symbol, 0) | 1 << i
    # Bits are rows of the band; `up` and `down` say where the distance grows
    # or shrinks from one row to the next.
    up, down, distance = everything ^ ((1 << (width - most - 1)) - 1), 0, most
    corner, edge, start = 1 << (width - 1), 1 << (width - 2), most + 1 - width
    for column, symbol in enumerate(b.tolist()):
        match = where.get(symbol, 0)
        match = (match >> start if start >= 0 else match << -start) & everything
        diagonal = ((((match & up) + up) ^ up) | match | down) & everything
        right_up, right_down = down | (everything ^ (diagonal | up)), diagonal & up
        if column < len(a) - most:
            distance += not diagonal & corner
        else:
            distance += bool(right_up & edge) - bool(right_down & edge)
            edge >>= 1
        up = right_down | (everything ^ ((diagonal >> 1) | right_up))
        down = (diagonal >> 1) & right_up
        start += 1
    return min(distance, most + 1)


def similarity(a: bytes, b: bytes, least: float) -> float:
    """1 - edits / length over the shingles of two texts; 0 if under `least`."""
    one, other = (shingles(Words([text]).hashes, SHINGLE_WORDS) for text in (a, b))
    length = max(len(one), len(other))
    most = int((1 - least) * length + 1e-9)
    edits = edit_distance(one, other, most)
    return 1 - edits / length if length and edits <= most else 0.0


def sketches_of(docs: DataFrame) -> DataFrame:
    """(doc_id, key_a, key_b, n_words, sketches) for every row of `docs` (doc_id, text)."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sketch(texts) for _, texts in text_pieces(batch, "text")]
            if not found:
                continue
            identity, counts, sketches = (np.concatenate(x) for x in zip(*found, strict=True))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * SKETCHES, pa.int32()),
                                             pa.array(sketches.view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(key.astype(np.int64)) for key in identity.T),
                 pa.array(counts, pa.int64()), lists], ["doc_id", "key_a", "key_b", "n_words", "sketches"])

    return docs.select("doc_id", "text").mapInArrow(
        sketched, f"doc_id {id_type}, key_a long, key_b long, n_words long, sketches array<long>")


def meeting_places(texts: DataFrame, least: float) -> DataFrame:
    """(bucket, node): where similar texts meet, from `texts` (node, n_words, sketches).

    A bucket is a sketch and a range of lengths. The ranges overlap: two texts whose lengths allow the similarity asked for
    always share one, others mostly don't.
    """
    size = F.floor(F.log(F.col("n_words") - (SHINGLE_WORDS - 1)) / -float(np.log(least)))
    keys = F.transform("sketches", lambda s, i: F.xxhash64(i, s))
    return (texts.where(F.col("n_words") >= SHINGLE_WORDS)
            .select("node", F.explode(F.array(size, size + 1)).alias("size"), keys.alias("keys"))
            .select("node", "size", F.explode("keys").alias("key"))
            .select(F.xxhash64("key", "size").alias("bucket"), "node"))


def align(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The `pairs` (a, b) whose texts in `texts` (node, text) are at least `least` alike."""
    id_type = pairs.schema["a"].dataType.simpleString()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = batch.column("text_a"), batch.column("text_b")
            alike = [similarity(x.as_py().encode(), y.as_py().encode(), least) >= least
                     for x, y in zip(one, other, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        aligned, f"a {id_type}, b {id_type}")


def mostly_wanted(docs: DataFrame, wanted: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose `key` is in `wanted`, and a few others.

    Keys are looked up in a bitmap of `FILTER_BITS` places, which is broadcast:
    8 MB however many keys there are. The more keys, the more others come along,
    so this only spares texts a shuffle and a join has to follow.
    """
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    part, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = wanted.groupBy(part.alias("_part")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return (docs.withColumn("_part", part).join(F.broadcast(bitmaps), "_part")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns))


def similar_texts(docs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (a, b) between nodes of `texts` (node, n_words, sketches), whose text `docs` (doc_id, text) has.

    In every bucket all texts are aligned with one of them, its leader, so work
    grows with the number of texts in a bucket and not with its square. Similar
    texts share many buckets and so mostly meet through some leader; `links_between_groups`
    finds those that don't.
    """
    members = Staged(meeting_places(texts, least), "near-members")
    leaders = members.df.groupBy("bucket").agg(F.min("node").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = aligned_pairs(docs, members.df.join(leaders, "bucket").where("node <> a").select("a", F.col("node").alias("b")), least)
    members.discard()
    return links


def aligned_pairs(docs: DataFrame, pairs: DataFrame, least: float) -> DataFrame:
    """The distinct `pairs` (a, b) of ids whose texts in `docs` (doc_id, text) are at least `least` alike."""
    pairs = Staged(pairs.distinct(), "near-pairs")
    nodes = pairs.df.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Not a semi-join: the optimizer would move that below the bitmap, and shuffle all texts.
    read = Staged(mostly_wanted(docs.select("doc_id", "text"), nodes).join(nodes, "doc_id")
                  .groupBy(F.col("doc_id").alias("node")).agg(F.min("text").alias("text")), "near-texts")
    links = Staged(align(pairs.df, read.df, least), "near-links")
    pairs.discard()
    read.discard()
    return links.df


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that many texts hold, sorted, and how often they were seen in some of the texts."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(numbered_shingles(Words(texts))[3].view(np.int64))], ["key"])

    some = docs.where(F.pmod(F.xxhash64(F.lit("common"), "doc_id"), F.lit(ONE_IN)) == 0).select("text")
    found = (some.mapInArrow(listed, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1")
             .orderBy(F.desc("seen"), "key").limit(MOST_COMMON).toArrow())
    common, seen = found["key"].to_numpy().view(np.uint64), found["seen"].to_numpy()
    order = np.argsort(common)
    return common[order], seen[order]


def links_between_groups(docs: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Links (a, b) that join all `groups` (node, component) with similar texts, which `docs` (doc_id, text) has."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_pieces(batch, "text"):
                sizes, given, keys = rarest_shingles(texts, *common.value, least)
                ends = pa.array(np.concatenate(([0], np.cumsum(given))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array(sizes),
                     pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))], ["node", "size", "keys"])

    rare = Staged(docs.select("doc_id", "text").mapInArrow(picked, f"node {id_type}, size long, keys array<long>")
                  .join(groups, "node"), "near-rare")
    needed = F.size("keys") - F.floor((1 - least) * F.col("size") + 1e-9)
    rows = rare.df.select("node", "component", "size", needed.alias("needed"), F.explode("keys").alias("key"))
    shared = Staged(rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("key"), "near-shared")
    met = Staged(mostly_wanted(rows, shared.df, "key").join(shared.df, "key"), "near-met")
    rare.discard()
    shared.discard()
    one, other = (met.df.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "component", "size", "needed"))) for side in "ab")
    alike_in_size = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * least - 1e-6
    pairs = (one.join(other, "key").where((F.col("component_a") < F.col("component_b")) & alike_in_size)
             .groupBy(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
             .agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("needed_a", "needed_b")).alias("needed"),
                  F.min("component_a").alias("group_a"), F.min("component_b").alias("group_b")).where("shared >= needed"))
    pairs = Staged(pairs.drop("needed"), "near-candidates")
    met.discard()
    return links_that_join(docs, pairs, least)


def links_that_join(docs: DataFrame, pairs: Staged, least: float) -> DataFrame:
    """Links (a, b) among `pairs` (a, b, shared, group_a, group_b) that join all groups which any of the pairs links.

    A text that belongs to a large group is paired with most of it, though one link is enough. So each turn aligns at most
    `TRIES` pairs for every two groups, of those that share most, and then leaves out pairs whose texts have come together.
    Once at most twice as many pairs are left as the first turn takes, or a turn finds no link, all that are left are aligned.
    """
    links, few, is_stuck = [], None, False
    while True:
        best = Staged(pairs.df.groupBy("group_a", "group_b", F.pmod(F.xxhash64("a", "b"), F.lit(TRIES)))
                      .agg(F.max(F.struct("shared", "a", "b")).alias("best")).select("best.a", "best.b", "group_a", "group_b"), "near-best")
        few = few or 2 * best.df.count()
        if is_stuck or pairs.df.count() <= few:
            links.append(aligned_pairs(docs, pairs.df.select("a", "b"), least))
            best.discard()
            pairs.discard()
            return reduce(DataFrame.unionByName, links)
        links.append(aligned_pairs(docs, best.df.select("a", "b"), least))
        merged = connected_components(best.df.join(links[-1], ["a", "b"]).select(F.col("group_a").alias("a"), F.col("group_b").alias("b")))
        one, other = (F.coalesce(f"into_{side}", f"group_{side}") for side in "ab")
        left = Staged(pairs.df.join(best.df.select("a", "b"), ["a", "b"], "left_anti")
                      .join(merged.toDF("group_a", "into_a"), "group_a", "left").join(merged.toDF("group_b", "into_b"), "group_b", "left")
                      .select("a", "b", "shared", F.least(one, other).alias("group_a"), F.greatest(one, other).alias("group_b"))
                      .where("group_a <> group_b"), "near-candidates")
        is_stuck = merged.isEmpty()
        pairs.discard()
        best.discard()
        pairs = left


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Groups of near-duplicates among the rows of `docs` (doc_id, text; other columns are ignored).

    Two texts are linked when, shingle by shingle, at most 1 - `least` of the
    longer one has to be edited to get the other; groups follow links from
    text to text. Texts with the same words are always together, so are texts
    without any words (NULL among them); texts under five words have no other
    links. Returns one row per input row: doc_id, group_id (the smallest doc_id
    of the group) and kept (whether it is that document). Rows with the same id
    are one document. A row without an id belongs to its text's group and is
    kept only if no row of the group has an id.
    """
    sketched = Staged(sketches_of(docs), "sketches").df
    same = ["key_a", "key_b"]
    texts = Staged(sketched.groupBy(*same).agg(
        F.min("doc_id").alias("node"), F.min(F.struct("n_words", "sketches")).alias("s"))
        .select(*same, "node", "s.n_words", "s.sketches"), "distinct-texts").df
    nodes = texts.where(F.col("node").isNotNull())
    links = similar_texts(docs, nodes, least)
    # Repeated ids with different texts tie those texts together.
    ties = (sketched.join(texts.select(*same, "node"), same).where("doc_id <> node")
            .select(F.col("node").alias("b"), F.col("doc_id").alias("a"))
            .join(texts.select(F.col("node").alias("a")), "a", "left_semi"))
    found = connected_components(ties.select("a", "b").unionByName(links))
    all_nodes = nodes.select("node").distinct().join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    more = links_between_groups(docs, all_nodes, least)
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    named = (texts.select(*same, "node").join(groups, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("group_id")))
    return (sketched.select("doc_id", *same).join(named, same)
            .select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(table(spark, folder, "documents"))
