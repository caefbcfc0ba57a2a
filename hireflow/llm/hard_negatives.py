"""Hard negatives: vectors of another class that are nearly as close to an anchor as one of its own class.

Every vector is stored with the mean and the deviation of its segments. The
product of two vectors' means, plus or minus the product of their deviations,
bounds their score. Bounds from a few long segments rule out most rows, those
from shorter segments more; only what is left is scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireflow.sinks.staging import Staged

SEGMENTS = (4, 16)  # from coarse to fine
_SLICE = 2048  # rows scored at a time
# Widens deviations by this part of the vector's length, far more than rounding can take off.
_SLACK = 1e-3


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of each vector's segments, for all levels of `SEGMENTS` in a row.

    Both are scaled so that their plain products add up to a score's bounds.
    """
    means, deviations = [], []
    slack = _SLACK * np.sqrt((vectors ** 2).sum(1))
    for count in SEGMENTS:
        for part in np.array_split(vectors, count, axis=1):
            width = max(part.shape[1], 1)
            mean = part.sum(1) / width
            means.append(mean * np.sqrt(width))
            deviations.append(np.sqrt(((part - mean[:, None]) ** 2).sum(1)) + slack)
    return np.stack(means, 1).astype(np.float32), np.stack(deviations, 1).astype(np.float32)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; shorter ones end in zeros."""
    lengths = np.asarray(column.value_lengths())
    rows = np.zeros((len(column), width), dtype=np.float32 if column.type.value_type == pa.float32() else np.float64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def with_summaries(vectors: DataFrame, width: int) -> DataFrame:
    """`vectors` (vec_id, label, vector) with the means and deviations of their segments."""
    def summarised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means, deviations = (pa.array(list(x), pa.list_(pa.float32())) for x in summaries(_matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([*batch.columns, means, deviations], [*batch.schema.names, "means", "deviations"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(summarised, f"{types}, means array<float>, deviations array<float>")


class Search:
    """The best rows for some anchors, over all rows shown so far.

    Each anchor has one or more bands of scores (`low` to `high`: a row of each
    per anchor); for each band the `most` highest scores within it are kept,
    equal ones by the smaller id.
    """

    def __init__(self, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, most: int):
        self.anchors, self.low, self.high, self.same_label, self.most = anchors, low, high, same_label, most
        self.need = low.copy()  # a row has to reach this score to matter
        self.band, self.score, self.vec_id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def show(self, rows: dict[str, np.ndarray]) -> None:
        a = self.anchors
        possible = (a["label"][:, None] == rows["label"]) == self.same_label
        possible &= a["vec_id"][:, None] != rows["vec_id"]
        least, highest, begin = self.need.min(1)[:, None], self.high.max(1)[:, None], 0
        for count in SEGMENTS:
            level = slice(begin, begin + count)
            left = np.flatnonzero(possible.any(0))
            middle = a["means"][:, level] @ rows["means"][left, level].T
            spread = a["deviations"][:, level] @ rows["deviations"][left, level].T
            possible = possible[:, left] & (middle + spread >= least) & (middle - spread <= highest)
            rows = {name: x[left] for name, x in rows.items()}
            begin += count
        left = np.flatnonzero(possible.any(0))
        scores = a["vector"] @ rows["vector"][left].T
        possible, bands = possible[:, left], self.low.shape[1]
        found = [(self.band, self.score, self.vec_id)]
        for k in range(bands):
            anchor, row = np.nonzero(possible & (scores >= self.need[:, k:k + 1]) & (scores <= self.high[:, k:k + 1]))
            found.append((anchor * bands + k, scores[anchor, row], rows["vec_id"][left][row]))
        band, score, vec_id = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((vec_id, -score, band))
        band = band[order]
        rank = np.arange(len(band)) - np.searchsorted(band, band)
        kept = order[rank < self.most]
        self.band, self.score, self.vec_id = band[rank < self.most], score[kept], vec_id[kept]
        full = np.flatnonzero(rank == self.most - 1)
        self.need.ravel()[band[full]] = score[order[full]]


def best_rows(index: DataFrame, anchors: DataFrame, width: int, same_label: bool, most: int) -> DataFrame:
    """(anchor_id, band, vec_id, score, rank): each anchor's best rows of `index` in each of its bands.

    `anchors` are rows of `index` with `bands`, a list of (band, low, high);
    they are broadcast, so the caller bounds their number.
    """
    def columns(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
        whole = {name: table.column(name).combine_chunks() if isinstance(table, pa.Table) else table.column(name)
                 for name in ("vec_id", "label", "vector", "means", "deviations")}
        return {name: whole[name].to_numpy(zero_copy_only=False) for name in ("vec_id", "label")} | {
            "vector": _matrix(whole["vector"], width)} | {
            name: _matrix(whole[name], sum(SEGMENTS)) for name in ("means", "deviations")}

    known = anchors.toArrow()
    bands = known.column("bands").to_pylist()
    low, high = np.full((len(bands), max([1, *map(len, bands)])), np.inf), np.full((len(bands), max([1, *map(len, bands)])), -np.inf)
    for i, own in enumerate(bands):
        for k, band in enumerate(own):
            low[i, k], high[i, k] = band["low"], band["high"]
    shared = index.sparkSession.sparkContext.broadcast((columns(known), low, high))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, low, high = shared.value
        search = Search(known, low, high, same_label, most)
        for batch in batches:
            for first in range(0, len(batch), _SLICE):
                search.show(columns(batch.slice(first, _SLICE)))
        anchor, band = np.divmod(search.band, low.shape[1])
        yield pa.RecordBatch.from_pydict({"anchor_id": known["vec_id"][anchor], "band": band.astype(np.int32),
                                          "vec_id": search.vec_id, "score": search.score.astype(np.int64)})

    found = index.mapInArrow(searched, "anchor_id long, band int, vec_id long, score long")
    by_score = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, anchor_every: int = 50, positives: int = 5, negatives: int = 3, scale: int = 256,
                   least_percent: int = 50, most_percent: int = 95, most_anchors: int = 4096) -> DataFrame:
    """Hard negatives among the rows of `vectors` (vec_id, label, embedding; other columns are ignored).

    A score is the inner product of two vectors whose components are rounded
    down to whole multiples of 1 / `scale`; it is exact up to 2**53. Anchors are
    the rows whose id is divisible by `anchor_every`. An anchor's positives are
    its `positives` best rows with the same label; for each, its negatives are
    the `negatives` best rows of other labels that score between
    `least_percent` and `most_percent` of the positive. Equal scores go by the
    smaller id. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows without an id or label, and vectors that are NULL or hold a NULL, NaN
    or infinite component, take no part. Rows with the same id count as one, the
    smallest by label and vector. Shorter vectors are filled up with zeros.
    All rows are compared with `most_anchors` anchors at a time.
    """
    spark = vectors.sparkSession
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
              .where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~unusable))
    scaled = F.transform("embedding", lambda x: x * scale - F.pmod(x * scale, F.lit(1.0)))
    rows = usable.groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("vector"))).alias("row")).select("vec_id", "row.*")
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    index = Staged(with_summaries(rows, width), "vector-index").df
    anchors = index.where(F.col("vec_id") % anchor_every == 0)
    parts = max(1, -(-anchors.count() // most_anchors))
    result = None
    for part in range(parts):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part)
        everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
        near = Staged(best_rows(index, own.withColumn("bands", everything), width, True, positives), "positives").df
        # 100 * negative lies between these percentages of the positive; scores are whole numbers.
        bands = near.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct(
            "rank", F.ceil(F.col("score") * least_percent / 100.0).cast("double").alias("low"),
            F.floor(F.col("score") * most_percent / 100.0).cast("double").alias("high")))).alias("bands"))
        found = best_rows(index, own.join(bands, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id"), width, False, negatives)
        pairs = near.select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"),
                            F.col("score").alias("positive_score"))
        mined = pairs.join(found, ["anchor_id", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))
        result = mined if result is None else result.unionByName(mined)
    return result
