"""Interleaving the sources of a corpus at target weights.

Documents are dealt out in blocks of one source each, one block per slot. Fair
(Pfair) scheduling keeps the mix right at every point, not just in total: with
weight w, the j-th block of a source (from 0) may not start before slot
floor(j / w) and must be placed before slot ceil((j + 1) / w). Taking, in each
slot, the released block with the earliest deadline meets every deadline, so
no source is ever a whole block ahead of or behind its share.

Weights are whole parts, so the schedule repeats after (sum of parts) slots. It
is worked out once for one round of slots and applied to all blocks by a join.
When the last block of a source is placed, a new phase starts, in which the
others share the slots by their weights; shares count from its first slot.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireflow.llm.text import table
from hireflow.sinks.staging import Staged

NO_SOURCE = ""


def interleave(parts: Mapping[str, int]) -> Iterator[tuple[str, int]]:
    """One round: (source, number of its block within the round) for every slot.

    Of blocks with the same deadline, that of the heaviest source goes first.
    """
    length = sum(parts.values())
    waiting = [(0, -(-length // n), source, 0) for source, n in sorted(parts.items()) if n]
    heapq.heapify(waiting)
    released: list[tuple[int, int, str, int]] = []
    for slot in range(length):
        while waiting and waiting[0][0] <= slot:
            _, deadline, source, block = heapq.heappop(waiting)
            heapq.heappush(released, (deadline, -parts[source], source, block))
        _, _, source, block = heapq.heappop(released)
        yield source, block
        if (following := block + 1) < parts[source]:
            heapq.heappush(waiting, (following * length // parts[source],
                                     -(-(following + 1) * length // parts[source]), source, following))


@dataclass
class Phase:
    first_slot: int
    length: int  # slots in a round
    slots: list[tuple[str, int]]  # of the first round, as far as the phase goes
    first_blocks: dict[str, int]  # of the sources that have a block in it


def phases(parts: Mapping[str, int], blocks: Mapping[str, int]) -> list[Phase]:
    """The schedule of all blocks; each phase ends with the last block of a source.

    It grows with the number of sources, not with the number of blocks.
    """
    left, plan, first_slot = {s: n for s, n in blocks.items() if n}, [], 0
    while left:
        length, slots, ends = sum(parts[s] for s in left), [], []
        for at, (source, block) in enumerate(interleave({s: parts[s] for s in left})):
            slots.append((source, block))
            times, last = divmod(left[source] - 1, parts[source])
            if block == last:
                ends.append(times * length + at + 1)
                if not times:
                    break
        end = min(ends)
        times, more = divmod(end, length)
        placed = Counter({s: times * parts[s] for s in left}) + Counter(source for source, _ in slots[:more])
        plan.append(Phase(first_slot, length, slots, {s: blocks[s] - left[s] for s in placed}))
        left = {s: n - placed[s] for s, n in left.items() if n > placed[s]}
        first_slot += end
    return plan


def source_ranks(docs: DataFrame, seed: int = 0, buckets: int = 4096) -> DataFrame:
    """(doc_id, source, rank): each source's documents in a repeatable shuffled order, from 0.

    A source is ranked in `buckets` pieces whose sizes are added up first, so
    no task sorts a whole source. NULL sources form one source named ''.
    """
    keyed = docs.select("doc_id", F.coalesce("source", F.lit(NO_SOURCE)).alias("source"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("order"))
    keyed = keyed.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    sizes = keyed.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select("source", "bucket", F.expr(
        "sum(n) OVER (PARTITION BY source ORDER BY bucket) - n").alias("before"))
    within = F.expr("row_number() OVER (PARTITION BY source, bucket ORDER BY order, doc_id) - 1")
    return (keyed.withColumn("within", within).join(before, ["source", "bucket"])
            .select("doc_id", "source", (F.col("before") + F.col("within")).alias("rank")))


def mix(docs: DataFrame, parts: Mapping[str, int], block_docs: int = 8, seed: int = 0) -> DataFrame:
    """Where each row of `docs` (doc_id, source; other columns are ignored) stands in the mix.

    `parts` gives each source's whole-numbered weight; a source that it does
    not name gets one part. A block is `block_docs` documents of one source
    (the last may be smaller). Returns one row per input row: doc_id, source,
    block (number within the source), slot (place of the block in the mix) and
    position (place of the document). Rows are never dropped or repeated:
    sources that run out leave their share to the rest. Repeated rows take a
    place each.
    """
    spark = docs.sparkSession
    ranked = Staged(source_ranks(docs, seed), "source-ranks").df
    # One row per source: as many as there are weights to set.
    blocks = {row["source"]: -(-row["n"] // block_docs)
              for row in ranked.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = {s: max(int(parts.get(s, 1)), 1) for s in blocks}
    places = [(source, phase.first_blocks[source], weights[source], block, phase.first_slot + at, phase.length)
              for phase in phases(weights, blocks) for at, (source, block) in enumerate(phase.slots)
              if source in phase.first_blocks]
    schedule = spark.createDataFrame(
        places, "source string, first_block long, quota long, nth long, first_slot long, length long")
    # A block's place: the phase it falls in, then its number within the round.
    starts = schedule.groupBy("source").agg(F.array_sort(F.collect_set(F.struct("first_block", "quota"))).alias("phases"))
    block = F.floor(F.col("rank") / block_docs)
    in_phase = ranked.withColumn("block", block).join(F.broadcast(starts), "source").withColumn(
        "phase", F.element_at(F.filter("phases", lambda p: p["first_block"] <= F.col("block")), -1))
    in_phase = in_phase.select(
        "doc_id", "source", "rank", "block", F.col("phase.first_block").alias("first_block"),
        F.expr("(block - phase.first_block) % phase.quota").alias("nth"),
        F.expr("(block - phase.first_block) div phase.quota").alias("round"))
    placed = in_phase.join(schedule.drop("quota"), ["source", "first_block", "nth"])
    return placed.select("doc_id", "source", "block", (F.col("first_slot") + F.col("round") * F.col("length")).alias("slot"),
                         (F.col("rank") % block_docs).alias("within")).select(
        "doc_id", "source", "block", "slot", (F.col("slot") * block_docs + F.col("within")).alias("position"))


def tempered_parts(docs: DataFrame, exponent: float = 0.7, parts: int = 1000) -> dict[str, int]:
    """Weights in proportion to (documents of the source) ** `exponent`, in about
    `parts` parts: below 1, small sources get more than their size."""
    sizes = {row["source"]: row["n"] ** exponent for row in
             docs.groupBy(F.coalesce("source", F.lit(NO_SOURCE)).alias("source")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    return {source: max(round(parts * size / total), 1) for source, size in sizes.items()}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a mix that favours small sources."""
    docs = table(spark, folder, "documents")
    return mix(docs, tempered_parts(docs))
