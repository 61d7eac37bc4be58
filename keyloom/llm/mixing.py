"""Mixing sources to target weights by proportionate fair (Pfair) scheduling.

Each source's documents are cut into blocks of equal size. In an ideal mix all
sources are served side by side, each in proportion to its weight until it
runs out, one block in the time of each slot. A block may not come before the
slot in which the ideal mix begins it and must be placed by the one in which
that ends it. Taking in every slot the released block with the earliest
deadline meets all of these, so every source stays less than one block away
from its share at any point of the mix, and no document is left out or repeated.

The rule is the same for any number of rows and sources. The schedule has one
row for each block. It is worked out in order and written in stretches, so only
the list of sources and one stretch are in memory; Spark then places all rows.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyloom.llm.common import read_table
from keyloom.streaming.runner import fresh_dir

BLOCK_ROWS = 64
STRETCH = 1 << 18  # slots that are written at a time
UNIT = 1 << 52  # weights are counted in parts of their sum this small


class FairSchedule:
    """The slots of all blocks of sources with these numbers of blocks and weights."""

    def __init__(self, blocks: list[int], weights: list[float]):
        total = sum(weights)
        self.blocks, self.shares = blocks, [max(1, round(w / total * UNIT)) for w in weights]
        # In the ideal mix a source with share s has had s * v blocks at moment v, and runs out at blocks / s.
        ends = sorted((Fraction(n, s), n, s) for n, s in zip(blocks, self.shares))
        self.ends = [end for end, _, _ in ends]
        self.near_ends = [float(end) for end in self.ends]
        self.finished = [0, *accumulate(n for _, n, _ in ends)]  # blocks of the sources that ran out first
        self.left = [*accumulate((-s for _, _, s in ends), initial=sum(self.shares))]  # shares of the others

    def served(self, source: int, blocks: int) -> tuple[int, int]:
        """When the ideal mix has served so many blocks of a source, in slots, rounded down and up."""
        share = self.shares[source]
        moment = blocks / share
        out, last = bisect_left(self.near_ends, moment * (1 - 1e-15)), bisect_right(self.near_ends, moment * (1 + 1e-15))
        if out < last:  # too close for floating point
            out = bisect_right(self.ends, Fraction(blocks, share), out, last)
        parts = self.finished[out] * share + blocks * self.left[out]
        return parts // share, -(-parts // share)

    def slots(self) -> Iterator[tuple[int, int, int]]:
        """(source, block, slot) for all blocks, in the order of the slots."""
        release = [(0, i, 0) for i, n in enumerate(self.blocks) if n]
        ready: list[tuple[int, int, int, int]] = []
        for slot in range(sum(self.blocks)):
            while release and release[0][0] <= slot:
                _, i, block = heapq.heappop(release)
                following, deadline = self.served(i, block + 1)
                heapq.heappush(ready, (deadline, i, block, following))
            _, i, block, following = heapq.heappop(ready)
            yield i, block, slot
            if block + 1 < self.blocks[i]:
                heapq.heappush(release, (following, i, block + 1))


def fair_slots(blocks: list[int], weights: list[float]) -> list[list[int]]:
    """The slot of each block of each source, by the earliest deadline among released blocks."""
    slots: list[list[int]] = [[] for _ in blocks]
    for source, _, slot in FairSchedule(blocks, weights).slots():
        slots[source].append(slot)
    return slots


def block_slots(spark: SparkSession, blocks: list[int], weights: list[float], stretch: int = STRETCH) -> DataFrame:
    """The slot of each block of each source as a stored table: (__index, __block, __slot)."""
    names, path = ["__index", "__block", "__slot"], fresh_dir(spark, "mix-slots")
    rows = FairSchedule(blocks, weights).slots()
    while part := list(islice(rows, stretch)):
        table = pa.table([pa.array(column, pa.int64()) for column in zip(*part)], names=names)
        spark.createDataFrame(table).write.mode("append").parquet(path)
    return spark.read.schema(", ".join(f"{name} long" for name in names)).parquet(path)


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, source: str = "source",
                order_by: str = "doc_id", block_rows: int = BLOCK_ROWS, temperature: float = 2.0,
                bucket_rows: int = 2048, max_groups: int | None = None) -> DataFrame:
    """``docs`` with its place in a mix that follows ``weights``.

    ``weights`` gives each source's share of the blocks; without it, a source
    with n rows weighs n ** (1 / temperature), which lifts small sources. A
    source that ``weights`` doesn't name has weight 1; null is a source of its own.
    All rows are kept, with the columns ``mix_block`` (block within the
    source), ``mix_slot`` (the block's place in the mix) and ``mix_position``
    (the row's place: order by it to get the mix; gaps follow a source's last,
    shorter block). Within a source rows are shuffled by a hash of
    ``order_by``; equal rows get places in any order. Columns of these three names in
    the input are replaced; names that start with two underscores are reserved. With ``max_groups``, sources are
    dealt into so many groups by hash, be they few or many; a group has the weight of its sources, whose rows are
    shuffled together.

    Rows are numbered within buckets of about ``bucket_rows`` rows, and
    buckets by a running sum over their sizes, so a source that holds most
    rows is still numbered by many tasks. Buckets are ranges of the hash, so
    their number doesn't change the order."""
    made = ("mix_block", "mix_slot", "mix_position")
    given = F.lit(1.0)
    for name, weight in (weights or {}).items():
        given = F.when(F.col(source).eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(given)
    sizes = docs.groupBy(source).count().withColumn("__weight", given if weights else F.pow("count", F.lit(1 / temperature)))
    group = F.pmod(F.xxhash64(source), F.lit(max_groups)) if max_groups else F.col(source)
    groups = sizes.groupBy(group.alias("__source")).agg(F.sum("count").alias("n"), F.sum("__weight").alias("weight")).collect()
    if not groups:
        return docs.drop(*made).withColumns({c: F.lit(None).cast("long") for c in made})
    groups.sort(key=lambda r: (r[0] is not None, r[0]))
    # Every group's last block may be a short one.
    slots = block_slots(docs.sparkSession, [-(-r["n"] // block_rows) for r in groups], [r["weight"] for r in groups])
    kind = docs.select(group.alias("g")).schema["g"].dataType.simpleString()
    plan = docs.sparkSession.createDataFrame([(r[0], -(-r["n"] // bucket_rows), i) for i, r in enumerate(groups)],
                                             f"__source {kind}, __buckets long, __index long")

    kept = docs.drop(*made)
    dealt = (kept.withColumn("__group", group)
             .join(F.broadcast(plan), F.col("__group").eqNullSafe(F.col("__source")))
             .withColumn("__hash", F.xxhash64(F.lit("mix"), order_by))
             .withColumn("__bucket", F.floor((F.col("__hash") / F.lit(2.0**64) + 0.5) * F.col("__buckets"))))
    counts = dealt.groupBy("__source", "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("__source").alias("__s"), F.col("__bucket").alias("__b"),
                            F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    in_bucket = Window.partitionBy("__source", "__bucket").orderBy("__hash", order_by)
    numbered = (dealt.withColumn("__row", F.row_number().over(in_bucket) - 1)
                .join(offsets, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__bucket") == F.col("__b")))
                .withColumn("__row", F.col("__row") + F.col("__offset"))
                .withColumn("__block", F.floor(F.col("__row") / block_rows)))
    # No hint: Spark knows the size of the stored slots, one row for each block.
    return (numbered.join(slots, ["__index", "__block"])
            .select(*kept.columns, F.col("__block").alias("mix_block"), F.col("__slot").alias("mix_slot"),
                    (F.col("__slot") * block_rows + F.col("__row") % block_rows).alias("mix_position")))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every document in a mix of all sources, small ones lifted."""
    mix = mix_sources(read_table(spark, source_dir, "documents"))
    return mix.select("mix_position", "mix_slot", "mix_block", "source", "doc_id")
