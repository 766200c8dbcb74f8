"""Deal documents to shards of nearly equal bytes without splitting groups of equal texts.

Groups stand in the order of their text's hash.  The smallest capacity at which a greedy
pass needs no more than the wanted number of shards is found by binary search, and the
order is cut there.  The driver never sees the groups: it works on sums over ranges of
hashes and asks for finer sums only where a cut may fall.

Null texts have size one, like empty ones, and are one group with them.  Rows that repeat each count.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credlift.llm.storage import saved

# Each refinement splits a range of hashes into 2 ** LEVEL_BITS parts.
LEVEL_BITS = 12


@dataclass(frozen=True)
class HashRange:
    """Total size of the groups whose hash, shifted right by ``shift``, is ``prefix``."""

    first: int
    last: int
    size: int
    prefix: int
    shift: int

    @property
    def whole(self) -> bool:
        """Whether it holds a single group, which no cut may split."""
        return self.first == self.last


def greedy_ends(sizes: list[HashRange], capacity: int, shards: int, split: bool) -> list[int] | None:
    """Where each shard ends, as bytes from the start, if ``shards`` of ``capacity`` hold everything.

    With ``split``, ranges of several groups may be cut anywhere, which bounds what finer
    sums can achieve.
    """
    ends = np.cumsum([r.size for r in sizes]).tolist()
    at, cuts = 0, []
    for _ in range(shards):
        limit = at + capacity
        i = bisect_right(ends, limit)
        if i == len(ends):
            return cuts + [ends[-1]]
        before = ends[i - 1] if i else 0
        at = limit if split and not sizes[i].whole else max(before, at)
        cuts.append(at)
    return None


def smallest_capacity(sizes: list[HashRange], shards: int, split: bool) -> int:
    low, high = 0, sum(r.size for r in sizes)
    while low < high:
        middle = (low + high) // 2
        if greedy_ends(sizes, middle, shards, split) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _sums(rows: DataFrame, shift: int, within: list[HashRange] | None = None) -> list[HashRange]:
    """Sums over hash ranges; ``within`` restricts them to a few coarser ranges of one shift."""
    if within:
        rows = rows.where(F.shiftright("key", within[0].shift).isin([r.prefix for r in within]))
    found = rows.groupBy(F.shiftright("key", shift).alias("prefix")).agg(F.min("key"), F.max("key"), F.sum("size")).collect()
    return [HashRange(first, last, size, prefix, shift) for prefix, first, last, size in found]


def shard_starts(rows: DataFrame, shards: int) -> list[int]:
    """The smallest hash of each shard after the first; ``rows`` has the columns key and size."""
    ranges = sorted(_sums(rows, 64 - LEVEL_BITS), key=lambda r: r.first)
    while ranges:
        high = smallest_capacity(ranges, shards, split=False)
        low = smallest_capacity(ranges, shards, split=True)
        # a cut lies between where the tightest and the loosest greedy pass put it
        nearest, farthest = greedy_ends(ranges, low, shards, True), greedy_ends(ranges, high, shards, True)
        coarse = greedy_ends(ranges, high, shards, False)
        ends = np.cumsum([r.size for r in ranges]).tolist()
        spans = [(min(c) - high + low, max(c)) for c in zip(nearest, farthest, coarse)]
        open_ranges = [r for r, end in zip(ranges, ends)
                       if not r.whole and low < high and any(end - r.size < b and end > a for a, b in spans)]
        if not open_ranges:
            cuts = set(coarse[:-1])
            return [after.first for end, after in zip(ends, ranges[1:]) if end in cuts]
        kept = [r for r in ranges if r not in set(open_ranges)]
        for shift in {r.shift for r in open_ranges}:
            kept += _sums(rows, max(0, shift - LEVEL_BITS), [r for r in open_ranges if r.shift == shift])
        ranges = sorted(kept, key=lambda r: r.first)
    return []


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot, its gapless place in the shard."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("key")), "shard-sizes")
    shard = F.lit(0)
    for start in shard_starts(rows, shards):
        shard = shard + (F.col("key") >= F.lit(start)).cast("int")
    placed = saved(
        rows.withColumn("shard", shard).repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)), "shard-places")
    # one row per partition, then one per shard
    parts = placed.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))
    ranked = placed.join(F.broadcast(parts), "part").withColumn("rank", F.col("before") + F.col("place"))
    firsts = ranked.groupBy("shard").agg(F.min("rank").alias("first"))
    return ranked.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))
