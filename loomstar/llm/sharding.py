"""Deal documents into shards of nearly equal size, equal texts together.

Groups of equal texts are ordered by a hash, and a shard takes a contiguous run of them.
The largest shard is made as small as such runs allow: a binary search finds the
smallest capacity with which filling shard after shard needs no more than the number
asked for, and the cuts keep to that capacity.

The search works on ranges of the hash with their summed sizes, not on groups. A range
counts once as a whole, which gives a capacity that surely suffices, and once as if it
could be cut anywhere, which gives one that is surely needed. While the two differ, the
ranges where the cuts fall are divided further. Few ranges exist at a time, whatever
the number of documents; all else is done by Spark's own functions.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import stored

OVERHEAD = 16  # bytes that every document takes besides its text
HASH_BITS = 63
FIRST_BITS = 12  # the search begins with 2**12 ranges of the hash
MORE_BITS = 6  # a range that needs a closer look is divided into 2**6


@dataclass(frozen=True)
class Range:
    """Groups whose hash begins with the same ``bits`` bits as ``start``."""

    start: int
    bits: int
    size: int
    single: bool  # it holds one group, which is never cut


@dataclass(frozen=True)
class ShardPlan:
    """Shard i holds hashes from ``cuts[i - 1]`` up to ``cuts[i]``; each group in ``alone`` has a later shard."""

    cuts: list[int]
    alone: list[int]
    capacity: int  # the smallest that suffices for the shards made by cuts

    def shard(self, place: Column) -> Column:
        """The shard of a document with the hash ``place``."""
        by_cut = F.lit(0)
        if self.cuts:
            by_cut = F.size(F.filter(F.array(*[F.lit(c) for c in self.cuts]), lambda cut: cut <= place))
        own = F.array_position(F.array(*[F.lit(a) for a in self.alone]), place) if self.alone else F.lit(0)
        return F.when(own > 0, own + len(self.cuts)).otherwise(by_cut).cast("int")


def text_place(text: str | Column = "text") -> Column:
    """Where a text stands in the order of groups: a hash, so that order does not follow content."""
    column = F.col(text) if isinstance(text, str) else text
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(column.cast("string"), F.lit(""))), 64 - HASH_BITS)


def document_bytes(text: str = "text") -> Column:
    """UTF-8 bytes of the text (none for NULL) and the overhead of a document."""
    return (F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + OVERHEAD).cast("long")


def _smallest(low: int, high: int, suffices: Callable[[int], bool]) -> int:
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if suffices(middle) else (middle + 1, high)
    return low


class _Filling:
    """Filling shards in order from ``ranges``, with positions counted in bytes from the start."""

    def __init__(self, ranges: list[Range], shards: int):
        self.ranges, self.shards = ranges, shards
        self.ends = list(accumulate(r.size for r in ranges))
        self.total = self.ends[-1]

    def reach(self, start: int, capacity: int, divide: bool) -> int:
        """How far a shard goes that begins at ``start``."""
        whole = bisect_right(self.ends, start + capacity)
        if whole < len(self.ends) and divide and not self.ranges[whole].single:
            return start + capacity
        return max(start, self.ends[whole - 1] if whole else 0)

    def stops(self, capacity: int, divide: bool) -> list[int]:
        found = [0]
        for _ in range(self.shards):
            found.append(self.reach(found[-1], capacity, divide))
        return found[1:]

    def capacity(self, divide: bool) -> int:
        least = -(-self.total // self.shards)
        return _smallest(least, self.total, lambda c: self.stops(c, divide)[-1] == self.total)

    def undecided(self, low: int, high: int) -> list[Range]:
        """Ranges in which a cut may fall for some capacity from ``low`` to ``high``."""
        found = {}
        for a, b in zip(self.stops(low, True), self.stops(high, True)):
            for k in range(bisect_right(self.ends, a), min(bisect_right(self.ends, b) + 1, len(self.ends))):
                if not self.ranges[k].single:
                    found[self.ranges[k].start] = self.ranges[k]
        return list(found.values())

    def cuts(self, capacity: int) -> list[int]:
        """Hashes at which shards begin: as even as whole ranges and the capacity allow."""
        needed = [self.total]  # from the last shard back: how far it must reach, so that the later ones suffice
        for _ in range(self.shards - 1):
            first = bisect_right(self.ends, needed[-1] - capacity - 1)
            needed.append(self.ends[first] if needed[-1] > capacity else 0)
        cuts, at = [], 0
        for left, least in zip(range(self.shards, 1, -1), needed[:0:-1]):
            even = at + (self.total - at) // left
            k = bisect_right(self.ends, even)
            around = [self.ends[k - 1] if k else 0, self.ends[min(k, len(self.ends) - 1)]]
            nearest = min(around, key=lambda end: abs(end - even))
            at = min(self.reach(at, capacity, False), max(nearest, least, at))
            if at < self.total:
                cuts.append(self.ranges[bisect_right(self.ends, at)].start)
        return cuts


def _ranges(groups: DataFrame, bits: int) -> list[Range]:
    """Ranges of equal first ``bits`` bits that hold groups, in order."""
    shift = HASH_BITS - bits
    found = groups.groupBy(F.shiftright("place", shift).alias("first")).agg(
        F.sum("size").alias("size"), F.count("*").alias("groups")
    )
    return [Range(r["first"] << shift, bits, r["size"], r["groups"] == 1) for r in found.collect()]


def plan_shards(groups: DataFrame, shards: int) -> ShardPlan:
    """Cuts for groups (``place``, ``size``; one row per group) with the smallest largest shard.

    A group above the mean of what is left would leave other shards empty, so it gets
    a shard of its own first; fewer groups than shards can be that large.
    """
    size = groups.agg(F.sum("size")).first()[0] or 0
    alone, left = [], shards
    for row in groups.orderBy(F.desc("size"), "place").limit(shards - 1).collect():
        if row["size"] * left <= size:
            break
        alone.append(row["place"])
        size, left = size - row["size"], left - 1
    rest = groups.where(~F.col("place").isin(alone)) if alone else groups
    ranges = sorted(_ranges(rest, FIRST_BITS), key=lambda r: r.start)
    if not ranges:
        return ShardPlan([], alone, 0)
    while True:
        filling = _Filling(ranges, left)
        low, high = filling.capacity(divide=True), filling.capacity(divide=False)
        closer = filling.undecided(low, high) if low < high else []
        if not closer:
            return ShardPlan(filling.cuts(high), alone, high)
        kept = {r.start: r for r in ranges}
        for bits in sorted({r.bits for r in closer}):
            firsts = [r.start >> HASH_BITS - bits for r in closer if r.bits == bits]
            for first in firsts:
                del kept[first << HASH_BITS - bits]
            inside = rest.where(F.shiftright("place", HASH_BITS - bits).isin(firsts))
            kept.update({r.start: r for r in _ranges(inside, min(bits + MORE_BITS, HASH_BITS))})
        ranges = [kept[start] for start in sorted(kept)]


def in_shards(documents: DataFrame, shards: int, *kept: Column) -> DataFrame:
    """Deal all documents into shards 0 to ``shards - 1`` with nearly equal bytes.

    Returns per row ``doc_id``, ``size`` (bytes of the text and 16), the columns ``kept``,
    ``shard`` and ``slot`` (its place in the shard, gapless from 0). Documents of equal text
    share a shard; a NULL text counts as empty. Rows without an id and repeated rows are
    dealt like others. With few texts some shards stay empty.

    The texts are read once. Their sizes are added up per group before the shuffle, and a
    shard's rows are numbered by many tasks: each knows how many rows precede its own.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), document_bytes().alias("size"), text_place().alias("place"), *kept)
    sized = stored(rows, "document_sizes")
    groups = stored(sized.groupBy("place").agg(F.sum("size").alias("size")), "text_groups")
    plan = plan_shards(groups, shards)
    order = ["shard", "place", "doc_id"]
    dealt = sized.withColumn("shard", plan.shard(F.col("place"))).repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = stored(dealt.withColumns({"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}), "dealt_documents")
    parts = dealt.groupBy("shard", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("shard", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("offset"))
    numbered = dealt.join(F.broadcast(parts), ["shard", "part"])  # one row per task and shard border
    return numbered.select(*[c for c in sized.columns if c != "place"], "shard", (F.col("at") + F.col("offset")).alias("slot"))


def write_shards(documents: DataFrame, shards: int, folder: str) -> ShardPlan:
    """Write the documents with all their columns under ``folder``, one folder ``shard=<n>`` per shard."""
    groups = stored(documents.groupBy(text_place().alias("place")).agg(F.sum(document_bytes()).alias("size")), "text_groups")
    plan = plan_shards(groups, shards)
    placed = documents.withColumn("shard", plan.shard(text_place()))
    placed.repartitionByRange("shard", text_place()).write.partitionBy("shard").parquet(folder)
    return plan
