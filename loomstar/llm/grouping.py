"""Shared steps of the similarity joins: bounded groups, complete runs and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.session import stored


def in_tiles(rows: DataFrame, keys: Sequence[str], member: str, weight: str, limit: int) -> DataFrame:
    """Deal the rows of every key into tiles that one task can hold, keeping every pair together once.

    A key whose summed ``weight`` exceeds ``limit`` is split into parts by a hash of
    ``member``; each tile holds two of its parts (or one, compared with itself). Adds
    ``part``, ``tile_a`` and ``tile_b``; tile (a, b) compares part a with part b.
    """
    totals = rows.groupBy(*keys).agg(F.sum(weight).alias("total")).where(F.col("total") > limit)
    heavy = stored(totals.select(*keys, F.ceil(F.col("total") / limit).cast("int").alias("parts")), "heavy_groups")
    parts = F.coalesce("parts", F.lit(1))
    split = rows.join(heavy, list(keys), "left").withColumn("part", F.pmod(F.xxhash64(member), parts).cast("int"))
    other = F.explode(F.sequence(F.lit(0), parts - 1)).alias("other")
    return split.select(*rows.columns, "part", other).select(
        *rows.columns, "part", F.least("part", "other").alias("tile_a"), F.greatest("part", "other").alias("tile_b")
    )


def complete_runs(frames: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches of sorted rows in which no run of equal keys is cut, each with the runs' bounds."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = int(_run_bounds(frame, keys)[-2])  # where the frame's last run, which may go on, begins
        goes_on = bool(held) and all(held[-1][k].iloc[-1] == frame[k].iloc[0] for k in keys)
        if goes_on and not last:
            held.append(frame)
            continue
        if last:
            held.append(frame.iloc[:last])
        if held:
            yield _whole(held, keys)
        held = [frame.iloc[last:]]
    if held:
        yield _whole(held, keys)


def _whole(frames: list[pd.DataFrame], keys: Sequence[str]) -> tuple[pd.DataFrame, np.ndarray]:
    frame = pd.concat(frames, ignore_index=True)
    return frame, _run_bounds(frame, keys)


def _run_bounds(frame: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    change = np.zeros(len(frame) - 1, bool)
    for k in keys:
        values = frame[k].to_numpy()
        change |= values[1:] != values[:-1]
    return np.concatenate([[0], np.flatnonzero(change) + 1, [len(frame)]])


def spanning_links(
    size: int, side: np.ndarray | None, near: Callable[[int, np.ndarray], np.ndarray]
) -> list[tuple[int, int]]:
    """Links that connect exactly the items which chains of near pairs connect, without listing all pairs.

    ``near(i, others)`` tells which of ``others`` are near item ``i``. With ``side``
    given, only pairs of different sides count. Items already reached are not
    compared again, so a dense group costs one comparison per item.
    """
    links, left = [], np.arange(size)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            open_to = left if side is None else left[side[left] != side[item]]
            if not len(open_to):
                continue
            found = open_to[near(item, open_to)]
            if len(found):
                links += [(item, int(x)) for x in found]
                queue += found.tolist()
                left = np.setdiff1d(left, found, assume_unique=True)
    return links


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component_id`` (the smallest id reachable) of every id that ``links`` (a, b) names.

    Alternates two steps until nothing changes: every id links its larger neighbours,
    then its smaller ones, to the smallest id it knows. The number of rounds grows with
    the logarithm of the longest chain, and links never leave the executors.
    """
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = stored(pairs.distinct(), "links")
    before, now = None, _fingerprint(edges)
    while before != now:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.where("u <> v").distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        merged = small.union(lowest.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        edges = stored(merged, "links")
        before, now = now, _fingerprint(edges)
    found = edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
    return found.union(edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """One row that changes with the set of links: their number and the sum of their hashes."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())
