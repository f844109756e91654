"""Near-duplicate embeddings of equal label by a subspace pigeonhole join.

Unit vectors with cosine of at least c lie within a squared distance of 2 - 2c. After
a rotation that spreads every vector evenly, its coordinates are cut into blocks of a
few dimensions. If the whole squared distance keeps within the budget, then that of
at least one block keeps within the block's proportional share. Each block is thus
range-joined on its own: a vector goes to its own cell of a grid over half of the
block's dimensions and to the later cells that its range touches. Inside a cell, sets of
vectors are split again and again along the dimension in which they spread most, and
only those near a split are compared across it. Pairs that meet within the block's
share are verified on the stored vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.grouping import complete_runs, connected_components, in_tiles, stored
from loomstar.llm.text_scan import SHORT_ROWS, hand_over, mix

BLOCK = 8  # dimensions in a block
GRID = 4  # of these the dimensions with grid cells
CELL = 4.0  # width of a grid cell in units of the range searched
TILE_VECTORS = 4096  # vectors compared in one task
PAIRS = 100_000  # pairs verified at a time
FEW = 2_000  # pairs not worth another split
SLACK = 1e-9  # added to the budget so that rounding never loses a pair

_OFFSETS = np.array(list(product((-1, 0, 1), repeat=GRID)))


def rotate(vectors: np.ndarray) -> np.ndarray:
    """Flip signs at random (the same way for all) and apply a Hadamard transform.

    Each output depends on its own row only, to the last bit, so every task that
    rotates a vector gets the same coordinates.
    """
    width = max(BLOCK, 1 << (vectors.shape[1] - 1).bit_length())
    out = np.zeros((len(vectors), width))
    signs = np.where(mix(np.arange(1, vectors.shape[1] + 1)) >> np.uint64(63), 1.0, -1.0)
    out[:, : vectors.shape[1]] = vectors * signs
    half = 1
    while half < width:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(out.shape)
        half *= 2
    return out / np.sqrt(width)


def _units(raw: np.ndarray) -> np.ndarray:
    return raw / np.sqrt((raw * raw).sum(axis=1, keepdims=True))


def _cells(cosine: float):
    """For each vector the grid cells of all blocks in which it takes part."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, rows in frame.groupby("size", sort=False):
                for at in range(0, len(rows), 1024):
                    part = rows.iloc[at : at + 1024]
                    turned = rotate(_units(np.array(part["vector"].tolist(), dtype=np.float64)))
                    blocks = turned.shape[1] // BLOCK
                    reach = np.sqrt((2 - 2 * cosine) / blocks + SLACK)
                    found = [[] for _ in range(len(part))]
                    for b in range(blocks):
                        scaled = turned[:, b * BLOCK : b * BLOCK + GRID] / (reach * CELL)
                        home = np.floor(scaled)
                        inside = scaled - home
                        for offset in _OFFSETS[len(_OFFSETS) // 2 :]:  # a pair meets once: in the later home cell
                            gap = np.where(offset > 0, 1 - inside, np.where(offset < 0, inside, 0.0))
                            near = np.flatnonzero((gap * gap).sum(axis=1) <= 1.001 / CELL**2)
                            cell = home[near] + offset
                            key = np.zeros(len(near), np.uint64) + np.uint64(b + 1)
                            for k in range(GRID):
                                key = mix(key + cell[:, k].astype(np.int64).astype(np.uint64))
                            for row, value in zip(near.tolist(), key.astype(np.int64).tolist()):
                                found[row].append((b, value, not offset.any()))
                    yield pd.DataFrame(
                        {
                            "vec_id": part["vec_id"].to_numpy(),
                            "copies": part["copies"].to_numpy(),
                            "label": part["label"].to_numpy(),
                            "vector": part["vector"].to_numpy(),
                            "cells": [[{"block": b, "cell": c, "home": h} for b, c, h in x] for x in found],
                        }
                    )

    return run


RUN = ["label", "size", "block", "cell", "tile_a", "tile_b"]


def _links(cosine: float):
    """Per tile: how many vectors each one links with, and links that connect the same groups.

    A pair that several blocks would find counts in the first of them only.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, bounds in complete_runs(frames, RUN):
            ids, copies, part = (frame[c].to_numpy() for c in ("vec_id", "copies", "part"))
            home, vectors, out = frame["home"].to_numpy(bool), frame["vector"].to_numpy(), []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                lo, hi = int(bounds[k]), int(bounds[k + 1])
                crossing = frame["tile_a"].iloc[lo] != frame["tile_b"].iloc[lo]
                links = _linked(
                    np.array(vectors[lo:hi].tolist(), dtype=np.float64),
                    int(frame["block"].iloc[lo]),
                    home[lo:hi],
                    part[lo:hi] if crossing else None,
                    cosine,
                )
                count, root = np.zeros(hi - lo, np.int64), np.arange(hi - lo)
                for a, b in links:
                    np.add.at(count, a, copies[lo:hi][b])
                    np.add.at(count, b, copies[lo:hi][a])
                    for x, y in zip(a.tolist(), b.tolist()):
                        while root[x] != x:
                            root[x] = x = root[root[x]]
                        while root[y] != y:
                            root[y] = y = root[root[y]]
                        root[max(x, y)] = min(x, y)
                for x in np.flatnonzero(count):
                    out.append((ids[lo + x], ids[lo + root[x]], count[x]))
            yield pd.DataFrame(out, columns=["a", "b", "n_links"], dtype="int64")

    return run


def near_sets(points: np.ndarray, side: np.ndarray | None, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """Sets of rows to compare: all pairs within the first set, or between the two.

    Together they hold every pair of ``points`` within ``reach`` exactly once, and few others.
    With ``side`` given, only pairs of different sides count.
    """
    everyone = np.arange(len(points))
    waiting = [(everyone, None)] if side is None else [(everyone[side == side.min()], everyone[side != side.min()])]
    while waiting:
        a, b = waiting.pop()
        pairs = len(a) * (len(a) - 1) // 2 if b is None else len(a) * len(b)
        if not pairs:
            continue
        own = points[a if b is None else np.concatenate([a, b])]
        spread = np.ptp(own, axis=0)
        k = int(spread.argmax())
        if pairs <= FEW or spread[k] <= 3 * reach:
            yield a, b
            continue
        cut = np.median(own[:, k])
        if cut == own[:, k].max():
            cut = np.nextafter(cut, -np.inf)
        parts = [(rows[points[rows, k] <= cut], rows[points[rows, k] > cut]) for rows in ((a,) if b is None else (a, b))]
        strips = [(low[points[low, k] >= cut - reach], high[points[high, k] <= cut + reach]) for low, high in parts]
        if b is None:
            waiting += [(parts[0][0], None), (parts[0][1], None), strips[0]]
        else:
            waiting += list(zip(*parts)) + [(strips[0][0], strips[1][1]), (strips[0][1], strips[1][0])]


def _linked(raw: np.ndarray, block: int, home: np.ndarray, side: np.ndarray | None, cosine: float):
    """Pairs of rows that reach the cosine and whose first block within its share is ``block``."""
    units = _units(raw)
    turned = rotate(units)
    share = (2 - 2 * cosine) / (turned.shape[1] // BLOCK) + SLACK
    own = turned[:, block * BLOCK : (block + 1) * BLOCK]
    for first, second in near_sets(own, side, np.sqrt(share)):
        others = first if second is None else second
        step = max(1, PAIRS // len(others))
        met = []
        for at in range(0, len(first), step):
            part = first[at : at + step]
            apart = ((own[part, None] - own[None, others]) ** 2).sum(axis=2)
            meet = (apart <= share) & (home[part, None] | home[None, others])
            if second is None:
                meet &= np.arange(at, at + len(part))[:, None] < np.arange(len(others))[None, :]
            x, y = np.nonzero(meet)
            met.append((part[x], others[y]))
        a, b = (np.concatenate(x) for x in zip(*met))
        for cut in range(0, len(a), PAIRS):
            x, y = a[cut : cut + PAIRS], b[cut : cut + PAIRS]
            reached = (units[x] * units[y]).sum(axis=1) >= cosine
            x, y = x[reached], y[reached]
            squares = (turned[x, : block * BLOCK] - turned[y, : block * BLOCK]) ** 2
            earlier = np.zeros((len(x), block))
            for k in range(BLOCK):
                earlier += squares[:, k::BLOCK]
            first = ~(earlier <= share).any(axis=1)
            yield x[first], y[first]


def similar_embeddings(embeddings: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Link the vectors (``vec_id``, ``embedding``, ``label``) of equal label whose cosine reaches ``cosine``.

    Returns per row ``vec_id``, ``n_links`` (number of other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable, itself included) and ``kept`` (it is
    that smallest id). Vectors that are NULL, empty, all zero, hold a NULL, NaN or
    infinite component or have no label link with nothing; so do vectors of different
    length. Rows without a ``vec_id`` stand alone and are kept.

    Equal vectors are folded into one row with a count first. Cells too full for one
    task are compared in tiles, and only counts and spanning links leave a task.
    """
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & good & F.exists("vector", lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<float>").alias("vector"),
    ).withColumn("usable", F.coalesce(usable, F.lit(False)))
    distinct = rows.where("usable").groupBy("label", "vector")
    distinct = stored(distinct.agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct_vectors")

    schema = "vec_id long, copies long, label string, vector array<float>, cells array<struct<block:int,cell:long,home:boolean>>"
    placed = hand_over(distinct, SHORT_ROWS).withColumn("size", F.size("vector")).mapInPandas(_cells(cosine), schema)
    placed = placed.withColumn("size", F.size("vector")).select("*", F.inline("cells")).drop("cells")
    keys = ["label", "size", "block", "cell"]
    tiles = in_tiles(placed.withColumn("one", F.lit(1)), keys, "vec_id", "one", TILE_VECTORS).drop("one")
    met = tiles.repartition(*RUN).sortWithinPartitions(*RUN)
    links = stored(met.mapInPandas(_links(cosine), "a long, b long, n_links long"), "vector_links")

    counts = links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n_links").alias("others"))
    components = connected_components(links.select("a", "b")).withColumnRenamed("id", "class_id")
    classes = distinct.withColumnRenamed("vec_id", "class_id")
    classes = classes.join(counts, "class_id", "left").join(components, "class_id", "left")
    classes = classes.select(
        "label",
        "vector",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "class_id").alias("component_id"),
    )
    key = F.when(F.col("usable"), F.col("vector"))
    found = rows.select("vec_id", "label", key.alias("vector")).join(classes, ["label", "vector"], "left")
    found = found.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
