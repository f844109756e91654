"""Whitening of embeddings: uncorrelated components of unit variance.

Every task reduces its centred vectors to one triangular factor R by QR, block after
block, and stacked factors are reduced further until one is left. Its singular values
and vectors are those of all vectors together. Products of the vectors with themselves,
which would lose half of the digits, are never formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.llm.bidiagonal import EPS, bidiagonalise, leading_vectors, singular_values
from loomstar.session import stored

STEPS, LIFT = 1024, 100_000  # an entry c counts as floor(STEPS * c) + LIFT
LARGEST = 2.0**39  # greater entries do not fit the whole numbers used
FACTORS = 32  # triangular factors stacked in one task


def whole_numbers(vectors: pd.Series) -> np.ndarray:
    """The vectors' entries as whole numbers, one row each."""
    return np.floor(np.array(vectors.tolist(), dtype=np.float64) * STEPS).astype(np.int64) + LIFT


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part; of several lengths the commonest, then the longest, counts."""
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN is above every number
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(good & (F.size("vector") > 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return rows.where(F.size("vector") == (sizes[0]["size"] if sizes else 0))


def _sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        if len(frame):
            yield pd.DataFrame({"n": [len(frame)], "sums": [whole_numbers(frame["vector"]).sum(axis=0)]})


def _factor(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of the rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


class Centre:
    """Number of vectors and exact sum of each dimension."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], dtype=np.int64)  # the means' whole parts
        self.rest = np.array([s % n for s in sums], dtype=np.int64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.whole) - self.rest / self.n

    def deviations(self, x: np.ndarray) -> list[int]:
        """Exact sums over the dimensions of (n * x - sum)**2."""
        near, rest = x - self.whole, self.rest
        if int(np.abs(near).max(initial=1)) * max(self.n, int(np.abs(near).max(initial=1))) * x.shape[1] >= 1 << 62:
            near, rest = near.astype(object), rest.astype(object)
        squares, crossed, fixed = (near * near).sum(axis=1), (near * rest).sum(axis=1), sum(int(r) ** 2 for r in self.rest)
        return [self.n * self.n * int(a) - 2 * self.n * int(b) + fixed for a, b in zip(squares, crossed)]


def triangular_factor(rows: DataFrame, centre: Centre) -> np.ndarray:
    """R of the QR factorisation of all centred vectors, as large as one vector's length squared."""
    width = len(centre.whole)
    schema = "part int, factor array<double>"

    def reduced(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = np.zeros((0, width))
        for frame in frames:
            for at in range(0, len(frame), 4096):
                x = centre.centred(whole_numbers(frame["vector"].iloc[at : at + 4096]))
                r = _factor(np.vstack([r, x]))
        if len(r):
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "factor": [r.ravel()]})

    def joined(frame: pd.DataFrame) -> pd.DataFrame:
        r = np.zeros((0, width))
        for factor in frame["factor"]:
            r = _factor(np.vstack([r, factor.reshape(width, width)]))
        return pd.DataFrame({"part": [int(frame["part"].iloc[0]) // FACTORS], "factor": [r.ravel()]})

    factors = stored(rows.mapInPandas(reduced, schema), "triangular_factors")
    while factors.limit(2).count() > 1:
        together = factors.groupBy(F.floor(F.col("part") / FACTORS))  # at most FACTORS of them
        factors = stored(together.applyInPandas(joined, schema), "triangular_factors")
    return np.array(factors.first()["factor"]).reshape(width, width)


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity."""
    entry = [F.col("whitened")[i] for i in range(components)]
    means = whitened.agg(*[F.avg(e) for e in entry]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.avg((entry[i] - means[i]) * (entry[j] - means[j])) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_embeddings(embeddings: DataFrame, most: int = 8) -> DataFrame:
    """Project the vectors (``vec_id``, ``embedding``) on the ``most`` strongest directions, scaled to unit variance.

    Returns per vector and component: ``vec_id``, ``component`` (1 is the strongest), ``n``
    (number of vectors), ``deviation`` (exact sum over the dimensions of (n * x - sum)**2, x
    being the entry as a whole number), ``whitened``, ``explained`` (the component's share
    of the variance) and ``identity_error`` (how far the results' covariance is from the identity).

    Vectors that are NULL or empty, or hold a NULL, NaN, infinite or huge entry, are left out, and
    so are those whose length is not the usual one. Directions without variance have no
    component: a table with fewer than two different vectors gives no rows. Repeated rows
    and ids count as often as they occur.
    """
    result = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rows = usable_vectors(embeddings)
    partial = stored(rows.mapInPandas(_sums, "n long, sums array<long>"), "vector_sums")
    n = partial.agg(F.sum("n")).first()[0]
    by_dimension = partial.select(F.posexplode("sums").alias("d", "s")).groupBy("d").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"))
    centre = Centre(n, [int(row["s"]) for row in by_dimension.orderBy("d").collect()]) if n else None
    factor = triangular_factor(rows, centre) if n else np.zeros((1, 1))
    diagonal, above, rotation = bidiagonalise(factor)
    values = singular_values(diagonal, above)
    variance = float((values * values).sum())
    values = values[:most][values[:most] > len(values) * EPS * values[0]]
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], result)
    directions = rotation @ leading_vectors(diagonal, above, values) * (np.sqrt(n) / values)

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                x = whole_numbers(frame["vector"])
                found = {"deviation": [str(d) for d in centre.deviations(x)], "whitened": list(centre.centred(x) @ directions)}
                yield pd.DataFrame({"vec_id": frame["vec_id"], **found})

    projected = stored(rows.mapInPandas(project, "vec_id long, deviation string, whitened array<double>"), "whitened_vectors")
    shares = F.array(*[F.lit(float(v * v) / variance) for v in values])
    by_component = projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return by_component.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        shares[F.col("at")].alias("explained"),
        F.lit(identity_error(projected, len(values))).alias("identity_error"),
    )
