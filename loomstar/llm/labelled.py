"""Labelled texts for fitting the classifiers, and the fold that is held out from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.llm.text_scan import hand_over
from loomstar.session import stored

MOST_BYTES = 24_000_000  # of labelled text that a classifier learns from


def held_out(doc_id: Column) -> Column:
    """One fifth of all documents, chosen by a checksum of the id, never teaches a classifier."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most: dict[int, int]) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most[value]`` taught documents per label value.

    The documents are chosen by a hash of their id. Rows without an id, a label or a
    text are left out, and of rows that repeat an id the text first in order counts. Texts
    are taken whole, as long as all of them together keep within MOST_BYTES.
    """
    taught = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
    taught = taught.where(~held_out(F.col("doc_id"))).dropDuplicates(["doc_id"])
    parts = [
        taught.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
        for value, size in most.items()
    ]
    chosen = parts[0]
    for part in parts[1:]:
        chosen = chosen.union(part)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.where("text is not null").join(F.broadcast(chosen), "doc_id")  # at most the sum of the bounds
    found = stored(found.groupBy("doc_id", "label").agg(F.min("text").alias("text")), "labelled_texts")
    kept, total = [], 0
    for row in found.select("doc_id", F.octet_length("text").alias("size")).orderBy(F.xxhash64("doc_id")).collect():
        if total + row["size"] <= MOST_BYTES:
            kept.append(row["doc_id"])
            total += row["size"]
    return found.where(F.col("doc_id").isin(kept)).select("doc_id", "text", "label")


class Learnt(NamedTuple):
    """A fitted model, and how many different labels it was shown."""

    model: Any
    kinds: int


def learnt(
    documents: DataFrame, labels: DataFrame, label: str, most: dict[int, int], fit: Callable[[list[str], np.ndarray], Any]
) -> Learnt:
    """What ``fit`` learns from the texts and labels of ``labelled_sample``.

    One task on an executor fits the model, as the sample is bounded. Spark's driver
    gets the model alone, never the texts.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches), ignore_index=True).sort_values("doc_id")
        model = fit(sample["text"].tolist(), sample["label"].to_numpy())
        yield pd.DataFrame({"model": [cloudpickle.dumps(model)], "kinds": [sample["label"].nunique()]})

    sample = labelled_sample(documents, labels, label, most)
    if sample.isEmpty():
        return Learnt(fit([], np.zeros(0)), 0)
    row = hand_over(sample.repartition(1)).mapInPandas(run, "model binary, kinds int").where("model is not null").collect()[0]
    return Learnt(cloudpickle.loads(row["model"]), row["kinds"])


def with_score(documents: DataFrame, scores: Callable[[Sequence[str | None]], np.ndarray], name: str) -> DataFrame:
    """Add a column ``name`` with the score of every whole ``text``, from 0 to 1."""
    run = F.pandas_udf(lambda texts: pd.Series(scores(texts.tolist()), dtype="float64"), "double")
    return hand_over(documents).withColumn(name, run(F.col("text").cast("string")))


def scored(documents: DataFrame, scores: Callable[[Sequence[str | None]], np.ndarray], threshold: float) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on) of every row."""
    out = with_score(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), scores, "score")
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)
