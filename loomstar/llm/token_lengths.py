"""Token counts: an exact histogram of encoded lengths and what follows from it for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomstar.llm.grouping import stored
from loomstar.llm.token_trees import encode, load_encoding

SPAN = 1024  # lengths summed up together before the totals are added up


def length_histogram(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``n_tokens`` and ``n_documents``: how many whole texts encode to each length.

    A NULL text counts as empty, with 0 tokens. Lengths are counted within each task
    before the few distinct ones are shuffled; the result is stored, so that reading it
    again encodes nothing.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = load_encoding(ranks_path)
        for frame in frames:
            yield pd.DataFrame({"n_tokens": [len(encode(encoding, text or "")) for text in frame["text"]]})

    lengths = documents.select(F.col("text").cast("string").alias("text")).mapInPandas(run, "n_tokens long")
    return stored(lengths.groupBy("n_tokens").agg(F.count("*").alias("n_documents")), "token_lengths")


def context_totals(histogram: DataFrame) -> DataFrame:
    """Totals for every context limit, one row per distinct length.

    A row answers all limits c from ``limit_from`` to ``limit_to``, its length: truncated
    to c tokens, the corpus holds ``tokens_below + c * documents_from`` tokens, of its
    ``tokens_below + tokens_from`` in full; ``documents_from`` texts have ``limit_to``
    or more tokens. ``tokens_at_limit`` is the truncated total at ``limit_to`` and
    ``share_up_to`` the share of texts no longer than it, so the q-quantile is the first
    row whose share reaches q. An empty histogram gives no rows. Limits beyond the
    longest text truncate nothing.

    Suffix sums are taken over spans of lengths first and then within each span, so no
    task sees all lengths.
    """
    rows = histogram.select(
        F.col("n_tokens").alias("limit_to"),
        "n_documents",
        (F.col("n_tokens") * F.col("n_documents")).alias("n_all"),
        F.floor(F.col("n_tokens") / SPAN).alias("span"),
    )
    spans = rows.groupBy("span").agg(
        F.sum("n_documents").alias("documents"), F.sum("n_all").alias("tokens"), F.max("limit_to").alias("longest")
    )
    later, earlier = Window.orderBy(F.desc("span")).rowsBetween(Window.unboundedPreceding, -1), Window.orderBy("span")
    zero = F.lit(0).cast("long")
    spans = spans.select(
        "span",
        F.coalesce(F.sum("documents").over(later), zero).alias("documents_later"),
        F.coalesce(F.sum("tokens").over(later), zero).alias("tokens_later"),
        F.sum("documents").over(Window.partitionBy()).alias("documents_all"),
        F.sum("tokens").over(Window.partitionBy()).alias("tokens_all"),
        F.lag("longest").over(earlier).alias("longest_before"),
    )
    inside = Window.partitionBy("span").orderBy(F.desc("limit_to")).rowsBetween(Window.unboundedPreceding, 0)
    before = F.lag("limit_to").over(Window.partitionBy("span").orderBy("limit_to"))
    out = rows.join(spans, "span").select(
        (F.coalesce(before, "longest_before", F.lit(-1)) + 1).alias("limit_from"),
        "limit_to",
        "n_documents",
        (F.col("documents_later") + F.sum("n_documents").over(inside)).alias("documents_from"),
        (F.col("tokens_later") + F.sum("n_all").over(inside)).alias("tokens_from"),
        "documents_all",
        "tokens_all",
    )
    return out.select(
        "limit_from",
        "limit_to",
        "n_documents",
        "documents_from",
        "tokens_from",
        (F.col("tokens_all") - F.col("tokens_from")).alias("tokens_below"),
        (F.col("tokens_all") - F.col("tokens_from") + F.col("limit_to") * F.col("documents_from")).alias(
            "tokens_at_limit"
        ),
        (1 - (F.col("documents_from") - F.col("n_documents")) / F.col("documents_all")).alias("share_up_to"),
    )
