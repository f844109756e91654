"""Generating warehouse ids: dense, reproducible and computed without a single-task sort.

``row_number() OVER (ORDER BY key)`` gives the right numbers but runs in one task.
Here rows are range-partitioned by the key, sorted within their bucket and written with
their bucket and their place in it; the bucket sizes, one row each, are added up to
starting offsets and joined back. Each row is thus shuffled once. The result equals
``start + row_number() OVER (ORDER BY key)``, at any size by the same steps.

The input is written once to the shared folder first: range partitioning
samples its input before shuffling it, and the written copy makes both passes
cheap scans instead of two evaluations of the query that produced the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.session import scratch_folder


def max_id(df: DataFrame, id_col: str) -> int:
    """The greatest id in ``df`` (0 when it is empty): a single scalar aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_by: Sequence[str | Column], id_col: str, start: int) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's rank, 1 upward, in ascending ``order_by``.

    ``order_by`` must identify rows uniquely, so the numbering is reproducible:
    the same input gives the same ids, which makes a re-run load idempotent.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "ids")
    df.write.mode("errorifexists").parquet(f"{folder}/input")
    staged = spark.read.schema(df.schema).parquet(f"{folder}/input")
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # No explicit partition count: adaptive execution may merge neighbouring ranges
    # of a small input, which keeps every bucket a contiguous key range.
    ranged = staged.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    # The upper bits of this number are the partition, the lower 33 the row's place in it, from 0.
    place = F.col("_row").bitwiseAND((1 << 33) - 1)
    ranged = ranged.select(*df.columns, F.shiftright("_row", 33).alias("_bucket"), (place + 1).alias("_place"))
    ranged.write.mode("errorifexists").parquet(f"{folder}/bucketed")
    bucketed = spark.read.schema(ranged.schema).parquet(f"{folder}/bucketed")
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # over one row per bucket
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    number = F.lit(start) + F.col("_offset") + F.col("_place")
    numbered = bucketed.join(F.broadcast(offsets), "_bucket").withColumn(id_col, number.cast("bigint"))
    return numbered.select(*df.columns, id_col)
