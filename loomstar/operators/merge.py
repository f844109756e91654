"""Upserts (MERGE) on Parquet tables, expressed as joins.

Parquet has no row-level UPDATE, so an upsert reads the target and the batch and
produces the whole new version of the target:

* a target row whose key is in the batch keeps its id and takes the batch's
  values (a NULL in the batch overwrites); its ``load_dttm`` becomes the run's
  timestamp only if a value actually changed (NULL-safe comparison), so
  repeating a load restamps nothing;
* a batch key missing from the target becomes a new row with a fresh id;
* every other target row passes through unchanged. Nothing is deleted.

The batch is first reduced to one row per key (the greatest value tuple,
NULLs last), so two conflicting source records cannot both be applied.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomstar.operators.keys import assign_ids, max_id


@dataclass(frozen=True)
class MergeSpec:
    """How one warehouse table is matched and updated."""

    id_col: str
    keys: tuple[str, ...]
    values: tuple[str, ...]


def one_row_per_key(batch: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the greatest tuple of ``values``, compared left to right, NULLs last.

    ``max`` over a struct orders NULL below any value, so a NULL is only taken
    when no other value exists. The maximum is computed partially before the
    shuffle, so a key repeated in many records costs one row per task.
    """
    best = batch.groupBy(*keys).agg(F.max(F.struct(*[F.col(v) for v in values])).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{v}").alias(v) for v in values])


def conflicting_keys(batch: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Keys that carry more than one distinct tuple of ``values`` (NULL equal to NULL), with the count."""
    variants = batch.select(*keys, *values).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("variants"))
    return variants.where(F.col("variants") > 1)


def _differs(old: Sequence[Column], new: Sequence[Column]) -> Column:
    cond = F.lit(False)
    for o, n in zip(old, new):
        cond = cond | ~o.eqNullSafe(n)
    return cond


def upsert(
    target: DataFrame,
    batch: DataFrame,
    spec: MergeSpec,
    run_ts: datetime,
    new_id_order: Sequence[str] | None = None,
    id_start: int | None = None,
) -> DataFrame:
    """The new version of ``target`` after merging ``batch`` (already one row per key).

    Target rows take a left join to the batch; the match flag, never
    ``coalesce``, chooses the values, so a NULL from the batch can overwrite a
    value. A small batch is thus broadcast, and the target is not shuffled; a full
    outer join would always shuffle all of it. Batch keys missing from the target (a left anti join that reads only
    the target's keys) become new rows, numbered above the greatest existing id
    in ascending ``new_id_order`` (the keys by default); pass ``id_start`` when
    ``target`` is only part of the table, so new ids still go above all of it.
    Both joins read the batch, so pass one that is already written.
    """
    keys, values = list(spec.keys), list(spec.values)
    b = batch.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_in_batch", F.lit(True))
    in_batch = F.col("_in_batch").isNotNull()
    changed = _differs([F.col(v) for v in values], [F.col(f"_new_{v}") for v in values])
    ts = F.lit(run_ts).cast("timestamp")

    existing = target.select(spec.id_col, *keys, *values, "load_dttm").join(b, keys, "left").select(
        spec.id_col,
        *keys,
        *[F.when(in_batch, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(in_batch & changed, ts).otherwise(F.col("load_dttm")).alias("load_dttm"),
    )
    fresh = batch.select(*keys, *values).join(target.select(*keys), keys, "left_anti").withColumn("load_dttm", ts)
    start = id_start if id_start is not None else max_id(target, spec.id_col)
    numbered = assign_ids(fresh, list(new_id_order or keys), spec.id_col, start)
    columns = [spec.id_col, *keys, *values, "load_dttm"]
    return existing.select(*columns).unionByName(numbered.select(*columns))
