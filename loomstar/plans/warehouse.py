"""Loading the sources into the warehouse star.

One load:

1. maps the four sources onto the order record and keeps the distinct records,
   written once to the shared folder (the staging table every later step reads);
2. sets aside records with a NULL business key (quarantine), which could
   never be matched and would otherwise be re-inserted on every run;
3. upserts the customer, craftsman and product dimensions on their business keys;
4. swaps each record's business keys for the warehouse ids of the written
   dimensions and upserts the order fact on (product, craftsman, customer,
   creation date);
5. writes the new star to a new folder, never over the one it reads. In a live
   warehouse, one log row then makes its dimensions and the changed months of its
   fact current together, so no order ever points to the ids of another load.

Ids of existing rows never change and new ids are numbered above the greatest
existing one in business-key order, so re-running a load with the same inputs
reproduces the same ids, and a later load with a later ``run_ts`` restamps
nothing that did not change.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.functions import format_period
from loomstar.operators.keys import max_id
from loomstar.operators.merge import MergeSpec, conflicting_keys, one_row_per_key, upsert
from loomstar.schemas import F_ORDER_BY_MONTH, STAR_SCHEMAS
from loomstar.session import COMPRESSION, new_folder, removable, stored
from loomstar.sources.consolidate import (
    CRAFTSMAN_KEY,
    CUSTOMER_KEY,
    PRODUCT_KEY,
    source_records,
)
from loomstar.sources.monthly_table import MonthlyTable
from loomstar.sources.readers import FACT_MONTH, Sources, Star, read_star, table_path
from loomstar.sources.staging import StagedRecords, stage, with_references

CUSTOMER_MERGE = MergeSpec("customer_id", tuple(CUSTOMER_KEY), ("customer_address", "customer_birthday"))
CRAFTSMAN_MERGE = MergeSpec("craftsman_id", tuple(CRAFTSMAN_KEY), ("craftsman_address", "craftsman_birthday"))
PRODUCT_MERGE = MergeSpec("product_id", tuple(PRODUCT_KEY), ("product_type",))
FACT_KEY = ("product_id", "craftsman_id", "customer_id", "order_created_date")
FACT_MERGE = MergeSpec("order_id", FACT_KEY, ("order_status", "order_completion_date"))

DIMENSIONS = {
    "customer": ("d_customer", CUSTOMER_MERGE),
    "craftsman": ("d_craftsman", CRAFTSMAN_MERGE),
    "product": ("d_product", PRODUCT_MERGE),
}

# The warehouse's view of a fact in business terms: what the loaded star holds, ids aside.
BUSINESS_COLUMNS = [
    "customer_name",
    "customer_email",
    "customer_address",
    "customer_birthday",
    "craftsman_name",
    "craftsman_email",
    "craftsman_address",
    "craftsman_birthday",
    "product_name",
    "product_description",
    "product_price",
    "product_type",
    "order_created_date",
    "order_completion_date",
    "order_status",
]


@dataclass(frozen=True)
class LoadResult:
    """What one load produced: the new star, where it is, the records it set aside and the key conflicts."""

    star: Star
    folder: str
    staged: DataFrame
    quarantine: DataFrame
    dimension_conflicts: DataFrame
    fact_conflicts: DataFrame


def merge_dimension(target: DataFrame, batch: DataFrame, spec: MergeSpec, run_ts: datetime) -> DataFrame:
    """Upsert one dimension from loadable records (one row per business key, greatest values)."""
    members = stored(one_row_per_key(batch, spec.keys, spec.values), "dimension_batch")
    return upsert(target, members, spec, run_ts)


def write_dimension(target: DataFrame, batch: DataFrame, name: str, run_ts: datetime, folder: str) -> DataFrame:
    """Upsert the dimension ``name`` ("customer", ...) and write its new version under ``folder``."""
    table, spec = DIMENSIONS[name]
    path = table_path(folder, table)
    merged = merge_dimension(target, batch, spec, run_ts)
    merged.select(*star_columns(table)).write.options(**COMPRESSION).mode("errorifexists").parquet(removable(batch.sparkSession, path))
    return batch.sparkSession.read.schema(STAR_SCHEMAS[table]).parquet(path)


@dataclass(frozen=True)
class DimensionMerge:
    """One dimension's new version, and how many keys of the batch carried conflicting values."""

    dimension: DataFrame
    conflicting_keys: int


def load_dimension(sources: Sources, star: Star, name: str, run_ts: datetime, folder: str) -> DimensionMerge:
    """Load a single dimension from the sources.

    The staged records, the dimension and its ``<name>_key_conflicts`` are written under ``folder``.
    """
    table, spec = DIMENSIONS[name]
    target = getattr(star, table)
    spark = target.sparkSession
    batch = stage_records(spark, sources, folder).loadable_members(name)
    path = table_path(folder, f"{name}_key_conflicts")
    conflicting_keys(batch, spec.keys, spec.values).write.mode("errorifexists").parquet(path)
    return DimensionMerge(write_dimension(target, batch, name, run_ts, folder), spark.read.parquet(path).count())


def separating_seed(dimension: DataFrame, keys: list[str]) -> int:
    """The least seed with which ``xxhash64`` tells all keys of ``dimension`` apart; nearly always 0."""
    key = F.struct(*keys)
    for seed in count():
        shared = dimension.groupBy(F.xxhash64(F.lit(seed), *keys)).agg((F.min(key) != F.max(key)).alias("shared"))
        if shared.where("shared").isEmpty():
            return seed


def lookup_surrogate_keys(
    records: DataFrame, d_customer: DataFrame, d_craftsman: DataFrame, d_product: DataFrame, all_known: bool = False
) -> DataFrame:
    """Replace each record's business keys with warehouse ids (exact match; NULL matches nothing).

    Only the key and id columns of each dimension take part, which keeps the
    build sides small; adaptive execution broadcasts them when they are and
    splits the partitions of a very frequent customer or craftsman when not.
    If ``all_known``, every record has its keys, none of them NULL, in the dimensions. A hash
    that tells a dimension's keys apart then finds the same rows as the keys themselves, and
    the names and descriptions need not be shuffled with the records.
    Records with references to their members (``customer_ref``, ...) need no keys: the
    dimensions then hold these references beside the ids.
    """
    dimensions = [(d_craftsman, CRAFTSMAN_KEY, "craftsman_id"), (d_product, PRODUCT_KEY, "product_id"), (d_customer, CUSTOMER_KEY, "customer_id")]
    joined = records.drop("craftsman_id", "product_id", "customer_id")
    lookups = []
    for dimension, keys, id_col in dimensions:
        on, reference = keys, id_col.replace("_id", "_ref")
        if reference in records.columns:
            on = [reference]
        elif all_known:
            dimension = dimension.dropna(subset=keys)
            hashed, on = F.xxhash64(F.lit(separating_seed(dimension, keys)), *keys), [f"_{id_col}_hash"]
            joined, dimension = joined.withColumn(on[0], hashed), dimension.withColumn(on[0], hashed)
        lookups.append((dimension.select(*on, F.col(id_col).alias(f"_{id_col}")), on))
    for dimension, on in lookups:
        joined = joined.join(dimension, on)
    return joined.select(
        "order_id",
        F.col("_product_id").alias("product_id"),
        F.col("_craftsman_id").alias("craftsman_id"),
        F.col("_customer_id").alias("customer_id"),
        "order_created_date",
        "order_completion_date",
        "order_status",
        *[c for c in records.columns if c == "new_order"],
    )


def fact_batch(staged_fact: DataFrame) -> DataFrame:
    """The staged facts, one row per fact key: greatest status then completion date.

    ``records`` and ``orders`` tell how many records and distinct orders share the key.
    """
    values = F.struct(*FACT_MERGE.values)
    by_key = staged_fact.repartition(*FACT_KEY)  # both groupings then take place where the rows are
    per_order = by_key.groupBy(*FACT_KEY, "order_id").agg(F.max(values).alias("_best"), F.count(F.lit(1)).alias("_records"))
    batch = per_order.groupBy(*FACT_KEY).agg(
        F.max("_best").alias("_best"), F.sum("_records").alias("records"), F.count("order_id").alias("orders")
    )
    return stored(batch.select(*FACT_KEY, "_best.*", "records", "orders"), "fact_batch")


def merge_order_fact(target: DataFrame, batch: DataFrame, run_ts: datetime) -> DataFrame:
    """Upsert the order fact from a ``fact_batch``."""
    return upsert(target, batch, FACT_MERGE, run_ts)


def stage_records(spark: SparkSession, sources: Sources, folder: str) -> StagedRecords:
    """Consolidate the sources and write the distinct records once; later steps read the written copy."""

    def records(seed: int) -> DataFrame:
        tables = {name: with_references(table, seed) for name, table in sources.tables.items()}
        return reduce(DataFrame.unionByName, source_records(Sources(tables))).distinct()

    return stage(sources.tables.values(), records, folder)


def live_fact_table(spark: SparkSession, path: str) -> MonthlyTable:
    """The order fact of the live warehouse ``path``, replaced by the month of order creation.

    Its log also names the folder of the dimensions that each version belongs to.
    """
    return MonthlyTable(spark, path, F_ORDER_BY_MONTH, FACT_MONTH)


def write_fact(fact: DataFrame, path: str) -> None:
    """Write a complete fact table, partitioned by the month of order creation."""
    rows = fact.select(*star_columns("f_order")).withColumn(FACT_MONTH, format_period("order_created_date"))
    rows.hint("rebalance", FACT_MONTH).write.options(**COMPRESSION).mode("errorifexists").partitionBy(FACT_MONTH).parquet(path)


def fact_changes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The facts of a ``fact_batch`` that are new to ``target`` or differ from it (NULL-safe), written once.

    Only the batch's own months of the target are read.
    """
    keys, values = list(FACT_KEY), list(FACT_MERGE.values)
    in_batch = [r[0] for r in batch.select(format_period("order_created_date")).distinct().collect()]
    old = target.where(F.col(FACT_MONTH).isin(in_batch)).select(*keys, *[F.col(v).alias(f"_old_{v}") for v in values])
    joined = batch.join(old.withColumn("_known", F.lit(True)), keys, "left")
    differs = F.col("_known").isNull()
    for v in values:
        differs = differs | ~F.col(v).eqNullSafe(F.col(f"_old_{v}"))
    return stored(joined.where(differs).select(*keys, *values).distinct(), "fact_changes")


def touched_months(changes: DataFrame) -> list[str]:
    """The months of ``fact_changes``: one short string per month, bounded by the calendar, so they are collected."""
    months = changes.select(format_period("order_created_date").alias("m")).distinct().collect()
    return sorted(r["m"] for r in months)


def changed_months(table: MonthlyTable, prior: DataFrame, batch: DataFrame, run_ts: datetime) -> dict[str, str]:
    """Merge a ``fact_batch`` into a live fact: write the months that change, and return them with their folder.

    ``prior`` is the fact that the table takes over on its first load. Later loads find
    the facts that change first. Only these are merged, and only their months are read and
    rewritten. The new files become current with the commit of the whole load.
    """
    if not table.exists():
        merged = upsert(prior.select(*star_columns("f_order")), batch, FACT_MERGE, run_ts)
        return table.write(merged.withColumn(FACT_MONTH, format_period("order_created_date")))
    changes = fact_changes(prior, batch)
    months = touched_months(changes)
    if not months:
        return {}
    merged = upsert(
        prior.where(F.col(FACT_MONTH).isin(months)).drop(FACT_MONTH),
        changes.where(format_period("order_created_date").isin(months)),
        FACT_MERGE,
        run_ts,
        id_start=max_id(prior, "order_id"),
    )
    return table.write(merged.withColumn(FACT_MONTH, format_period("order_created_date")))


def with_earlier_arrivals(records: DataFrame, arrived: str, target: DataFrame, keys: list[str]) -> DataFrame:
    """The records that may change ``target``: those whose ``arrived`` flag is set, and others for keys it lacks.

    Records without the flag column all count. A record that joins an old source row to
    a new one thus never brings back an old value.
    """
    if arrived not in records.columns:
        return records
    new = records.where(F.col(arrived))
    known = target.select(*keys).union(new.select(*keys)).distinct()
    return new.unionByName(records.where(~F.col(arrived)).join(known, keys, "left_anti").select(*new.columns))


def later_than(last: datetime | None, run_ts: datetime) -> datetime:
    """``run_ts``, or just after the ``last`` load: reports look for rows stamped after those they know."""
    return run_ts if last is None else max(run_ts, last + timedelta(microseconds=1))


def load_records(
    spark: SparkSession,
    records: DataFrame,
    star: Star,
    run_ts: datetime,
    folder: str,
    live: str | None = None,
    members: dict[str, DataFrame] | None = None,
) -> Star:
    """Merge staged order records into ``star`` and write the new star under ``folder``.

    Records with a NULL business key must already be removed. Dimensions are
    written before the key lookup, so the fact is built from the ids actually
    stored. A ``live`` warehouse takes over ``star`` with its first load. From then on
    only its own last committed version counts, and its fact changes month by month.
    Without one, a complete new fact is written under ``folder``. Fact keys that several
    records share are written to ``fact_key_conflicts`` there. Columns ``new_customer``,
    ``new_craftsman``, ``new_product`` and ``new_order`` tell, if present, which
    parts of a record are new; the others only fill gaps. ``members`` holds the customers,
    craftsmen and products of records that refer to them by number.
    """
    fact = live_fact_table(spark, live) if live else None
    if fact and fact.exists():
        star = read_star(spark, folder, live)
        run_ts = later_than(fact.mark(), run_ts)
    dims, known = {}, {}
    for name, (table, spec) in DIMENSIONS.items():
        target, keys = getattr(star, table), list(spec.keys)
        batch = with_earlier_arrivals(members[name] if members else records, f"new_{name}", target, keys)
        dims[table] = known[table] = write_dimension(target, batch, name, run_ts, folder)
        if members:
            ids = members[name].select(f"{name}_ref", *keys).join(dims[table].select(*keys, spec.id_col), keys)
            known[table] = stored(ids.select(f"{name}_ref", spec.id_col), "member_ids")
    staged_fact = lookup_surrogate_keys(records, **known, all_known=True)
    batch = fact_batch(with_earlier_arrivals(staged_fact, "new_order", star.f_order, list(FACT_KEY)))
    conflicts = shared_fact_keys(batch, Star(f_order=star.f_order, **dims))
    conflicts.write.mode("errorifexists").parquet(table_path(folder, "fact_key_conflicts"))
    if fact:
        fact.commit(changed_months(fact, star.f_order, batch, run_ts), run_ts, beside=folder)
        return read_star(spark, folder, live)
    path = table_path(folder, "f_order")
    write_fact(merge_order_fact(star.f_order, batch, run_ts), path)
    return Star(f_order=spark.read.schema(F_ORDER_BY_MONTH).parquet(path), **dims)


def star_columns(table: str) -> list[str]:
    return STAR_SCHEMAS[table].fieldNames()


def load_warehouse(
    spark: SparkSession, sources: Sources, star: Star, run_ts: datetime, folder: str | None = None, live: str | None = None
) -> LoadResult:
    """Load all sources into the star; returns the new star, written under a new folder.

    With ``live`` the new star becomes the current version of that live warehouse, all at
    once: a load that stops anywhere before leaves no trace in it.

    Besides the four star tables the folder receives the staged records, the
    quarantined ones and two conflict tables: business keys whose records carry
    different attribute values, and fact keys held by several records (the
    merges keep one value per key; these tables say where that happened).
    """
    folder = folder or (f"{live.rstrip('/')}/loads/{uuid.uuid4().hex}" if live else new_folder(spark, "star"))
    staged = stage_records(spark, sources, folder)
    members = staged.loadable_members_of(DIMENSIONS)
    outputs = {"quarantine": staged.quarantine(), "dimension_key_conflicts": dimension_key_conflicts(members)}
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))
    written = {name: spark.read.schema(df.schema).parquet(table_path(folder, name)) for name, df in outputs.items()}
    new_star = load_records(spark, staged.loadable(), star, run_ts, folder, live, members)
    fact_conflicts = spark.read.parquet(table_path(folder, "fact_key_conflicts"))
    return LoadResult(new_star, folder, staged.in_full(), written["quarantine"], written["dimension_key_conflicts"], fact_conflicts)


def business_view(star: Star, with_load_time: bool = True) -> DataFrame:
    """The fact in business terms: every fact row with its three dimension rows, ids left out."""
    f = star.f_order
    joined = (  # craftsmen are few and come last, so that their texts are rarely shuffled with the facts
        f.join(star.d_customer.drop("load_dttm"), "customer_id")
        .join(star.d_product.drop("load_dttm"), "product_id")
        .join(star.d_craftsman.drop("load_dttm"), "craftsman_id")
    )
    cols = BUSINESS_COLUMNS + (["load_dttm"] if with_load_time else [])
    return joined.select(*cols)


def dimension_key_conflicts(records: DataFrame | dict[str, DataFrame]) -> DataFrame:
    """Business keys with more than one distinct attribute tuple within a batch of loadable records.

    The batch may also be given as its customers, craftsmen and products by name, each held once.
    """
    parts = []
    for name, (_, spec) in DIMENSIONS.items():
        if isinstance(records, dict):
            conflicts = records[name].groupBy(*spec.keys).agg(F.count(F.lit(1)).alias("variants")).where("variants > 1")
        else:
            conflicts = conflicting_keys(records, spec.keys, spec.values)
        parts.append(
            conflicts.select(
                F.lit(name).alias("dimension"),
                F.col(spec.keys[0]).alias("key_name"),
                F.col(spec.keys[1]).alias("key_detail"),
                (F.col(spec.keys[2]) if len(spec.keys) > 2 else F.lit(None)).cast("decimal(15,2)").alias("key_price"),
                "variants",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


FACT_BUSINESS_KEY = CUSTOMER_KEY + CRAFTSMAN_KEY + PRODUCT_KEY + ["order_created_date"]


def fact_key_conflicts(records: DataFrame) -> DataFrame:
    """Fact keys (in business terms) shared by several distinct records: records and distinct order ids."""
    grouped = records.groupBy(*FACT_BUSINESS_KEY).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("order_id").alias("orders"),
    )
    return grouped.where(F.col("records") > 1)


def shared_fact_keys(batch: DataFrame, star: Star) -> DataFrame:
    """``fact_key_conflicts`` of the records behind a ``fact_batch``; only the keys found are turned back into names."""
    found = batch.where(F.col("records") > 1)
    for dimension, keys, id_col in (
        (star.d_craftsman, CRAFTSMAN_KEY, "craftsman_id"),
        (star.d_customer, CUSTOMER_KEY, "customer_id"),
        (star.d_product, PRODUCT_KEY, "product_id"),
    ):
        found = found.join(dimension.select(id_col, *keys), id_col)
    return found.select(*FACT_BUSINESS_KEY, "records", "orders").distinct()


__all__ = [
    "LoadResult",
    "business_view",
    "dimension_key_conflicts",
    "fact_key_conflicts",
    "load_dimension",
    "load_records",
    "load_warehouse",
    "lookup_surrogate_keys",
    "merge_dimension",
    "merge_order_fact",
    "stage_records",
]
