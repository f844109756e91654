"""Comparing source orders with the warehouse: what a load would add, change or count twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions import format_period
from loomstar.plans.warehouse import FACT_BUSINESS_KEY, business_view
from loomstar.sources.consolidate import CRAFTSMAN_KEY, CUSTOMER_KEY, PRODUCT_KEY, has_null_business_key, source_records
from loomstar.sources.readers import Sources, Star

SOURCE_NAMES = ("wide", "two_table", "three_table", "external")  # in the order of ``source_records``
STATE = ["order_status", "order_completion_date"]


def double_counted_orders(records: DataFrame) -> DataFrame:
    """Orders that a load turns into several facts, because their records differ in a business key.

    ``records`` are loadable order records. The flags tell which part of the key
    differs; ``counted_money`` is what the order adds to the reports in total.
    """
    parts = {"customer": CUSTOMER_KEY, "craftsman": CRAFTSMAN_KEY, "product": PRODUCT_KEY, "date": ["order_created_date"]}

    def differs(columns: list[str]) -> F.Column:
        return F.min(F.struct(*columns)) != F.max(F.struct(*columns))

    return (
        records.select("order_id", *FACT_BUSINESS_KEY)
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("fact_keys"),
            *[differs(columns).alias(f"{part}_differs") for part, columns in parts.items()],
            F.sum("product_price").cast("decimal(25,2)").alias("counted_money"),
        )
        .where("fact_keys > 1")
    )


def source_warehouse_reconciliation(sources: Sources, star: Star) -> DataFrame:
    """Per source and month, how many of its distinct order records the warehouse holds.

    A record is ``rejected`` (a business key is NULL), ``missing`` (no fact has its
    keys), ``current`` (such a fact has its status and completion date) or ``stale``.
    The join meets at most one row per record, however many facts share a key: the states
    of these facts, which the statuses and the calendar bound, are gathered in that row.
    """
    named = [df.distinct().withColumn("source", F.lit(name)) for name, df in zip(SOURCE_NAMES, source_records(sources))]
    records = reduce(DataFrame.unionByName, named).select("source", *FACT_BUSINESS_KEY, *STATE)
    known = business_view(star).groupBy(*FACT_BUSINESS_KEY).agg(F.collect_set(F.struct(*STATE)).alias("states"))
    compared = records.join(known, FACT_BUSINESS_KEY, "left")
    same = F.exists("states", lambda s: s[STATE[0]].eqNullSafe(F.col(STATE[0])) & s[STATE[1]].eqNullSafe(F.col(STATE[1])))
    state = (
        F.when(has_null_business_key(), "rejected")
        .when(F.col("states").isNull(), "missing")
        .when(~same, "stale")
        .otherwise("current")
    )
    counted = compared.select("source", format_period("order_created_date").alias("report_period"), "product_price", state.alias("state"))
    missing_money = F.sum(F.when(F.col("state") == "missing", F.col("product_price")))
    return counted.groupBy("source", "report_period").agg(
        F.count(F.lit(1)).alias("records"),
        *[F.count_if(F.col("state") == s).alias(s) for s in ("rejected", "missing", "stale", "current")],
        F.coalesce(missing_money, F.lit(0)).cast("decimal(25,2)").alias("missing_money"),
    )
