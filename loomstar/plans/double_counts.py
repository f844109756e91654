"""Keeping one fact of each source order that a load counts several times.

The load tells orders apart by people, product and date. An order whose copies differ
in one of these, such as in a changed price, therefore becomes several facts, and its
customer seems to have spent more. Here each order keeps the fact that the warehouse had
first. Facts leave their customer-months this way, so reset the reports and load them
again afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.plans.warehouse import FACT_BUSINESS_KEY, FACT_KEY, lookup_surrogate_keys, star_columns, write_fact
from loomstar.schemas import F_ORDER, F_ORDER_BY_MONTH
from loomstar.session import new_folder, stored
from loomstar.sources.consolidate import CRAFTSMAN_KEY, CUSTOMER_KEY, PRODUCT_KEY
from loomstar.sources.readers import Star, table_path


@dataclass(frozen=True)
class SingleCounts:
    """The star without the surplus facts, and the facts removed from it."""

    star: Star
    removed: DataFrame


def surplus_keys(records: DataFrame, before: Star, loaded: Star) -> DataFrame:
    """Fact keys, as ids of ``loaded``, of ``records`` that are no order's own.

    An order's own key is the lowest, in business terms, of those that a fact of ``before``
    has, or else the lowest of all. A key that is one order's own is kept for all orders that
    share it. Most orders have one key, which is their own; only the others are turned
    back into names to be compared.
    """
    key = list(FACT_KEY)
    ids = lookup_surrogate_keys(records, loaded.d_customer, loaded.d_craftsman, loaded.d_product, all_known=True)
    keys = stored(ids.select("order_id", *key).distinct(), "order_keys")
    several = stored(keys.groupBy("order_id").count().where("count > 1").select("order_id"), "orders_with_several_keys")
    same_order = F.col("k.order_id").eqNullSafe(F.col("s.order_id"))
    unclear = stored(keys.alias("k").join(several.alias("s"), same_order, "left_semi"), "unclear_keys")
    settled = keys.alias("k").join(several.alias("s"), same_order, "left_anti").select(*key)

    known = before.f_order.select(*key).join(unclear, key, "left_semi")
    for dimension, id_col in ((before.d_craftsman, "craftsman_id"), (before.d_product, "product_id"), (before.d_customer, "customer_id")):
        known = known.join(dimension.select(id_col), id_col, "left_semi")
    named = unclear.join(known.distinct().withColumn("_known", F.lit(True)), key, "left")
    named = named.join(loaded.d_craftsman.select("craftsman_id", *CRAFTSMAN_KEY), "craftsman_id")
    named = named.join(loaded.d_product.select("product_id", *PRODUCT_KEY), "product_id")
    named = stored(named.join(loaded.d_customer.select("customer_id", *CUSTOMER_KEY), "customer_id"), "named_keys")
    choice = F.min(F.struct(F.col("_known").isNull(), *FACT_BUSINESS_KEY)).alias("own")
    own = named.groupBy("order_id").agg(choice).select(*[F.col("own").getField(c).alias(c) for c in FACT_BUSINESS_KEY])
    surplus = stored(named.join(own, FACT_BUSINESS_KEY, "left_anti").select(*key).distinct(), "surplus_keys")
    return stored(surplus.join(settled.join(surplus, key, "left_semi"), key, "left_anti"), "surplus_keys")


def merge_double_counted_orders(
    spark: SparkSession, records: DataFrame, before: Star, loaded: Star, folder: str | None = None
) -> SingleCounts:
    """Remove from ``loaded`` the surplus facts of orders that it counts several times.

    ``records`` are the loadable order records of the load that made ``loaded`` out of
    ``before``. The remaining facts and the removed ones are written under ``folder``.
    No order loses its last fact, and a second run removes nothing.
    """
    folder = folder or new_folder(spark, "single_counts")
    surplus = surplus_keys(records, before, loaded)
    removed = loaded.f_order.join(surplus, list(FACT_KEY), "left_semi").select(*star_columns("f_order"))
    removed.write.mode("errorifexists").parquet(table_path(folder, "removed_facts"))
    removed = spark.read.schema(F_ORDER).parquet(table_path(folder, "removed_facts"))
    write_fact(loaded.f_order.join(removed.select(*FACT_KEY), list(FACT_KEY), "left_anti"), table_path(folder, "f_order"))
    return SingleCounts(loaded.replace(f_order=spark.read.schema(F_ORDER_BY_MONTH).parquet(table_path(folder, "f_order"))), removed)
