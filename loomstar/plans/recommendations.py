"""Recommending products: the most widely bought ones of a customer's favourite category that they lack.

Pairing customers with all products of a category would grow with both. Instead each
product has a place in its category, and a customer's recommendations are the first
free places among those of the products they bought. With ``b`` bought products that have
fewer than ``p`` free places before them, the ``p``-th free place is ``p + b``: a count per
customer, so nobody's purchases are gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.detail import order_detail
from loomstar.operators.keys import assign_ids
from loomstar.session import new_folder
from loomstar.sources.readers import Star

MOST_RECOMMENDED = 10


def _placed(df: DataFrame, group: str, order: list, place: str) -> DataFrame:
    """Number the rows of every ``group`` from 1 in the given order, in parallel also within a group."""
    numbered = assign_ids(df, [group, *order], "_id", 0)
    first = numbered.groupBy(group).agg(F.min("_id").alias("_first"))
    return numbered.join(first, group).withColumn(place, F.col("_id") - F.col("_first") + 1).drop("_id", "_first")


def recommend_products(star: Star, most: int = MOST_RECOMMENDED) -> DataFrame:
    """Up to ``most`` products per customer, by number of buyers and then by id.

    The favourite category has most of the customer's orders; the lowest wins a tie.
    """
    spark = star.f_order.sparkSession
    path = new_folder(spark, "purchases")
    typed = order_detail(star).where(F.col("product_type").isNotNull())
    typed.groupBy("customer_id", "product_type", "product_id").agg(F.count(F.lit(1)).alias("orders")).write.parquet(path)
    bought = spark.read.schema("customer_id bigint, product_type string, product_id bigint, orders bigint").parquet(path)

    by_type = bought.groupBy("customer_id", "product_type").agg(F.sum("orders").alias("orders"))
    favourite = by_type.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("orders")).alias("fewest"), "product_type")).getField("product_type").alias("product_type")
    )
    buyers = bought.groupBy("product_type", "product_id").agg(F.count(F.lit(1)).alias("buyers"))
    products = _placed(buyers, "product_type", [F.desc("buyers"), "product_id"], "place")

    taken = bought.join(favourite, ["customer_id", "product_type"]).join(products.select("product_id", "place"), "product_id")
    taken = _placed(taken.select("customer_id", "product_type", "place"), "customer_id", ["place"], "nth")
    free_before = F.col("place") - F.col("nth")
    free_places = F.array(
        *[
            F.struct(F.lit(p).alias("position"), (F.lit(p) + F.count_if(free_before < p)).alias("place"))
            for p in range(1, most + 1)
        ]
    )
    free = taken.groupBy("customer_id", "product_type").agg(free_places.alias("free")).select("customer_id", "product_type", F.inline("free"))
    names = star.d_product.select("product_id", "product_name")
    chosen = free.join(products, ["product_type", "place"]).join(names, "product_id")
    return chosen.select("customer_id", "position", "product_id", "product_name", "product_type", "buyers")
