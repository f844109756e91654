"""How customers come back and which of them are most loyal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.detail import order_detail
from loomstar.operators.keys import assign_ids
from loomstar.session import stored
from loomstar.sources.readers import Star

SCORES = 5


def _money() -> Column:
    return F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(25,2)").alias("customer_money")


def customer_retention(star: Star) -> DataFrame:
    """Per month of a customer's first order and month of later ones: who came back, and what they spent.

    Orders are counted per customer and month before anything else, so a customer with
    very many orders weighs no more than others.
    """
    orders = order_detail(star).groupBy("customer_id", "report_period").agg(F.count("*").alias("count_order"), _money())
    first = Window.partitionBy("customer_id")
    cohorts = orders.withColumn("first_period", F.min("report_period").over(first)).groupBy("first_period", "report_period")
    found = cohorts.agg(
        F.count("*").alias("active_customers"), F.sum("count_order").alias("count_order"), F.sum("customer_money").cast("decimal(25,2)").alias("customer_money")
    )

    def month(period: str) -> Column:
        return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")

    same = Window.partitionBy("first_period")  # one row per calendar month
    new = F.max(F.when(F.col("first_period") == F.col("report_period"), F.col("active_customers"))).over(same)
    return found.select(
        "first_period",
        "report_period",
        (month("report_period") - month("first_period")).alias("months_since"),
        new.alias("new_customers"),
        "active_customers",
        "count_order",
        "customer_money",
    )


def _score(values: DataFrame, value: str, customers: int) -> Column:
    """1 to SCORES by how many customers have a strictly lower ``value``.

    A customer reaches score k + 1 when k fifths of all lie below, that is, with more than
    the value at that place in the order. Only these few values are collected.
    """
    places = [-(-k * customers // SCORES) for k in range(1, SCORES)]
    placed = assign_ids(values.select("customer_id", value), [value, "customer_id"], "place", 0)
    limits = {row["place"]: row[value] for row in placed.where(F.col("place").isin(places)).collect()}
    return sum(((F.col(value) > F.lit(limits[p])).cast("int") for p in places), F.lit(1)).cast("int")


def loyalty_scores(star: Star) -> DataFrame:
    """Latest order, number of orders and spend of every customer, each rated from 1 to 5 among all customers."""
    dated = star.f_order.select("order_id", "customer_id", "craftsman_id", "product_id", "order_created_date")
    orders = dated.join(star.d_customer.select("customer_id"), "customer_id").join(star.d_craftsman.select("craftsman_id"), "craftsman_id")
    orders = orders.join(star.d_product.select("product_id", "product_price"), "product_id")
    values = stored(
        orders.groupBy("customer_id").agg(F.max("order_created_date").alias("last_order"), F.count("*").alias("count_order"), _money()),
        "customer_values",
    )
    customers = values.count()
    scores = {"recency_score": "last_order", "frequency_score": "count_order", "money_score": "customer_money"}
    if not customers:
        return values.select("*", *[F.lit(1).alias(name) for name in scores])
    return values.select("*", *[_score(values, value, customers).alias(name) for name, value in scores.items()])
