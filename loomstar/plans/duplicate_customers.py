"""Merging customers that differ only in how their name or email is spelled.

The load matches people on exact text, so ``Anna@example.org`` and
``anna@example.org `` become two customers. Here customers whose name and email agree
without surrounding white space and in lower case are one person: one row survives
unchanged and takes over the orders of the others. Orders leave their customer-months
this way, so reset the reports and load them again afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.plans.warehouse import star_columns, write_fact
from loomstar.schemas import D_CUSTOMER, F_ORDER_BY_MONTH
from loomstar.session import new_folder
from loomstar.sources.readers import Star, table_path


@dataclass(frozen=True)
class CustomerMerge:
    """The star after a merge, and the surviving ``kept_id`` of every merged ``customer_id``."""

    star: Star
    merged_ids: DataFrame


def spelling(column: str) -> Column:
    """``column`` in lower case without white space around it (any Unicode white space)."""
    return F.lower(F.regexp_replace(column, r"(?U)^\s+|\s+$", ""))


def merge_duplicate_customers(spark: SparkSession, star: Star, last_old_id: int, folder: str | None = None) -> CustomerMerge:
    """Merge the duplicates in ``star`` and write its customers, facts and the map of merged ids.

    Of one person's rows the one with the lowest id up to ``last_old_id`` survives,
    else the one with the lowest name, then email. A NULL name or email matches nothing.
    """
    folder = folder or new_folder(spark, "merged_customers")
    old = F.col("customer_id") <= last_old_id
    choice = F.struct(~old, F.when(old, F.col("customer_id")), "customer_name", "customer_email", "customer_id")
    people = star.d_customer.withColumns({"_name": spelling("customer_name"), "_email": spelling("customer_email")})
    kept = people.where("_name is not null and _email is not null").groupBy("_name", "_email").agg(
        F.min(choice).getField("customer_id").alias("kept_id"), F.count(F.lit(1)).alias("_rows")
    )
    merged = people.join(kept.where("_rows > 1"), ["_name", "_email"]).where("customer_id != kept_id").select("customer_id", "kept_id")
    merged.write.mode("errorifexists").parquet(table_path(folder, "merged_customer_ids"))
    merged = spark.read.schema("customer_id bigint, kept_id bigint").parquet(table_path(folder, "merged_customer_ids"))

    customers = star.d_customer.join(merged, "customer_id", "left_anti").select(*star_columns("d_customer"))
    customers.write.mode("errorifexists").parquet(table_path(folder, "d_customer"))
    facts = star.f_order.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
    write_fact(facts, table_path(folder, "f_order"))
    return CustomerMerge(
        star.replace(
            d_customer=spark.read.schema(D_CUSTOMER).parquet(table_path(folder, "d_customer")),
            f_order=spark.read.schema(F_ORDER_BY_MONTH).parquet(table_path(folder, "f_order")),
        ),
        merged,
    )


def merged_customer_totals(merge: CustomerMerge) -> DataFrame:
    """Every remaining customer with the rows it stands for, its orders and its spend."""
    star = merge.star
    orders = star.f_order.join(star.d_craftsman.select("craftsman_id"), "craftsman_id").join(
        star.d_product.select("product_id", "product_price"), "product_id"
    )
    totals = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_orders"), F.sum("product_price").alias("_money"))
    others = merge.merged_ids.groupBy(F.col("kept_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("_others"))
    return star.d_customer.join(others, "customer_id", "left").join(totals, "customer_id", "left").select(
        "customer_name",
        "customer_email",
        "customer_address",
        "customer_birthday",
        (F.coalesce("_others", F.lit(0)) + 1).cast("bigint").alias("merged_rows"),
        F.coalesce("_orders", F.lit(0)).cast("bigint").alias("count_order"),
        F.coalesce("_money", F.lit(0)).cast("decimal(25,2)").alias("customer_money"),
    )
