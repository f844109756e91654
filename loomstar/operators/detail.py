"""The order detail: the fact joined to its three dimensions, which every report reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.functions import date_diff_days, format_period
from loomstar.sources.readers import Star

DETAIL_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_name",
    "customer_address",
    "customer_birthday",
    "customer_email",
    "craftsman_id",
    "product_id",
    "product_price",
    "product_type",
    "diff_order_date",
    "order_status",
    "report_period",
]


def order_detail(star: Star, facts: DataFrame | None = None, without_customers: bool = False) -> DataFrame:
    """Each fact row inner-joined to its customer, craftsman and product rows by id.

    Besides the report columns it carries the creation date, the craftsman's
    attributes and the four ``load_dttm`` values (``fact_load_dttm``,
    ``customer_load_dttm``, ``craftsman_load_dttm``, ``product_load_dttm``) for
    change detection; Catalyst prunes whatever a caller does not select.

    The joins are plain equi-joins: no side is forced to broadcast because every
    dimension grows with the data. Adaptive execution broadcasts a side whose
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and splits the
    partitions that a heavy customer or workshop makes skewed.

    ``without_customers`` leaves the customers out, for callers that join them to
    their groups later, which are fewer than the orders.
    """
    f = (facts if facts is not None else star.f_order).select(
        "order_id",
        "product_id",
        "craftsman_id",
        "customer_id",
        "order_created_date",
        "order_completion_date",
        "order_status",
        F.col("load_dttm").alias("fact_load_dttm"),
    )
    customers = star.d_customer.select(
        "customer_id",
        "customer_name",
        "customer_address",
        "customer_birthday",
        "customer_email",
        F.col("load_dttm").alias("customer_load_dttm"),
    )
    craftsmen = star.d_craftsman.select(
        "craftsman_id",
        "craftsman_name",
        "craftsman_address",
        "craftsman_birthday",
        "craftsman_email",
        F.col("load_dttm").alias("craftsman_load_dttm"),
    )
    products = star.d_product.select(
        "product_id",
        "product_name",
        "product_description",
        "product_price",
        "product_type",
        F.col("load_dttm").alias("product_load_dttm"),
    )
    return (
        (f if without_customers else f.join(customers, "customer_id"))
        .join(craftsmen, "craftsman_id")
        .join(products, "product_id")
        .withColumn("diff_order_date", date_diff_days("order_completion_date", "order_created_date"))
        .withColumn("report_period", format_period("order_created_date"))
    )
