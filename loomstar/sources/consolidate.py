"""Mapping the four order sources onto one 19-column order record and consolidating them.

Each adapter is a projection, or an inner equi-join followed by a projection,
that passes values through unchanged: no trimming, case folding or NULL
filling, because the warehouse matches people and products on exact text.
Repeated source rows give repeated records; ``union_sources`` removes them once,
after all four sources are stacked, in a single aggregation. The adapters also take tables
that refer to customers, craftsmen and products by number (see ``staging``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.schemas import (
    CRAFTSMAN_FIELDS,
    CUSTOMER_FIELDS,
    ORDER_FIELDS,
    ORDER_RECORD,
    ORDER_RECORD_COLUMNS,
    PRODUCT_FIELDS,
)
from loomstar.sources.readers import Sources

ORDER_COLS = [f.name for f in ORDER_FIELDS]
CRAFTSMAN_COLS = [f.name for f in CRAFTSMAN_FIELDS]
PRODUCT_COLS = [f.name for f in PRODUCT_FIELDS]
CUSTOMER_COLS = [f.name for f in CUSTOMER_FIELDS]

# Business keys: people match on (name, email), products on (name, description, price).
CUSTOMER_KEY = ["customer_name", "customer_email"]
CRAFTSMAN_KEY = ["craftsman_name", "craftsman_email"]
PRODUCT_KEY = ["product_name", "product_description", "product_price"]
BUSINESS_KEY_COLUMNS = CUSTOMER_KEY + CRAFTSMAN_KEY + PRODUCT_KEY

MEMBER_COLUMNS = {"customer": CUSTOMER_COLS, "craftsman": CRAFTSMAN_COLS, "product": PRODUCT_COLS}


def _member(df: DataFrame, name: str) -> list[str]:
    """The columns of ``df`` that hold a customer, craftsman or product, or its id and the reference in its place."""
    return [c for c in df.columns if c in MEMBER_COLUMNS[name] or c == f"{name}_ref"]


def _record(df: DataFrame) -> DataFrame:
    if "customer_ref" in df.columns:
        return df.select(*ORDER_COLS, *[f"{name}_{part}" for name in MEMBER_COLUMNS for part in ("id", "ref")])
    return df.select(*[F.col(f.name).cast(f.dataType) for f in ORDER_RECORD.fields])


def source_wide(wide: DataFrame) -> DataFrame:
    """Source 1: one wide row per order already carries all 19 columns."""
    return _record(wide)


def source_two_table(masters_products: DataFrame, orders_customers: DataFrame) -> DataFrame:
    """Source 2: order-customer rows joined to craftsman-product rows on (product_id, craftsman_id).

    Order and customer columns come from the order row; craftsman and product
    columns, ids included, from the craftsman-product row.
    """
    o = orders_customers.select(*ORDER_COLS, *_member(orders_customers, "customer"), F.col("product_id").alias("_pid"), F.col("craftsman_id").alias("_cid"))
    mp = masters_products.select(*_member(masters_products, "craftsman"), *_member(masters_products, "product"))
    joined = o.join(mp, (o["_pid"] == mp["product_id"]) & (o["_cid"] == mp["craftsman_id"]))
    return _record(joined)


def source_three_table(orders: DataFrame, craftsmans: DataFrame, customers: DataFrame) -> DataFrame:
    """Source 3: orders (with their product) joined to craftsmen and to customers by id."""
    o = orders.select(*ORDER_COLS, *_member(orders, "product"), F.col("craftsman_id").alias("_cid"), F.col("customer_id").alias("_uid"))
    m = craftsmans.select(*_member(craftsmans, "craftsman"))
    c = customers.select(*_member(customers, "customer"))
    joined = o.join(m, o["_cid"] == m["craftsman_id"]).join(c, o["_uid"] == c["customer_id"])
    return _record(joined)


def source_external(products_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The external source: orders with craftsman and product, joined to its customers by id."""
    members = [*_member(products_orders, "craftsman"), *_member(products_orders, "product")]
    o = products_orders.select(*ORDER_COLS, *members, F.col("customer_id").alias("_uid"))
    c = customers.select(*_member(customers, "customer"))
    return _record(o.join(c, o["_uid"] == c["customer_id"]))


def source_records(sources: Sources) -> list[DataFrame]:
    """The four sources, each mapped onto the order record."""
    return [
        source_wide(sources["craft_market_wide"]),
        source_two_table(sources["craft_market_masters_products"], sources["craft_market_orders_customers"]),
        source_three_table(sources["craft_market_orders"], sources["craft_market_craftsmans"], sources["craft_market_customers"]),
        source_external(sources["craft_products_orders"], sources["external_customers"]),
    ]


def union_distinct(records: list[DataFrame]) -> DataFrame:
    """Stack order records and keep one row per distinct 19-column value (NULL equals NULL).

    One ``distinct`` after all unions: duplicates are dropped map-side before the
    single shuffle, instead of one shuffle per pairwise ``UNION``.
    """
    return reduce(DataFrame.unionByName, records).distinct().select(*ORDER_RECORD_COLUMNS)


def union_sources(sources: Sources) -> DataFrame:
    """The staged batch: the distinct order records of all four sources."""
    return union_distinct(source_records(sources))


def source_orphan_orders(sources: Sources) -> DataFrame:
    """Source orders the consolidation drops because a linked row is missing (NULL ids count as missing).

    Each check is a left anti join, so the linked table is only probed, never
    multiplied, and a missing link costs one row.
    """

    def missing(orders: DataFrame, order_key: list[str], linked: DataFrame, linked_key: list[str], source: str, what: str) -> DataFrame:
        o = orders.select("order_id", *[F.col(k).alias(f"_k{i}") for i, k in enumerate(order_key)])
        lk = linked.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(linked_key)])
        keys = [f"_k{i}" for i in range(len(order_key))]
        return o.join(lk, keys, "left_anti").select(F.lit(source).alias("source"), "order_id", F.lit(what).alias("missing"))

    parts = [
        missing(
            sources["craft_market_orders_customers"],
            ["product_id", "craftsman_id"],
            sources["craft_market_masters_products"],
            ["product_id", "craftsman_id"],
            "two_table",
            "product",
        ),
        missing(sources["craft_market_orders"], ["craftsman_id"], sources["craft_market_craftsmans"], ["craftsman_id"], "three_table", "craftsman"),
        missing(sources["craft_market_orders"], ["customer_id"], sources["craft_market_customers"], ["customer_id"], "three_table", "customer"),
        missing(sources["craft_products_orders"], ["customer_id"], sources["external_customers"], ["customer_id"], "external", "customer"),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def has_null_business_key() -> F.Column:
    """True when any column of the three business keys is NULL (empty strings are not NULL)."""
    cond = F.lit(False)
    for c in BUSINESS_KEY_COLUMNS:
        cond = cond | F.col(c).isNull()
    return cond


def quarantine_null_business_keys(records: DataFrame) -> DataFrame:
    """Records that cannot be loaded because a business key column is NULL, unchanged."""
    return records.where(has_null_business_key())


def loadable_records(records: DataFrame) -> DataFrame:
    """Records whose business keys are all present: the batch the merges load."""
    return records.where(~has_null_business_key())


def distinct_customers(records: DataFrame) -> DataFrame:
    """Distinct (name, address, birthday, email) customer members of a batch, NULL equal to NULL."""
    return records.select("customer_name", "customer_address", "customer_birthday", "customer_email").distinct()
