"""Products that many of the same customers order, as a basis for bundles and promotions.

Both products of such a pair are themselves bought by that many customers, so all others
are left out before any pairs are made. At most ``1 / LEAST_SHARE`` times the mean number
of products per customer can remain, however large the warehouse is. That also bounds
the pairs of a customer who orders everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomstar.operators.detail import order_detail
from loomstar.session import stored
from loomstar.sources.readers import Star

LEAST_CUSTOMERS = 5
LEAST_SHARE = 0.001  # of all customers with an order


def products_bought_together(star: Star) -> DataFrame:
    """Pairs of products with the number of customers who have both, and either.

    ``lift`` compares the pair with chance: above 1 the two go together more often than
    if customers chose them independently.
    """
    bought = stored(order_detail(star).select("customer_id", "product_id").distinct(), "purchases")
    everyone = bought.select("customer_id").distinct().count()

    def enough(customers: str) -> F.Column:
        return (F.col(customers) >= LEAST_CUSTOMERS) & (F.col(customers) * round(1 / LEAST_SHARE) >= everyone)

    buyers = stored(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).where(enough("buyers")), "frequent_products")
    frequent = bought.join(buyers.select("product_id"), "product_id", "left_semi")
    first, second = (frequent.select("customer_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = first.join(second, "customer_id").where("product_a < product_b").groupBy("product_a", "product_b")
    pairs = pairs.agg(F.count(F.lit(1)).alias("customers")).where(enough("customers"))
    for side in ("a", "b"):
        pairs = pairs.join(buyers.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    by_chance = F.col("customers_a").cast("double") * F.col("customers_b")
    lift = F.col("customers").cast("double") * everyone / by_chance
    return pairs.select("product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift"))
