"""The monthly customer, craftsman and marketplace reports, computed in full from the star.

A report row is one entity (customer or craftsman) and one month of order
creation. The plan scans the order detail once and shuffles it once by entity and
month; the measures, the most ordered type and the most used craftsman of a group are
then found where its orders are. The marketplace has few but large groups: there a
grouping-sets aggregation combines the orders before they are shuffled.

Entity attributes are joined last, from the dimension, onto the much smaller
aggregated rows; the detail itself only needs the entity's id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar.operators.aggregates import (
    finish_measures,
    measure_aggregates,
    measures_and_winners,
    measures_and_winners_by_entity,
)
from loomstar.operators.detail import order_detail
from loomstar.schemas import CRAFTSMAN_REPORT, CUSTOMER_REPORT, MARKETPLACE_REPORT
from loomstar.sources.readers import Star


@dataclass(frozen=True)
class ReportSpec:
    """What distinguishes one monthly report from another."""

    name: str
    entity: str | None  # "customer", "craftsman", or None for the whole marketplace
    money_name: str
    money_type: T.DataType
    count_type: T.DataType
    top_craftsman: bool
    schema: T.StructType

    @property
    def keys(self) -> list[str]:
        return ([f"{self.entity}_id"] if self.entity else []) + ["report_period"]


CUSTOMER = ReportSpec("customer", "customer", "customer_money", T.DecimalType(15, 2), T.IntegerType(), True, CUSTOMER_REPORT)
CRAFTSMAN = ReportSpec("craftsman", "craftsman", "craftsman_money", T.DecimalType(15, 2), T.IntegerType(), False, CRAFTSMAN_REPORT)
MARKETPLACE = ReportSpec("marketplace", None, "orders_money", T.DecimalType(25, 2), T.LongType(), True, MARKETPLACE_REPORT)
SPECS = {spec.name: spec for spec in (CUSTOMER, CRAFTSMAN, MARKETPLACE)}


def report_from_detail(detail: DataFrame, star: Star, spec: ReportSpec) -> DataFrame:
    """The report of ``spec`` over the given order detail rows (all of them, or only affected groups)."""
    keys = spec.keys
    winners = [("product_type", "top_product_category")]
    if spec.top_craftsman:
        winners.append(("craftsman_id", "top_craftsman_id"))
    grouped = (measures_and_winners_by_entity if spec.entity else measures_and_winners)(detail, keys, winners)
    out = grouped.select(
        *finish_measures(grouped, keys, spec.money_name, spec.money_type, spec.count_type),
        *[F.col(o) for _, o in winners],
    )
    if spec.entity:
        dim = star.d_customer if spec.entity == "customer" else star.d_craftsman
        attrs = [f"{spec.entity}_{a}" for a in ("id", "name", "address", "birthday", "email")]
        out = out.join(dim.select(*attrs), attrs[0])
    return out.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def compute_report(star: Star, spec: ReportSpec) -> DataFrame:
    """The full report of ``spec`` over every fact that finds its three dimensions."""
    return report_from_detail(order_detail(star, without_customers=spec.entity == "customer"), star, spec)


def customer_report(star: Star) -> DataFrame:
    """One row per customer and month: spend, fee, counts, mean, median, top category and craftsman."""
    return compute_report(star, CUSTOMER)


def craftsman_report(star: Star) -> DataFrame:
    """One row per craftsman and month: sales, fee, counts, mean, median and top category."""
    return compute_report(star, CRAFTSMAN)


def marketplace_report(star: Star) -> DataFrame:
    """One row per month over all sales, the marketplace-wide view."""
    return compute_report(star, MARKETPLACE)


def report_reconciliation(star: Star) -> DataFrame:
    """One row checking that the three reports add up to the detail they summarise.

    Each total is a single global aggregate (partial sums per task, one final row);
    the five one-row results are stacked with a union and folded into one row.
    """
    detail = order_detail(star)
    facts = star.f_order.agg(F.count(F.lit(1)).alias("facts"))
    det = detail.agg(
        F.count(F.lit(1)).alias("joined_facts"),
        F.coalesce(F.sum("product_price"), F.lit(0)).cast("decimal(25,2)").alias("detail_money"),
    )
    cust = report_from_detail(detail, star, CUSTOMER).agg(
        F.coalesce(F.sum("customer_money"), F.lit(0)).cast("decimal(25,2)").alias("customer_money"),
        F.coalesce(F.sum("count_order"), F.lit(0)).cast("bigint").alias("customer_orders"),
    )
    craft = report_from_detail(detail, star, CRAFTSMAN).agg(
        F.coalesce(F.sum("craftsman_money"), F.lit(0)).cast("decimal(25,2)").alias("craftsman_money")
    )
    market = report_from_detail(detail, star, MARKETPLACE).agg(
        F.coalesce(F.sum("orders_money"), F.lit(0)).cast("decimal(25,2)").alias("marketplace_money")
    )
    parts = [facts, det, cust, craft, market]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    row = stacked.agg(*[F.max(c).alias(c) for part in parts for c in part.columns])
    balanced = (
        (F.col("customer_money") == F.col("detail_money"))
        & (F.col("craftsman_money") == F.col("detail_money"))
        & (F.col("marketplace_money") == F.col("detail_money"))
        & (F.col("customer_orders") == F.col("joined_facts"))
    )
    return row.select(
        "facts",
        "joined_facts",
        "detail_money",
        "customer_money",
        "craftsman_money",
        "marketplace_money",
        "customer_orders",
        balanced.alias("balanced"),
    )


def customer_report_as_written(star: Star) -> DataFrame:
    """A compact summary with at most one row per customer, for a first full load.

    Measures are grouped by customer, craftsman and month; the row kept for a
    customer is the one whose craftsman has the most orders from all customers
    (then the lowest craftsman id, then the earliest month), and it carries the
    customer's most ordered product type over all months (a NULL type counts
    like any other and loses ties). Stated as pairs of measure rows and type
    counts, this is the first pair by (craftsman popularity desc, craftsman
    id, month, type count desc, type); the first pair always combines the best
    measure row with the top type, so no pairs are built: one window over each
    customer's measure rows and one most frequent type per customer, joined
    one to one.
    """
    detail = order_detail(star)
    group = [
        "customer_id",
        "customer_name",
        "customer_address",
        "customer_birthday",
        "customer_email",
        "craftsman_id",
        "report_period",
    ]
    rows = detail.groupBy(*group).agg(*measure_aggregates())
    popularity = detail.groupBy("craftsman_id").agg(F.count(F.lit(1)).alias("_popularity"))
    ranked = rows.join(popularity, "craftsman_id").withColumn(
        "_pos",
        F.row_number().over(
            Window.partitionBy("customer_id").orderBy(F.desc("_popularity"), "craftsman_id", "report_period")
        ),
    )
    best = ranked.where(F.col("_pos") == 1)
    # A NULL type counts like any other; on a tie it sorts after every value.
    type_counts = detail.groupBy("customer_id", "product_type").agg(F.count(F.lit(1)).alias("_n"))
    top_type = type_counts.groupBy("customer_id").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("product_type").isNull().alias("_null"), F.col("product_type").alias("_v")))
        .getField("_v")
        .alias("top_product_category")
    )
    out = best.join(top_type, "customer_id", "left").withColumnRenamed("craftsman_id", "top_craftsman_id")
    keys = ["customer_id", "report_period"]
    return out.select(
        *[c for c in finish_measures(out, keys, "customer_money")],
        "customer_name",
        "customer_address",
        "customer_birthday",
        "customer_email",
        "top_product_category",
        "top_craftsman_id",
    ).select(*[F.col(f.name).cast(f.dataType) for f in CUSTOMER_REPORT.fields])
