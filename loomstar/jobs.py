"""Batch jobs over a folder of Parquet tables.

Each job takes a session and the folder holding the tables (``<folder>/<table>.parquet``),
reads what it needs with declared schemas, and returns a lazy DataFrame. Nothing
is collected: the caller writes, shows or counts the result.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar import functions as fx
from loomstar.operators import aggregates as agg
from loomstar.operators import checks
from loomstar.operators.detail import DETAIL_COLUMNS, order_detail
from loomstar.operators.keys import assign_ids, max_id
from loomstar.plans import bundles, customers, double_counts, duplicate_customers, incremental, pull_history, recommendations, reports
from loomstar.plans import source_comparison, warehouse
from loomstar.schemas import CUSTOMER_REPORT, SOURCE_SCHEMAS
from loomstar.session import new_folder, stored
from loomstar.sources import consolidate, profile
from loomstar.sources.readers import read_sources, read_star, read_table, table_path
from loomstar.streaming.pulled_orders import PULLED_ORDERS, PulledOrdersToReport

CUSTOMER_MONTH = ["customer_id", "report_period"]

log = logging.getLogger(__name__)


# --- the order detail and its per-order columns -------------------------------------------


def join_star(spark: SparkSession, folder: str) -> DataFrame:
    """The order detail: each fact with its customer, craftsman and product, days to completion and month."""
    return order_detail(read_star(spark, folder)).select(*DETAIL_COLUMNS)


def date_diff_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's days from creation to completion; NULL while it is not completed."""
    f = read_star(spark, folder).f_order
    return f.select("order_id", F.datediff("order_completion_date", "order_created_date").alias("days"))


def format_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's reporting month, ``yyyy-MM``."""
    f = read_star(spark, folder).f_order
    return f.select("order_id", fx.format_period("order_created_date").alias("report_period"))


# --- the full reports ----------------------------------------------------------------------


def customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly customer report over the whole star."""
    return reports.customer_report(read_star(spark, folder))


def craftsman_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly craftsman report over the whole star."""
    return reports.craftsman_report(read_star(spark, folder))


def marketplace_report(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly marketplace-wide sales report over the whole star, written as the view's whole new contents."""
    view = incremental.marketplace_view(spark, new_folder(spark, "marketplace_view"))
    view.replace_all(reports.marketplace_report(read_star(spark, folder)))
    return view.read()


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """One row checking that the three reports add up to the fact table."""
    return reports.report_reconciliation(read_star(spark, folder))


def sort_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """The customer report's group keys in write order: by month, then customer (a global range sort)."""
    rep = reports.customer_report(read_star(spark, folder))
    return rep.select("customer_id", "report_period", "count_order").orderBy("report_period", "customer_id")


# --- the report's measures one at a time ---------------------------------------------------


def _customer_months(spark: SparkSession, folder: str, *columns) -> DataFrame:
    detail = order_detail(read_star(spark, folder))
    return detail.groupBy(*CUSTOMER_MONTH).agg(*columns)


def platform_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's monthly spend with the 10% fee, exact and as the stored whole number."""
    out = _customer_months(spark, folder, agg.spend().alias("_money"))
    money = F.col("_money").cast("decimal(15,2)")
    return out.select(
        *CUSTOMER_MONTH,
        money.alias("customer_money"),
        fx.platform_fee_exact(money).cast("decimal(17,3)").alias("platform_money_exact"),
        fx.platform_fee(money).alias("platform_money"),
    )


def agg_sum_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's monthly spend over all orders, any status."""
    out = _customer_months(spark, folder, agg.spend().alias("_money"))
    return out.select(*CUSTOMER_MONTH, F.col("_money").cast("decimal(15,2)").alias("customer_money"))


def agg_count_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's number of orders per month."""
    out = _customer_months(spark, folder, agg.order_count().alias("_n"))
    return out.select(*CUSTOMER_MONTH, F.col("_n").cast("int").alias("count_order"))


def agg_avg_price(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's mean order price per month over the orders with a price, rounded half up to cents."""
    out = _customer_months(spark, folder, agg.spend().alias("_money"), F.count("product_price").alias("_n"))
    return out.select(*CUSTOMER_MONTH, fx.exact_mean("_money", "_n").cast("decimal(10,2)").alias("avg_price_order"))


def agg_median_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's exact median days to completion per month; NULL when nothing is completed."""
    return _customer_months(spark, folder, agg.median_days().alias("median_days"))


def agg_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's monthly orders in each of the four recognised statuses."""
    return _customer_months(spark, folder, *agg.status_counts()[:4])


def agg_not_done_count(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's monthly orders with a status other than ``done`` (NULL excluded)."""
    return _customer_months(spark, folder, agg.status_counts()[4])


# --- counts, rankings and winners ----------------------------------------------------------


def agg_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer, month and product type (a NULL type is its own group)."""
    detail = order_detail(read_star(spark, folder))
    return agg.value_counts(detail, CUSTOMER_MONTH, "product_type", "count_product")


def agg_craftsman_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per craftsman over all customers and months."""
    detail = order_detail(read_star(spark, folder))
    return detail.groupBy("craftsman_id").agg(agg.order_count().alias("order_count"))


def group_customer_craftsman_month(spark: SparkSession, folder: str) -> DataFrame:
    """Spend and orders per customer, craftsman and month."""
    detail = order_detail(read_star(spark, folder))
    return detail.groupBy("customer_id", "craftsman_id", "report_period").agg(
        agg.spend().cast("decimal(25,2)").alias("customer_money"),
        agg.order_count().alias("count_order"),
    )


def window_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's monthly categories ranked by order count; ties share a rank."""
    counts = agg_category_counts(spark, folder)
    return agg.rank_by_count(counts, CUSTOMER_MONTH, "count_product", "rank_count_product")


def window_row_number(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's monthly craftsmen numbered by order count, ties by ascending id."""
    detail = order_detail(read_star(spark, folder))
    counts = agg.value_counts(detail, CUSTOMER_MONTH, "craftsman_id", "order_count")
    return agg.number_by_count(counts, CUSTOMER_MONTH, "order_count", "craftsman_id", "top_craftsman")


def top_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most ordered product type per month (lowest on a tie, NULL types ignored)."""
    detail = order_detail(read_star(spark, folder))
    groups = detail.select(*CUSTOMER_MONTH).distinct()
    best = agg.most_frequent(detail, CUSTOMER_MONTH, "product_type", "top_product_category")
    return groups.join(best, CUSTOMER_MONTH, "left")


def top_craftsman(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's most used craftsman per month (lowest id on a tie)."""
    detail = order_detail(read_star(spark, folder))
    return agg.most_frequent(detail, CUSTOMER_MONTH, "craftsman_id", "top_craftsman_id")


# --- checks on the star and the report -----------------------------------------------------


STAR_KEYS = {
    "d_customer": ["customer_name", "customer_email"],
    "d_craftsman": ["craftsman_name", "craftsman_email"],
    "d_product": ["product_name", "product_description", "product_price"],
    "f_order": ["product_id", "craftsman_id", "customer_id", "order_created_date"],
}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every customer report column that is declared non-null (the median may be NULL)."""
    rep = reports.customer_report(read_star(spark, folder))
    columns = [c for c in CUSTOMER_REPORT.fieldNames() if c != "median_time_order_completed"]
    return checks.null_counts(rep, columns)


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct keys and repeated keys of each star table's business or fact key."""
    star = read_star(spark, folder).tables()
    parts = [checks.key_summary(star[name], keys).select(F.lit(name).alias("table_name"), "*") for name, keys in STAR_KEYS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer, craftsman or product id has no dimension row."""
    star = read_star(spark, folder)
    f = star.f_order
    return (
        checks.orphans(f, "customer_id", star.d_customer, "customer_id", "customer", "order_id")
        .unionByName(checks.orphans(f, "craftsman_id", star.d_craftsman, "craftsman_id", "craftsman", "order_id"))
        .unionByName(checks.orphans(f, "product_id", star.d_product, "product_id", "product", "order_id"))
    )


def agg_global_max(spark: SparkSession, folder: str) -> DataFrame:
    """The latest load time and the row count of each star table."""
    star = read_star(spark, folder).tables()
    parts = [
        star[name].agg(F.max("load_dttm").alias("max_load_dttm"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "max_load_dttm", "rows"
        )
        for name in ("f_order", "d_customer", "d_craftsman", "d_product")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def check_source_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each source table has every expected column with the expected type."""
    actual = {name: spark.read.parquet(table_path(folder, name)).schema for name in SOURCE_SCHEMAS}
    return checks.schema_report(spark, actual, SOURCE_SCHEMAS)


# --- sources and their consolidation -------------------------------------------------------


def source_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Source 1's wide table as order records."""
    return consolidate.source_wide(read_sources(spark, folder)["craft_market_wide"])


def source_two_table(spark: SparkSession, folder: str) -> DataFrame:
    """Source 2's craftsman-product and order-customer tables combined into order records."""
    s = read_sources(spark, folder)
    return consolidate.source_two_table(s["craft_market_masters_products"], s["craft_market_orders_customers"])


def source_three_table(spark: SparkSession, folder: str) -> DataFrame:
    """Source 3's orders, craftsmen and customers combined into order records."""
    s = read_sources(spark, folder)
    return consolidate.source_three_table(s["craft_market_orders"], s["craft_market_craftsmans"], s["craft_market_customers"])


def source_external(spark: SparkSession, folder: str) -> DataFrame:
    """The external source's orders and customers combined into order records."""
    s = read_sources(spark, folder)
    return consolidate.source_external(s["craft_products_orders"], s["external_customers"])


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct order records of all four sources."""
    return consolidate.union_sources(read_sources(spark, folder))


def source_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Source orders dropped by the consolidation because a linked row is missing."""
    return consolidate.source_orphan_orders(read_sources(spark, folder))


def quarantine_null_business_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated records that cannot be loaded because a business key is NULL, written to a table of their own."""
    return stored(consolidate.quarantine_null_business_keys(union_sources(spark, folder)), "quarantine")


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct customer members of the consolidated batch (NULL names and emails included)."""
    return consolidate.distinct_customers(union_sources(spark, folder))


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys carrying conflicting attribute values within the consolidated batch."""
    return warehouse.dimension_key_conflicts(consolidate.loadable_records(union_sources(spark, folder)))


def fact_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys shared by several consolidated records, of which the fact keeps one."""
    return warehouse.fact_key_conflicts(consolidate.loadable_records(union_sources(spark, folder)))


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse ids for the batch's customers that the customer dimension lacks.

    Numbered above the dimension's greatest id in ascending (name, email) order.
    """
    records = union_sources(spark, folder)
    d_customer = read_star(spark, folder).d_customer
    keys = ["customer_name", "customer_email"]
    fresh = (
        records.where(F.col("customer_name").isNotNull() & F.col("customer_email").isNotNull())
        .select(*keys)
        .distinct()
        .join(d_customer.select(*keys), keys, "left_anti")
    )
    return assign_ids(fresh, keys, "customer_id", max_id(d_customer, "customer_id"))


def lookup_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The consolidated records with their business keys swapped for the given dimensions' ids."""
    star = read_star(spark, folder)
    return warehouse.lookup_surrogate_keys(union_sources(spark, folder), star.d_customer, star.d_craftsman, star.d_product)


# --- loads into the star --------------------------------------------------------------------


def _run_ts(run_ts: datetime | None) -> datetime:
    return run_ts if run_ts is not None else datetime.now(timezone.utc)


def _merged_dimension(spark: SparkSession, folder: str, name: str, run_ts: datetime | None) -> DataFrame:
    sources, star = read_sources(spark, folder), read_star(spark, folder)
    merge = warehouse.load_dimension(sources, star, name, _run_ts(run_ts), new_folder(spark, "dimension"))
    log.info("%d %s keys carry conflicting values", merge.conflicting_keys, name)
    return merge.dimension


def merge_customer(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The customer dimension after upserting the consolidated batch."""
    return _merged_dimension(spark, folder, "customer", run_ts)


def merge_craftsman(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The craftsman dimension after upserting the consolidated batch."""
    return _merged_dimension(spark, folder, "craftsman", run_ts)


def merge_product(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The product dimension after upserting the consolidated batch."""
    return _merged_dimension(spark, folder, "product", run_ts)


FACT_BUSINESS_COLUMNS = [
    "customer_name",
    "customer_email",
    "craftsman_name",
    "craftsman_email",
    "product_name",
    "product_description",
    "product_price",
    "order_created_date",
    "order_completion_date",
    "order_status",
    "load_dttm",
]


def load_warehouse(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Load all eight sources into the star; the loaded facts in business terms with their load time."""
    result = warehouse.load_warehouse(spark, read_sources(spark, folder), read_star(spark, folder), _run_ts(run_ts))
    return warehouse.business_view(result.star)


def merge_order_fact(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """The order fact after a full load, in business terms (facts lacking a dimension row omitted)."""
    result = warehouse.load_warehouse(spark, read_sources(spark, folder), read_star(spark, folder), _run_ts(run_ts))
    return warehouse.business_view(result.star).select(*FACT_BUSINESS_COLUMNS)


def add_external_source(
    spark: SparkSession, folder: str, first_run_ts: datetime | None = None, second_run_ts: datetime | None = None
) -> DataFrame:
    """Load the three older sources, then all four: the final facts in business terms, ids kept."""
    sources = read_sources(spark, folder)
    first_ts = _run_ts(first_run_ts)
    second_ts = second_run_ts if second_run_ts is not None else first_ts + timedelta(seconds=1)
    older = sources.without("craft_products_orders", "external_customers")
    first = warehouse.load_warehouse(spark, older, read_star(spark, folder), first_ts)
    second = warehouse.load_warehouse(spark, sources, first.star, second_ts)
    return warehouse.business_view(second.star, with_load_time=False)


# --- change detection and incremental refresh ---------------------------------------------


def _mark_or_floor(mark: datetime | None) -> datetime:
    return mark if mark is not None else incremental.FLOOR


def filter_changed_since(spark: SparkSession, folder: str, mark: datetime | None = None) -> DataFrame:
    """Orders whose fact or any dimension row it uses changed after ``mark``."""
    detail = incremental.changed_detail(read_star(spark, folder), _mark_or_floor(mark))
    return detail.select("order_id", "customer_id", "report_period")


def detect_changed_groups(spark: SparkSession, folder: str, mark: datetime | None = None) -> DataFrame:
    """Customer-months the next refresh must recompute, and whether each is new to the report."""
    return incremental.detect_changed_groups(read_star(spark, folder), _mark_or_floor(mark))


def join_semi_affected(spark: SparkSession, folder: str, mark: datetime | None = None) -> DataFrame:
    """The full order history of every customer-month touched by a change since ``mark``."""
    star = read_star(spark, folder)
    groups = incremental.changed_groups(star, _mark_or_floor(mark), CUSTOMER_MONTH)
    return incremental.affected_detail(star, groups, CUSTOMER_MONTH).select("order_id", "customer_id", "report_period")


def dimension_change_fanout(spark: SparkSession, folder: str, mark: datetime | None = None) -> DataFrame:
    """Each changed customer-month with the causes that reopen it."""
    return incremental.dimension_change_fanout(read_star(spark, folder), _mark_or_floor(mark))


def craftsman_dimension_change_fanout(spark: SparkSession, folder: str, mark: datetime | None = None) -> DataFrame:
    """Each changed craftsman-month with the causes that reopen it."""
    return incremental.dimension_change_fanout(read_star(spark, folder), _mark_or_floor(mark), reports.CRAFTSMAN.keys)


def append_load_mark(spark: SparkSession, folder: str, mark: datetime | None = None) -> DataFrame:
    """The high-water mark a refresh from ``mark`` would append to the load log."""
    return incremental.next_mark(read_star(spark, folder), _mark_or_floor(mark))


def initial_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the customer report and its log, then refresh from the floor: the first full report."""
    return incremental.initial_report_load(spark, read_star(spark, folder)).report


def initial_craftsman_report_load(spark: SparkSession, folder: str) -> DataFrame:
    """Reset the craftsman report and its log, then refresh from the floor."""
    return incremental.initial_report_load(spark, read_star(spark, folder), reports.CRAFTSMAN).report


def customer_report_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per customer: its best (craftsman, month) row and its top category."""
    return reports.customer_report_as_written(read_star(spark, folder))


# --- data quality and use of the warehouse -------------------------------------------------


def profile_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps, distinct values, stray spaces and range of every source column."""
    return profile.profile_sources(read_sources(spark, folder))


def double_counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Source orders that a load counts more than once, because their copies differ in a business key."""
    return source_comparison.double_counted_orders(consolidate.loadable_records(union_sources(spark, folder)))


def source_warehouse_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per source and month, the orders that the warehouse lacks, holds with old values or holds as they are."""
    return source_comparison.source_warehouse_reconciliation(read_sources(spark, folder), read_star(spark, folder))


def merge_duplicate_customers(spark: SparkSession, folder: str, run_ts: datetime | None = None) -> DataFrame:
    """Load the sources, then merge customers spelled differently; every remaining customer with its totals."""
    star = read_star(spark, folder)
    loaded = warehouse.load_warehouse(spark, read_sources(spark, folder), star, _run_ts(run_ts)).star
    merge = duplicate_customers.merge_duplicate_customers(spark, loaded, max_id(star.d_customer, "customer_id"))
    return duplicate_customers.merged_customer_totals(merge)


def merge_double_counted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sources, then keep one fact of each order that this counts several times; the remaining facts."""
    before = read_star(spark, folder)
    load = warehouse.load_warehouse(spark, read_sources(spark, folder), before, _run_ts(None))
    merge = double_counts.merge_double_counted_orders(spark, consolidate.loadable_records(load.staged), before, load.star)
    return warehouse.business_view(merge.star).select(*[c for c in FACT_BUSINESS_COLUMNS if c != "load_dttm"])


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that many of the same customers order."""
    return bundles.products_bought_together(read_star(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten products per customer from their favourite category that they have not ordered."""
    return recommendations.recommend_products(read_star(spark, folder))


def stream_sources_to_report(spark: SparkSession, folder: str) -> DataFrame:
    """From nightly pulls of orders, read as a stream, through the star to the monthly customer report."""
    star = read_star(spark, folder)
    store = incremental.initial_report_store(star)
    path = PulledOrdersToReport(spark, new_folder(spark, "pulled_orders"), star, store=store)
    pulls = table_path(folder, "craft_market_wide_pulls") + "*"  # a stream takes a single file only by a pattern
    path.start(pulls, new_folder(spark, "stream_checkpoint")).awaitTermination()
    return store.current()


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's new customers in the months that follow."""
    return customers.customer_retention(read_star(spark, folder))


def loyalty_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's recency, frequency and spend with a score from 1 to 5 each."""
    return customers.loyalty_scores(read_star(spark, folder))


def dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """When each address, birthday and category held, from the nightly pulls; written as a table of its own."""
    history = pull_history.dimension_history(read_table(spark, folder, "craft_market_wide_pulls", PULLED_ORDERS))
    path = new_folder(spark, "dimension_history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def order_stage_times(spark: SparkSession, folder: str) -> DataFrame:
    """How long each craftsman's orders stay in each status, from the nightly pulls."""
    return pull_history.order_stage_times(read_table(spark, folder, "craft_market_wide_pulls", PULLED_ORDERS))
