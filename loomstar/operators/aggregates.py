"""Grouped measures, per-group winners and the ranking windows of the reports.

Every aggregate here is decomposable or bounded: sums and counts combine map-side
before the shuffle, the exact median keeps one counter per distinct day count, and
"most frequent value" is computed as a count per (group, value) followed by a
``min`` over a struct, so no task ever holds all the values of a hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar.functions import (
    STATUS_CREATED,
    STATUS_DELIVERY,
    STATUS_DONE,
    STATUS_IN_PROGRESS,
    exact_mean,
    platform_fee,
    status_is,
    status_not_done,
)


def spend(price: str = "product_price") -> Column:
    """Exact sum of the price over all of a group's orders, whatever their status."""
    return F.sum(price)


def order_count() -> Column:
    """Number of detail rows in the group, each counted once."""
    return F.count(F.lit(1))


def median_days(days: str = "diff_order_date") -> Column:
    """Exact median (mean of the two middle values) of non-NULL day counts; NULL if none.

    ``median`` is Spark's exact percentile. Its buffer maps each distinct value to
    a count, so its size is bounded by the spread of completion times, not by the
    number of orders.
    """
    return F.median(days)


def status_counts(status: str = "order_status") -> list[Column]:
    """One count per recognised status, then the count of non-NULL statuses other than ``done``."""
    return [
        F.count_if(status_is(status, STATUS_CREATED)).alias("count_order_created"),
        F.count_if(status_is(status, STATUS_IN_PROGRESS)).alias("count_order_in_progress"),
        F.count_if(status_is(status, STATUS_DELIVERY)).alias("count_order_delivery"),
        F.count_if(status_is(status, STATUS_DONE)).alias("count_order_done"),
        F.count_if(status_not_done(status)).alias("count_order_not_done"),
    ]


def measure_aggregates() -> list[Column]:
    """The aggregate columns behind a report's measures, before their final casts."""
    return [
        spend().alias("_money"),
        order_count().alias("_orders"),
        F.count("product_price").alias("_priced"),
        median_days().alias("_median"),
        *status_counts(),
    ]


MEASURE_BUFFERS = [
    "_money",
    "_orders",
    "_priced",
    "_median",
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
    "count_order_done",
    "count_order_not_done",
]


def finish_measures(
    grouped: DataFrame,
    keys: Sequence[str],
    money_name: str,
    money_type: T.DataType = T.DecimalType(15, 2),
    count_type: T.DataType = T.IntegerType(),
) -> list[Column]:
    """The final measure columns from the buffers of ``measure_aggregates``."""
    return [
        *[F.col(k) for k in keys],
        F.col("_money").cast(money_type).alias(money_name),
        platform_fee("_money").alias("platform_money"),
        F.col("_orders").cast(count_type).alias("count_order"),
        exact_mean("_money", "_priced").cast("decimal(10,2)").alias("avg_price_order"),
        F.col("_median").cast("decimal(10,1)").alias("median_time_order_completed"),
        F.col("count_order_created"),
        F.col("count_order_in_progress"),
        F.col("count_order_delivery"),
        F.col("count_order_done"),
        F.col("count_order_not_done"),
    ]


def measures_and_winners(
    detail: DataFrame,
    keys: Sequence[str],
    winners: Sequence[tuple[str, str]],
) -> DataFrame:
    """Measure buffers and most-frequent values per group of ``keys`` from a single scan of ``detail``.

    One ``GROUPING SETS`` aggregation computes, in the same shuffle, the measure
    buffers per group and the order count per (group, value) for each
    ``(value, out)`` in ``winners``. A second, much smaller aggregation folds the
    rows of each group into one: the measures from the group's total row and,
    for each value column, ``min(struct(-count, value))`` over its non-NULL
    values, i.e. the highest count and then the lowest value. Nothing is
    collected per group, so a customer with a third of all orders costs no more
    memory than any other.
    """
    values = [v for v, _ in winners]
    sets = [list(keys)] + [list(keys) + [v] for v in values]
    flags = [F.grouping(v).alias(f"_g_{v}") for v in values]
    grouped = detail.groupingSets(sets, *keys, *values).agg(*flags, *measure_aggregates())
    is_total = F.lit(True)
    for v in values:
        is_total = is_total & (F.col(f"_g_{v}") == 1)
    folded = [F.max(F.when(is_total, F.col(b))).alias(b) for b in MEASURE_BUFFERS]
    for v, out in winners:
        own_row = F.col(f"_g_{v}") == 0
        for other in values:
            if other != v:
                own_row = own_row & (F.col(f"_g_{other}") == 1)
        pick = F.when(own_row & F.col(v).isNotNull(), F.struct((-F.col("_orders")).alias("_neg"), F.col(v).alias("_v")))
        folded.append(F.min(pick).alias(f"_best_{out}"))
    out = grouped.groupBy(*keys).agg(*folded)
    return out.select(*keys, *MEASURE_BUFFERS, *[F.col(f"_best_{o}._v").alias(o) for _, o in winners])


def measures_and_winners_by_entity(
    detail: DataFrame,
    keys: Sequence[str],
    winners: Sequence[tuple[str, str]],
) -> DataFrame:
    """The same result as ``measures_and_winners``, for keys with few orders per group.

    Combining rows before a shuffle saves nothing when a group has only a few, and the
    grouping sets would send each order several times. Here the orders are shuffled once,
    by ``keys``; the windows that count each value and the aggregation all work on that
    partitioning. A window over a large group spills to disk.
    """
    values = [v for v, _ in winners]
    used = [*keys, *values, "product_price", "diff_order_date", "order_status"]
    counted = detail.select(*dict.fromkeys(used)).repartition(*keys)
    for v in values:
        counted = counted.withColumn(f"_n_{v}", F.count(F.lit(1)).over(Window.partitionBy(*keys, v)))
    best = [F.min(F.when(F.col(v).isNotNull(), F.struct((-F.col(f"_n_{v}")).alias("_neg"), F.col(v).alias("_v")))).alias(f"_best_{o}") for v, o in winners]
    out = counted.groupBy(*keys).agg(*measure_aggregates(), *best)
    return out.select(*keys, *MEASURE_BUFFERS, *[F.col(f"_best_{o}._v").alias(o) for _, o in winners])


def value_counts(detail: DataFrame, keys: Sequence[str], value: str, count_name: str) -> DataFrame:
    """Orders per (group, value); a NULL value forms its own row."""
    return detail.groupBy(*keys, value).agg(order_count().alias(count_name))


def most_frequent(detail: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Per group of ``keys``, the non-NULL ``value`` with the most orders; the lowest wins a tie.

    Two aggregations instead of a per-group collection: first a count per
    (group, value), then ``min(struct(-count, value))`` per group, which picks the
    highest count and then the lowest value (strings compare by code point).
    Groups whose values are all NULL get no row; join with ``how='left'``.
    """
    counts = value_counts(detail.where(F.col(value).isNotNull()), keys, value, "_n")
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("_neg"), F.col(value).alias("_v"))).alias("_best"))
    return best.select(*keys, F.col("_best._v").alias(out))


def rank_by_count(counts: DataFrame, keys: Sequence[str], count_col: str, out: str) -> DataFrame:
    """``rank()`` within each group by count, descending: equal counts share a rank (1, 1, 3)."""
    w = Window.partitionBy(*keys).orderBy(F.desc(count_col))
    return counts.withColumn(out, F.rank().over(w).cast("bigint"))


def number_by_count(counts: DataFrame, keys: Sequence[str], count_col: str, tie_break: str, out: str) -> DataFrame:
    """``row_number()`` within each group by count, descending, ties by ascending ``tie_break``."""
    w = Window.partitionBy(*keys).orderBy(F.desc(count_col), F.asc(tie_break))
    return counts.withColumn(out, F.row_number().over(w).cast("bigint"))
