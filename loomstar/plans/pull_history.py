"""What the nightly pulls remember and the warehouse overwrites: past values, and time spent in each status."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomstar.operators.merge import one_row_per_key
from loomstar.plans.warehouse import DIMENSIONS
from loomstar.sources.consolidate import loadable_records

MICROS_A_DAY = 86_400_000_000


def dimension_history(pulls: DataFrame) -> DataFrame:
    """One row per customer, craftsman or product and version of its values, with when each version held.

    The records of one pull are first reduced to one set of values per key, as a load
    would choose it. A version begins where these differ from the key's previous pull.
    """
    records, parts = loadable_records(pulls), []
    for name, (_, spec) in DIMENSIONS.items():
        keys, values = list(spec.keys), list(spec.values)
        states = one_row_per_key(records, [*keys, "pulled_at"], values)
        in_time = Window.partitionBy(*keys).orderBy("pulled_at")
        now = F.struct(*values)
        states = states.withColumn("_new", ~F.lag(now).over(in_time).eqNullSafe(now) | (F.row_number().over(in_time) == 1))
        versions = states.where("_new").withColumn("valid_to", F.lead("pulled_at").over(in_time))

        def own(column: str, kind: str) -> Column:
            return (F.col(column) if column in versions.columns else F.lit(None)).cast(kind)

        parts.append(
            versions.select(
                F.lit(name).alias("dimension"),
                F.col(keys[0]).alias("key_name"),
                F.col(keys[1]).alias("key_detail"),
                own("product_price", "decimal(15,2)").alias("key_price"),
                own(f"{name}_address", "string").alias("address"),
                own(f"{name}_birthday", "date").alias("birthday"),
                own("product_type", "string").alias("product_type"),
                F.col("pulled_at").alias("valid_from"),
                "valid_to",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def order_stage_times(pulls: DataFrame) -> DataFrame:
    """Per craftsman and status: how long orders stayed in it, and how long the waiting ones have been there.

    One record counts per order and pull. A stay is an unbroken run of pulls with one
    status and belongs to the craftsman of its first.
    """
    last = pulls.agg(F.unix_micros(F.max("pulled_at"))).first()[0]
    states = one_row_per_key(pulls, ["order_id", "pulled_at"], ["order_status", "order_completion_date", "craftsman_id"])
    in_time = Window.partitionBy("order_id").orderBy("pulled_at")
    same = F.lag("order_status").over(in_time).eqNullSafe(F.col("order_status")) & (F.row_number().over(in_time) > 1)
    stays = states.withColumn("_same", same).where("not _same").withColumn("_end", F.lead("pulled_at").over(in_time))

    def day(time: Column) -> Column:
        return F.floor(time / MICROS_A_DAY)

    start, end = day(F.unix_micros("pulled_at")), day(F.unix_micros("_end"))
    still = F.col("_end").isNull()
    return stays.groupBy("craftsman_id", "order_status").agg(
        F.count("_end").alias("ended"),
        F.median(end - start).cast("decimal(10,1)").alias("median_days"),
        F.count_if(still).alias("still_there"),
        F.max(F.when(still, day(F.lit(last)) - start)).cast("int").alias("longest_wait_days"),
    )
