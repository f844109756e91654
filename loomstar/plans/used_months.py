"""The months in which each customer, craftsman and product has orders.

A refresh has to find the orders of every dimension row that changed. With this table it
reads only the months in which these rows occur, not the whole fact. Orders never leave
their month, nor the people and product they belong to, so the table only grows: a refresh
adds what the new orders use. Rows may repeat, and rows left by a refresh that stopped do
no harm, as they only make a month be read that need not be.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.sources.readers import FACT_MONTH, Star

USED = "dimension string, id bigint, month string"
DIMENSION_IDS = {"d_customer": "customer_id", "d_craftsman": "craftsman_id", "d_product": "product_id"}
MOST_FOLDERS = 30  # each refresh adds one; beyond that they are merged


def used_months(facts: DataFrame) -> DataFrame:
    """Each dimension row that ``facts`` use, with its months."""
    each = [F.struct(F.lit(name).alias("dimension"), F.col(key).cast("bigint").alias("id")) for name, key in DIMENSION_IDS.items()]
    return facts.select(FACT_MONTH, F.inline(F.array(*each))).select("dimension", "id", F.col(FACT_MONTH).alias("month")).distinct()


def read_used(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.schema(USED).parquet(*folders)


def add_used(star: Star, since: datetime, folders: list[str] | None, path: str) -> list[str] | None:
    """Write what facts loaded after ``since`` use under ``path``; returns the folders that then hold the whole table.

    Without earlier ``folders`` all facts count. A fact that is not stored by month has no such table.
    """
    if FACT_MONTH not in star.f_order.columns:
        return None
    facts = star.f_order.where(F.col("load_dttm") > F.lit(since).cast("timestamp")) if folders else star.f_order
    rows, folder = used_months(facts), f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    merged = folders is not None and len(folders) >= MOST_FOLDERS
    if merged:
        rows = rows.union(read_used(rows.sparkSession, folders)).distinct()
    rows.sortWithinPartitions("dimension", "id").write.mode("errorifexists").parquet(folder)
    return [folder] if merged or not folders else [*folders, folder]


def months_of_changed_rows(star: Star, since: datetime, folders: list[str]) -> list[str]:
    """The months with an order of any dimension row loaded after ``since``: one short string per calendar month."""
    tables, used = star.tables(), read_used(star.f_order.sparkSession, folders)
    found = None
    for name, key in DIMENSION_IDS.items():
        changed = tables[name].where(F.col("load_dttm") > F.lit(since).cast("timestamp")).select(F.col(key).cast("bigint").alias("id"))
        months = used.where(F.col("dimension") == name).join(changed, "id", "left_semi").select("month")
        found = months if found is None else found.union(months)
    return sorted(row["month"] for row in found.distinct().collect())
