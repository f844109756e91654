"""Data checks: drifted source schemas, NULL measures refused, repeated keys counted."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar.operators import checks
from loomstar.plans import incremental, reports
from loomstar.schemas import SOURCE_SCHEMAS
from tests.helpers import d, star, ts


def test_schema_report_flags_missing_and_mistyped_columns(spark):
    drifted = T.StructType([f if f.name != "product_price" else T.StructField("product_price", T.DoubleType()) for f in SOURCE_SCHEMAS["craft_market_orders"].fields if f.name != "order_status"])
    actual = {name: schema for name, schema in SOURCE_SCHEMAS.items()}
    actual["craft_market_orders"] = drifted
    rows = {(r.table_name, r.column_name): (r.present, r.typed) for r in checks.schema_report(spark, actual, SOURCE_SCHEMAS).collect()}
    assert rows[("craft_market_orders", "order_status")] == (False, False)
    assert rows[("craft_market_orders", "product_price")] == (True, False)
    assert rows[("craft_market_wide", "order_id")] == (True, True)
    assert sum(1 for v in rows.values() if v != (True, True)) == 2


def test_a_group_without_any_price_is_written_but_a_lost_amount_is_refused(spark, monkeypatch):
    t = ts(2024, 1, 1)
    s = star(
        spark,
        [(1, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test", t)],
        [(1, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test", t)],
        [(1, "Bowl", "clay bowl", "ceramics", None, t), (2, "Cup", "clay cup", "ceramics", Decimal("5.00"), t)],
        [(1, 1, 1, 1, d("2024-01-05"), None, "created", t), (2, 2, 1, 1, d("2024-02-05"), None, "created", t)],
    )
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    rows = {r.report_period: (r.customer_money, r.platform_money, r.avg_price_order) for r in incremental.refresh_report(s, store).report.collect()}
    assert rows == {"2024-01": (None, None, None), "2024-02": (Decimal("5.00"), 1, Decimal("5.00"))}

    def lossy(detail, star, spec):
        return reports.report_from_detail(detail, star, spec).withColumn("platform_money", F.lit(None).cast("bigint"))

    monkeypatch.setattr(incremental, "report_from_detail", lossy)
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    with pytest.raises(checks.CheckFailed):
        incremental.refresh_report(s, store)
    assert store.log().count() == 0, "nothing was committed"


def test_key_summary_counts_rows_distinct_and_repeated_keys_with_nulls_equal(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), (None, 2), ("b", 3)], "k string, v int")
    row = checks.key_summary(df.select("k"), ["k"]).first()
    assert (row.rows, row.distinct_keys, row.repeated_keys) == (5, 3, 2)


def test_null_counts_include_zero_counts(spark):
    df = spark.createDataFrame([(1, None), (2, Decimal("1.00"))], "a bigint, b decimal(15,2)")
    assert {r.column_name: r.null_count for r in checks.null_counts(df, ["a", "b"]).collect()} == {"a": 0, "b": 1}


def test_reading_sources_stops_on_a_missing_or_mistyped_column(spark):
    import tempfile

    from loomstar.sources.readers import read_sources, table_path

    folder = tempfile.mkdtemp(prefix="sources-")
    for name, schema in SOURCE_SCHEMAS.items():
        df = spark.createDataFrame([], schema)
        if name == "craft_market_orders":
            df = df.drop("order_status").withColumn("product_price", F.col("product_price").cast("double"))
        df.write.parquet(table_path(folder, name))
    with pytest.raises(checks.CheckFailed, match="order_status is missing"):
        read_sources(spark, folder)
    assert read_sources(spark, folder, validate=False)["craft_market_orders"].count() == 0
