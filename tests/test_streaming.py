"""Streaming load and report refresh on hand-built micro-batches (people and products made up for the tests)."""

import tempfile
from datetime import date
from decimal import Decimal

from loomstar.plans import incremental, reports
from loomstar.schemas import F_ORDER, SOURCE_SCHEMAS
from loomstar.streaming.report_stream import StreamingReportRefresh
from tests.helpers import d, star, ts

RUN = ts(2024, 7, 1, 3)
MAKER = (10, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test")
BOWL = (20, "Bowl", "clay bowl", "ceramics", Decimal("100.00"))
ANNA = (77, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test")


def _arrive(spark, landing, table, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{landing}/{table}")


def _empty_folders(spark, landing):
    for name, schema in SOURCE_SCHEMAS.items():
        spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(f"{landing}/{name}")


def test_streamed_facts_refresh_only_their_groups_and_late_orders_reopen_a_month(spark):
    t0 = ts(2022, 1, 1)
    dims = star(
        spark,
        [(1, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test", t0)],
        [(1, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test", t0)],
        [(1, "Bowl", "clay bowl", "ceramics", Decimal("100.00"), t0)],
        [],
    )
    root = tempfile.mkdtemp(prefix="stream-test-")
    facts, checkpoint = f"{root}/facts", f"{root}/checkpoint"
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER, f"{root}/store")
    refresh = StreamingReportRefresh(spark, f"{root}/state", dims, store)

    def arrive(rows):
        spark.createDataFrame(rows, F_ORDER).coalesce(1).write.mode("append").parquet(facts)

    arrive([(1, 1, 1, 1, d("2022-03-05"), None, "created", ts(2022, 3, 6))])
    refresh.start(facts, checkpoint).awaitTermination()
    first = {(r.report_period): (r.id, r.count_order) for r in store.current().collect()}
    assert first == {"2022-03": (1, 1)}

    arrive([(2, 1, 1, 1, d("2022-01-20"), d("2022-01-22"), "done", ts(2022, 4, 1))])  # a late order for January
    refresh.start(facts, checkpoint).awaitTermination()
    second = {(r.report_period): (r.id, r.count_order, r.median_time_order_completed) for r in store.current().collect()}
    assert second == {"2022-03": (1, 1, None), "2022-01": (2, 1, Decimal("2.0"))}
    assert store.log().count() == 2


def test_a_changed_order_counts_once_and_a_new_checkpoint_loses_nothing(spark):
    t0 = ts(2022, 1, 1)
    dims = star(
        spark,
        [(1, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test", t0)],
        [(1, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test", t0)],
        [(1, "Bowl", "clay bowl", "ceramics", Decimal("100.00"), t0)],
        [],
    )
    root = tempfile.mkdtemp(prefix="stream-test-")
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER, f"{root}/store")
    refresh = StreamingReportRefresh(spark, f"{root}/state", dims, store)

    def arrive(folder, checkpoint, *row):
        spark.createDataFrame([row], F_ORDER).coalesce(1).write.mode("append").parquet(f"{root}/{folder}")
        refresh.start(f"{root}/{folder}", f"{root}/{checkpoint}").awaitTermination()
        return [(r.count_order, r.customer_money, r.count_order_done) for r in store.current().collect()]

    arrive("facts", "one", 1, 1, 1, 1, d("2022-03-05"), None, "created", ts(2022, 3, 6))
    changed = arrive("facts", "one", 1, 1, 1, 1, d("2022-03-05"), d("2022-03-09"), "done", ts(2022, 3, 10))
    assert changed == [(1, Decimal("100.00"), 1)]
    added = arrive("more", "two", 2, 1, 1, 1, d("2022-03-07"), None, "created", ts(2022, 3, 11))
    assert added == [(2, Decimal("200.00"), 1)]
