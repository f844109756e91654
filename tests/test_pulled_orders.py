"""Pulled orders on their way to the report (people and products are made up for the tests)."""

from datetime import date
from decimal import Decimal

import pytest

from loomstar.plans import incremental, reports, warehouse
from loomstar.streaming.pulled_orders import PULLED_ORDERS, PulledOrdersToReport, pulled_records
from tests.helpers import d, star, ts

MAKER = (10, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test")
BOWL = (20, "Bowl", "clay bowl", "ceramics", Decimal("100.00"))


def pull(order_id, status, street, pulled_at, email="anna@example.test", name="Anna Test"):
    return (order_id, d("2024-05-01"), None, status, *MAKER, *BOWL, 30, name, street, date(1990, 1, 1), email, pulled_at)


def test_repeated_pulls_of_an_order_make_one_record(spark):
    pulls = [pull(7, "created", "Street 1", ts(2024, 5, 2)), pull(7, "done", "Street 2", ts(2024, 5, 9)), pull(8, "done", "Street 2", ts(2024, 5, 9))]
    records = pulled_records(spark.createDataFrame(pulls, PULLED_ORDERS))
    assert sorted(row.order_id for row in records.collect()) == [7, 8]


def test_the_latest_pull_stands_whatever_arrives_last_and_a_stop_loses_nothing(spark, tmp_path, monkeypatch):
    t0 = ts(2024, 1, 1)
    given = star(
        spark,
        [(5, "Anna Test", "Street 0", date(1990, 1, 1), "anna@example.test", t0)],
        [(1, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test", t0)],
        [(1, "Bowl", "clay bowl", "ceramics", Decimal("100.00"), t0)],
        [(1, 1, 1, 5, d("2023-03-05"), None, "created", t0)],
    )
    store = incremental.initial_report_store(given)
    path = PulledOrdersToReport(spark, str(tmp_path / "state"), given, store=store)

    def arrive(*rows, checkpoint="one"):
        spark.createDataFrame(rows, PULLED_ORDERS).coalesce(1).write.mode("append").parquet(str(tmp_path / "pulls"))
        path.start(str(tmp_path / "pulls"), str(tmp_path / checkpoint)).awaitTermination()
        return {
            r.report_period: (r.id, r.customer_id, r.customer_address, r.count_order, r.count_order_created, r.count_order_done)
            for r in store.current().collect()
        }

    late = pull(7, "done", "Street 2", ts(2024, 5, 9))
    first = arrive(late, late, pull(8, "done", "Street 8", ts(2024, 5, 9), email=None))
    assert first == {"2023-03": (1, 5, "Street 2", 1, 1, 0), "2024-05": (2, 5, "Street 2", 1, 0, 1)}
    rows = store.log().count()
    assert arrive(pull(7, "created", "Street 1", ts(2024, 5, 2))) == first  # an older pull arrives later
    assert store.log().count() == rows, "nothing changed, so nothing was logged"

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "commit_refresh", lambda *_: 1 / 0)  # stops after the load, before the report
        with pytest.raises(Exception):
            arrive(pull(7, "cancelled", "Street 3", ts(2024, 5, 10)))
    moved = {"2023-03": (1, 5, "Street 3", 1, 1, 0), "2024-05": (2, 5, "Street 3", 1, 0, 0)}
    assert arrive(late) == moved
    assert arrive(late, checkpoint="two") == moved  # a new checkpoint reads every pull again
    full = reports.customer_report(path.current_star())
    assert sorted(map(tuple, store.current().drop("id").collect())) == sorted(map(tuple, full.collect()))


def test_another_order_after_a_stop_leaves_every_order_with_its_customer(spark, tmp_path, monkeypatch):
    given = star(spark, [], [], [], [])
    store = incremental.ReportStore.reset(spark, folder=str(tmp_path / "report"))
    path = PulledOrdersToReport(spark, str(tmp_path / "state"), given, store=store)

    def arrive(pulls, *rows):
        spark.createDataFrame(rows, PULLED_ORDERS).coalesce(1).write.mode("append").parquet(str(tmp_path / pulls))
        path.start(str(tmp_path / pulls), str(tmp_path / f"checkpoint_{pulls}")).awaitTermination()

    def orders():
        rows = warehouse.business_view(path.current_star()).collect()
        return sorted((r.customer_name, r.customer_address, r.order_status) for r in rows)

    bea = pull(7, "done", "Street 7", ts(2024, 5, 9), "bea@example.test", "Bea")
    with monkeypatch.context() as patch:
        patch.setattr(PulledOrdersToReport, "commit", lambda *_: 1 / 0)  # stops after the load, before the stream's log
        with pytest.raises(Exception):
            arrive("first", bea)
    arrive("second", pull(8, "created", "Street 8", ts(2024, 5, 9), "abe@example.test", "Abe"))
    both = [("Abe", "Street 8", "created"), ("Bea", "Street 7", "done")]
    assert orders() == both
    arrive("first", pull(7, "created", "Street 1", ts(2024, 5, 2), "bea@example.test", "Bea"))  # an older pull
    assert orders() == both
    assert {r.customer_name: r.count_order for r in store.current().collect()} == {"Abe": 1, "Bea": 1}
