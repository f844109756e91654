"""A two-batch example worked by hand: rounding, ties, a NULL median, a changed order, a new month, a late order."""

from datetime import date
from decimal import Decimal

from loomstar.plans import incremental, reports
from tests.helpers import d, star, ts

T0 = ts(2022, 1, 1)
T1 = ts(2022, 2, 10, 10)
T2 = ts(2022, 3, 10, 15)

CUSTOMERS = [
    (1, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test", T0),
    (2, "Boris Test", "Street 2", date(1985, 5, 5), "boris@example.test", T0),
]
CRAFTSMEN = [
    (1, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test", T0),
    (2, "Dina Maker", "Lane 2", date(1975, 1, 1), "dina@example.test", T0),
]
PRODUCTS = [
    (1, "Bowl", "clay bowl", "ceramics", Decimal("100.00"), T0),
    (2, "Scarf", "wool scarf", "textile", Decimal("25.00"), T0),
    (3, "Spoon", "oak spoon", "wood", Decimal("10.01"), T0),
]
# order_id, product, craftsman, customer, created, completed, status, load time
BATCH1 = [
    (1, 1, 1, 1, d("2022-01-03"), d("2022-01-05"), "done", T1),
    (2, 1, 1, 1, d("2022-01-10"), d("2022-01-15"), "done", T1),
    (3, 2, 2, 1, d("2022-01-20"), None, "delivery", T1),
    (4, 2, 2, 1, d("2022-02-01"), None, "created", T1),
    (5, 2, 2, 2, d("2022-01-07"), d("2022-01-10"), "done", T1),
    (6, 3, 1, 2, d("2022-01-08"), None, "in progress", T1),
]
BATCH2 = [
    (1, 1, 1, 1, d("2022-01-03"), d("2022-01-05"), "done", T1),
    (2, 1, 1, 1, d("2022-01-10"), d("2022-01-15"), "done", T1),
    (3, 2, 2, 1, d("2022-01-20"), None, "delivery", T1),
    (4, 2, 2, 1, d("2022-02-01"), d("2022-02-05"), "done", T2),
    (5, 2, 2, 2, d("2022-01-07"), d("2022-01-10"), "done", T1),
    (6, 3, 1, 2, d("2022-01-08"), None, "in progress", T1),
    (7, 1, 1, 1, d("2022-03-02"), None, "created", T2),
    (8, 3, 2, 2, d("2022-01-25"), d("2022-01-31"), "done", T2),
]

COLS = [
    "customer_money",
    "platform_money",
    "count_order",
    "avg_price_order",
    "median_time_order_completed",
    "top_product_category",
    "top_craftsman_id",
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
    "count_order_done",
    "count_order_not_done",
]


def _rows(df):
    return {(r.customer_id, r.report_period): (r.id, tuple(r[c] for c in COLS)) for r in df.collect()}


def D(x):
    return Decimal(x) if x is not None else None


EXPECTED_1 = {
    (1, "2022-01"): (D("225.00"), 23, 3, D("75.00"), D("3.5"), "ceramics", 1, 0, 0, 1, 2, 1),
    (1, "2022-02"): (D("25.00"), 3, 1, D("25.00"), None, "textile", 2, 1, 0, 0, 0, 1),
    (2, "2022-01"): (D("35.01"), 4, 2, D("17.51"), D("3.0"), "textile", 1, 0, 1, 0, 1, 1),
}
EXPECTED_2 = {
    (1, "2022-01"): EXPECTED_1[(1, "2022-01")],
    (1, "2022-02"): (D("25.00"), 3, 1, D("25.00"), D("4.0"), "textile", 2, 0, 0, 0, 1, 0),
    (1, "2022-03"): (D("100.00"), 10, 1, D("100.00"), None, "ceramics", 1, 1, 0, 0, 0, 1),
    (2, "2022-01"): (D("45.02"), 5, 3, D("15.01"), D("4.5"), "wood", 2, 0, 1, 0, 2, 1),
}


def test_two_refreshes_match_the_worked_example(spark):
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    first = incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH1), store)
    rows1 = _rows(first.report)
    assert {k: v[1] for k, v in rows1.items()} == EXPECTED_1
    assert (first.inserted, first.updated) == (3, 0)
    assert first.mark == T1

    second = incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2), store)
    rows2 = _rows(second.report)
    assert {k: v[1] for k, v in rows2.items()} == EXPECTED_2
    assert (second.inserted, second.updated) == (1, 2)
    assert second.mark == T2
    for key in EXPECTED_1:
        assert rows2[key][0] == rows1[key][0], "a prior group kept its id"
    assert rows2[(1, "2022-03")][0] > max(v[0] for v in rows1.values())

    third = incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2), store)
    assert (third.inserted, third.updated, third.mark) == (0, 0, T2)
    assert _rows(third.report) == rows2
    assert store.log().count() == 3


def test_full_report_matches_the_worked_example(spark):
    full = reports.customer_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2))
    got = {(r.customer_id, r.report_period): tuple(r[c] for c in COLS) for r in full.collect()}
    assert got == EXPECTED_2


def test_a_changed_address_reopens_every_month_of_that_customer(spark):
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2), store)
    moved = [CUSTOMERS[0][:2] + ("Street 9",) + CUSTOMERS[0][3:5] + (ts(2022, 4, 1),), CUSTOMERS[1]]
    result = incremental.refresh_report(star(spark, moved, CRAFTSMEN, PRODUCTS, BATCH2), store)
    assert (result.inserted, result.updated) == (0, 3)
    addresses = {r.report_period: r.customer_address for r in result.report.where("customer_id = 1").collect()}
    assert addresses == {"2022-01": "Street 9", "2022-02": "Street 9", "2022-03": "Street 9"}


def test_a_refresh_that_stops_before_its_log_row_leaves_the_old_report_current(spark):
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH1), store)
    before = _rows(store.current())
    incremental.prepare_refresh(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2), store)
    assert _rows(store.current()) == before
    assert store.log().count() == 1
    rerun = incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH2), store)
    assert {k: v[1] for k, v in _rows(rerun.report).items()} == EXPECTED_2
    assert store.log().count() == 2


def test_a_refresh_leaves_the_files_of_other_months_alone(spark):
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, BATCH1), store)
    before = store.state().months
    changed = [*BATCH1[:3], (4, 2, 2, 1, d("2022-02-01"), d("2022-02-05"), "done", T2), *BATCH1[4:]]
    incremental.refresh_report(star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, changed), store)
    after = store.state().months
    assert after["2022-01"] == before["2022-01"] and after["2022-02"] != before["2022-02"]
