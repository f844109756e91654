from decimal import Decimal
from loomstar.operators import aggregates
from loomstar.plans import incremental, reports
from tests.helpers import d, star, ts

STAR = ["f_order", "d_customer", "d_craftsman", "d_product"]


def test_the_mean_price_leaves_out_orders_without_a_price(spark):
    t0 = ts(2022, 1, 1)
    given = star(
        spark,
        [(1, "Anna Test", "Street 1", None, "anna@example.test", t0)],
        [(1, "Carl Maker", "Lane 1", None, "carl@example.test", t0)],
        [(1, "Bowl", "clay bowl", "ceramics", Decimal("10.00"), t0), (2, "Cup", "clay cup", "ceramics", None, t0)],
        [(n, n, 1, 1, d("2022-03-05"), None, "created", t0) for n in (1, 2)],
    )
    for report in (reports.customer_report, reports.craftsman_report, reports.marketplace_report, reports.customer_report_as_written):
        assert [(r.count_order, r.avg_price_order) for r in report(given).collect()] == [(2, Decimal("10.00"))]


def test_a_marketplace_refresh_replaces_only_the_changed_months(spark, tmp_path):
    t0, t1 = ts(2022, 1, 1), ts(2022, 5, 1)
    people = [(1, "Anna Test", "Street 1", None, "anna@example.test", t0)], [(1, "Carl Maker", "Lane 1", None, "carl@example.test", t0)]
    goods = [(1, "Bowl", "clay bowl", "ceramics", Decimal("10.00"), t0)]
    old = [(n, 1, 1, 1, d(f"2022-0{n}-05"), None, "created", t0) for n in (1, 2)]
    first, second = star(spark, *people, goods, old), star(spark, *people, goods, [*old, (3, 1, 1, 1, d("2022-02-09"), None, "done", t1)])
    view = incremental.marketplace_view(spark, str(tmp_path / "view"))
    assert incremental.refresh_marketplace_view(first, view) == ["2022-01", "2022-02"]
    assert incremental.refresh_marketplace_view(second, view) == ["2022-02"]
    assert incremental.refresh_marketplace_view(second, view) == []
    assert sorted(view.read().collect()) == sorted(reports.marketplace_report(second).collect())


def test_an_existing_report_can_be_reset(spark, tmp_path):
    t0 = ts(2022, 1, 1)
    given = star(
        spark,
        [(1, "Anna Test", "Street 1", None, "anna@example.test", t0)],
        [(1, "Carl Maker", "Lane 1", None, "carl@example.test", t0)],
        [(1, "Bowl", "clay bowl", "ceramics", Decimal("10.00"), t0)],
        [(1, 1, 1, 1, d("2022-03-05"), None, "created", t0)],
    )
    for _ in range(2):
        store = incremental.ReportStore.reset(spark, folder=str(tmp_path / "store"))
        assert (store.current().count(), store.log().count(), store.state().mark) == (0, 0, incremental.FLOOR)
        assert incremental.refresh_report(given, store).inserted == 1
        assert store.log().count() == 1


def test_an_entity_report_sends_each_order_once_to_its_group(spark):
    sold = "customer_id long, report_period string, product_type string, craftsman_id long, product_price decimal(15,2), diff_order_date int, order_status string"
    # Two orders of clay and one of wood, made up for the test; the untyped ones never win.
    rows = [(1, "2024-05", kind, 7, None, 2, "done") for kind in ("clay", "clay", "wood", None, None, None)]
    winners = [("product_type", "top_type"), ("craftsman_id", "top_craftsman")]
    detail, keys = spark.createDataFrame(rows, sold), ["customer_id", "report_period"]
    got = aggregates.measures_and_winners_by_entity(detail, keys, winners)
    assert got._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert got.collect() == aggregates.measures_and_winners(detail, keys, winners).collect()
    assert (got.first().top_type, got.first().top_craftsman, got.first()._orders) == ("clay", 7, 6)
