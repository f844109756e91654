"""The warehouse load on small hand-built sources (people and products are made up for the tests)."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loomstar.plans import warehouse
from loomstar.session import new_folder
from loomstar.sources import consolidate
from loomstar.sources.monthly_table import MonthlyTable
from loomstar.sources.readers import Star, table_path
from tests.helpers import d, sources, star, ts

RUN1 = ts(2024, 7, 1, 3)
RUN2 = ts(2024, 7, 1, 4)
OLD = ts(2024, 1, 1)


def wide_row(order_id, created, status, craftsman, product, customer, completed=None):
    return (order_id, d(created), d(completed), status) + craftsman + product + customer


MAKER = (10, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test")
BOWL = (20, "Bowl", "clay bowl", "ceramics", Decimal("100.00"))
ANNA = (30, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test")
ANNA_MOVED = (30, "Anna Test", "Street 2", date(1990, 1, 1), "anna@example.test")
NO_EMAIL = (31, "Ivan Test", "Street 3", date(1991, 1, 1), None)


def base_sources(spark):
    return sources(
        spark,
        craft_market_wide=[
            wide_row(1, "2024-05-01", "done", MAKER, BOWL, ANNA, "2024-05-03"),
            wide_row(1, "2024-05-01", "done", MAKER, BOWL, ANNA, "2024-05-03"),  # a repeated row
            wide_row(2, "2024-05-02", "created", MAKER, BOWL, ANNA_MOVED),
            wide_row(3, "2024-05-03", "created", MAKER, BOWL, NO_EMAIL),
        ],
        # Source 3 knows Anna under another id; its customer 31 is someone else entirely.
        craft_market_orders=[(4, d("2024-06-01"), None, "delivery", 20, "Bowl", "clay bowl", "ceramics", Decimal("90.00"), 10, 77)],
        craft_market_craftsmans=[MAKER],
        craft_market_customers=[(77, "Anna Test", "Street 1", date(1990, 1, 1), "anna@example.test")],
    )


def empty_star(spark):
    return star(spark, [], [], [], [])


def test_one_person_across_sources_becomes_one_row_and_null_keys_are_quarantined(spark):
    result = warehouse.load_warehouse(spark, base_sources(spark), empty_star(spark), RUN1)
    customers = result.star.d_customer.collect()
    assert [(c.customer_name, c.customer_email) for c in customers] == [("Anna Test", "anna@example.test")]
    assert customers[0].customer_address == "Street 2"  # the greatest of the two addresses
    assert [r.order_id for r in result.quarantine.collect()] == [3]
    products = sorted((p.product_price, p.product_id) for p in result.star.d_product.collect())
    assert [p[0] for p in products] == [Decimal("90.00"), Decimal("100.00")]  # a changed price is a new product
    assert result.star.f_order.count() == 3
    ids = [r.order_id for r in result.star.f_order.collect()]
    assert len(set(ids)) == 3


def test_a_single_dimension_is_written_and_its_conflicting_keys_are_counted(spark):
    folder = new_folder(spark, "test_dimension")
    merge = warehouse.load_dimension(base_sources(spark), empty_star(spark), "customer", RUN1, folder)
    assert merge.conflicting_keys == 1  # Anna's two addresses
    assert [r.customer_address for r in spark.read.parquet(table_path(folder, "d_customer")).collect()] == ["Street 2"]
    assert merge.dimension.count() == 1


def test_repeating_a_load_restamps_nothing(spark):
    first = warehouse.load_warehouse(spark, base_sources(spark), empty_star(spark), RUN1)
    second = warehouse.load_warehouse(spark, base_sources(spark), first.star, RUN2)
    for name, df in second.star.tables().items():
        before = sorted(tuple(r) for r in first.star.tables()[name].collect())
        after = sorted(tuple(r) for r in df.collect())
        assert before == after, name


def test_a_changed_value_restamps_only_its_row_and_a_null_overwrites(spark):
    first = warehouse.load_warehouse(spark, base_sources(spark), empty_star(spark), RUN1)
    changed = sources(
        spark,
        craft_market_wide=[wide_row(1, "2024-05-01", None, MAKER, BOWL, ANNA, None)],
    )
    second = warehouse.load_warehouse(spark, changed, first.star, RUN2)
    fact = {r.order_created_date: r for r in second.star.f_order.collect()}
    assert fact[d("2024-05-01")].order_status is None and fact[d("2024-05-01")].order_completion_date is None
    assert fact[d("2024-05-01")].load_dttm.replace(tzinfo=None) == RUN2.replace(tzinfo=None)
    assert fact[d("2024-06-01")].load_dttm.replace(tzinfo=None) == RUN1.replace(tzinfo=None)
    anna = second.star.d_customer.first()
    assert anna.customer_address == "Street 1"  # this batch holds only the older address


def test_prior_rows_keep_their_ids_and_new_ids_go_above_them(spark):
    prior = star(
        spark,
        [(500, "Anna Test", "Old street", date(1990, 1, 1), "anna@example.test", OLD)],
        [(7, "Carl Maker", "Lane 1", date(1970, 1, 1), "carl@example.test", OLD)],
        [],
        [],
    )
    result = warehouse.load_warehouse(spark, base_sources(spark), prior, RUN1)
    anna = result.star.d_customer.where(F.col("customer_name") == "Anna Test").first()
    assert anna.customer_id == 500 and anna.customer_address == "Street 2"
    maker = result.star.d_craftsman.first()
    assert maker.craftsman_id == 7 and maker.load_dttm.replace(tzinfo=None) == OLD.replace(tzinfo=None)
    assert sorted(r.product_id for r in result.star.d_product.collect()) == [1, 2]


def test_key_conflicts_are_counted(spark):
    records = consolidate.loadable_records(consolidate.union_sources(base_sources(spark)))
    conflicts = {(r.dimension, r.key_name): r.variants for r in warehouse.dimension_key_conflicts(records).collect()}
    assert conflicts == {("customer", "Anna Test"): 2}
    facts = warehouse.fact_key_conflicts(records).collect()
    assert facts == []


def test_orphan_orders_are_listed_with_what_they_miss(spark):
    s = sources(
        spark,
        craft_market_orders=[(9, d("2024-06-01"), None, "created", 20, "Bowl", "clay bowl", "ceramics", Decimal("1.00"), 99, None)],
        craft_products_orders=[(8, d("2024-06-01"), None, "created") + MAKER + BOWL + (123,)],
    )
    got = sorted(tuple(r) for r in consolidate.source_orphan_orders(s).collect())
    assert got == [("external", 8, "customer"), ("three_table", 9, "craftsman"), ("three_table", 9, "customer")]


def test_a_live_fact_rewrites_only_the_months_that_change(spark):
    import tempfile

    live = tempfile.mkdtemp(prefix="live-fact-") + "/f_order"
    first = warehouse.load_warehouse(spark, base_sources(spark), empty_star(spark), RUN1, live=live)
    assert sorted(r.order_month for r in first.star.f_order.select("order_month").distinct().collect()) == ["2024-05", "2024-06"]

    before = warehouse.live_fact_table(spark, live).folders()
    changed = sources(spark, craft_market_wide=[wide_row(2, "2024-05-02", "done", MAKER, BOWL, ANNA_MOVED, "2024-05-09")])
    second = warehouse.load_warehouse(spark, changed, first.star, RUN2, live=live)
    after = warehouse.live_fact_table(spark, live).folders()
    assert after["2024-06"] == before["2024-06"], "June was not rewritten"
    assert after["2024-05"] != before["2024-05"], "May was rewritten"
    rows = {r.order_created_date: (r.order_status, r.load_dttm.replace(tzinfo=None)) for r in second.star.f_order.collect()}
    assert rows[d("2024-05-02")] == ("done", RUN2.replace(tzinfo=None))
    assert rows[d("2024-05-01")][1] == RUN1.replace(tzinfo=None)
    assert second.star.f_order.count() == 3

    again = warehouse.load_warehouse(spark, changed, second.star, ts(2024, 7, 1, 5), live=live)
    assert sorted(map(tuple, again.star.f_order.collect())) == sorted(map(tuple, second.star.f_order.collect()))


def test_a_load_that_stops_while_writing_the_fact_loses_nothing(spark, monkeypatch):
    import tempfile

    live = tempfile.mkdtemp(prefix="live-fact-")  # exists already, as after a stop
    prior = warehouse.load_warehouse(spark, base_sources(spark), empty_star(spark), RUN1).star
    new = sources(spark, craft_market_wide=[wide_row(9, "2024-04-02", "done", MAKER, BOWL, ANNA_MOVED, "2024-04-09")])

    def stopped(*_):
        raise RuntimeError("stopped before the commit")

    for _ in range(2):  # the first write, then a later one
        before = {r.order_id: r.order_created_date for r in prior.f_order.collect()}
        with monkeypatch.context() as patch:
            patch.setattr(MonthlyTable, "_append", stopped)
            with pytest.raises(RuntimeError):
                warehouse.load_warehouse(spark, new, prior, RUN2, live=live)
        after = warehouse.load_warehouse(spark, new, prior, RUN2, live=live).star
        now = {r.order_id: r.order_created_date for r in after.f_order.collect()}
        assert before.items() <= now.items() and len(now) == len(before) + 1
        prior = after
        new = sources(spark, craft_market_wide=[wide_row(8, "2024-03-02", "done", MAKER, BOWL, ANNA_MOVED, "2024-03-09")])


def test_shared_fact_keys_are_found_by_ids_and_returned_in_names(spark):
    rows = [wide_row(n, day, "done", MAKER, BOWL, ANNA) for n, day in ((1, "2024-05-01"), (2, "2024-05-01"), (3, "2024-05-02"))]
    records = consolidate.union_sources(sources(spark, craft_market_wide=rows))
    keys = {"customer": consolidate.CUSTOMER_KEY, "craftsman": consolidate.CRAFTSMAN_KEY, "product": consolidate.PRODUCT_KEY}
    dims = {f"d_{n}": records.select(F.lit(5).alias(f"{n}_id"), *k).distinct() for n, k in keys.items()}
    batch = warehouse.fact_batch(warehouse.lookup_surrogate_keys(records, **dims, all_known=True))
    found = warehouse.shared_fact_keys(batch, Star(f_order=batch, **dims)).collect()
    assert found == warehouse.fact_key_conflicts(records).collect()
    assert [(r.records, r.orders) for r in found] == [(2, 2)]
