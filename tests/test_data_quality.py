"""Profiles, comparisons with the warehouse, duplicate customers and recommendations (people made up for the tests)."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from loomstar.plans import bundles, double_counts, duplicate_customers, recommendations, source_comparison, warehouse
from loomstar.sources import consolidate, profile
from tests.helpers import d, sources, star, ts
from tests.test_load import ANNA, BOWL, MAKER, NO_EMAIL, wide_row

T0 = ts(2024, 1, 1)
CHEAPER = BOWL[:4] + (Decimal("90.00"),)


def test_a_profile_counts_gaps_values_and_padding_and_compares_by_type(spark):
    df = spark.createDataFrame(
        [(9, " a", Decimal("9.50"), d("2024-01-02")), (10, "b ", Decimal("10.00"), None), (10, "", None, None)],
        "n bigint, t string, p decimal(15,2), day date",
    )
    got = {r.column_name: tuple(r)[2:] for r in profile.profile_table(df, "x").collect()}
    assert got == {
        "n": (3, 0, 2, 0, "9", "10"),
        "t": (3, 0, 3, 2, "", "b "),
        "p": (3, 1, 2, 0, "9.50", "10.00"),
        "day": (3, 2, 1, 0, "2024-01-02", "2024-01-02"),
    }
    empty = profile.profile_sources(sources(spark)).where("column_name = 'product_price'").first()
    assert tuple(empty)[2:] == (0, 0, 0, 0, None, None)


def test_a_profile_sorts_no_rows(spark):
    df = spark.createDataFrame([(1, None, " a"), (1, None, " a"), (None, None, "A"), (2, None, None)], "n bigint, gone string, t string")
    found = profile.profile_table(df, "x")
    assert [tuple(r)[1:] for r in found.collect()] == [
        ("n", 4, 1, 2, 0, "1", "2"),
        ("gone", 4, 4, 0, 0, None, None),
        ("t", 4, 1, 2, 2, " a", "A"),
    ]
    assert "Sort [" not in found._jdf.queryExecution().executedPlan().toString()


def test_an_order_with_two_prices_is_counted_twice(spark):
    rows = [wide_row(1, "2024-05-01", s, MAKER, p, ANNA) for s, p in (("created", BOWL), ("done", BOWL), ("done", CHEAPER))]
    records = consolidate.union_sources(sources(spark, craft_market_wide=[*rows, wide_row(2, "2024-05-01", "done", MAKER, BOWL, ANNA)]))
    found = source_comparison.double_counted_orders(records).collect()
    assert [tuple(r) for r in found] == [(1, 2, False, False, True, False, Decimal("190.00"))]


def test_an_order_counted_twice_keeps_the_fact_it_had_first(spark):
    costly = BOWL[:4] + (Decimal("120.00"),)
    before = star(
        spark,
        [(1, *ANNA[1:], T0)],
        [(1, *MAKER[1:], T0)],
        [(1, *BOWL[1:], T0)],
        [(1, 1, 1, 1, d("2024-05-01"), None, "created", T0), (2, 1, 1, 1, d("2023-01-01"), None, "done", T0)],
    )
    pulled = [
        wide_row(1, "2024-05-01", "done", MAKER, CHEAPER, ANNA),  # known before under the price of BOWL
        wide_row(1, "2024-05-01", "done", MAKER, BOWL, ANNA),
        wide_row(2, "2024-05-02", "done", MAKER, costly, ANNA),  # new: the lowest key stays
        wide_row(2, "2024-05-02", "done", MAKER, BOWL, ANNA),
        wide_row(3, "2024-05-03", "done", MAKER, costly, ANNA),
        wide_row(4, "2024-05-03", "done", MAKER, costly, ANNA),
        wide_row(4, "2024-05-03", "done", MAKER, CHEAPER, ANNA),
        wide_row(5, "2024-05-02", "done", MAKER, costly, NO_EMAIL),
    ]
    load = warehouse.load_warehouse(spark, sources(spark, craft_market_wide=pulled), before, ts(2024, 7, 1))
    records = consolidate.loadable_records(load.staged)
    merge = double_counts.merge_double_counted_orders(spark, records, before, load.star)
    left = {(str(r.order_created_date), r.product_price) for r in warehouse.business_view(merge.star).collect()}
    assert left == {
        ("2023-01-01", Decimal("100.00")),
        ("2024-05-01", Decimal("100.00")),
        ("2024-05-02", Decimal("100.00")),
        ("2024-05-03", Decimal("120.00")),  # also order 3's own
        ("2024-05-03", Decimal("90.00")),
    }
    assert merge.removed.count() == 2 and merge.star.f_order.count() == 5
    assert double_counts.merge_double_counted_orders(spark, records, before, merge.star).removed.isEmpty()


def test_products_go_together_if_enough_customers_have_both(spark):
    """Customer 0 orders everything; products 1 and 2 share six customers, 1 and 3 four."""
    orders = [(0, p) for p in range(1, 41)] + [(c, p) for c in range(1, 6) for p in (1, 2, 2)] + [(c, 3) for c in (1, 2, 3)]
    given = star(
        spark,
        [(c, f"Customer {c}", None, None, f"c{c}@example.test", T0) for c in range(8)],
        [(1, *MAKER[1:], T0)],
        [(p, f"Product {p}", "made up", None, None, T0) for p in range(1, 41)],
        [(n, p, 1, c, d("2024-05-01"), None, None, T0) for n, (c, p) in enumerate([*orders, (6, 1), (7, 9), (99, 2)])],
    )
    assert [tuple(r) for r in bundles.products_bought_together(given).collect()] == [(1, 2, 6, 7, 6, 6 * 8 / 42)]
    assert bundles.products_bought_together(star(spark, [], [], [], [])).isEmpty()


def test_each_source_record_is_missing_stale_current_or_rejected(spark):
    given = star(
        spark,
        [(1, *ANNA[1:], T0)],
        [(1, *MAKER[1:], T0)],
        [(1, *BOWL[1:], T0)],
        [(1, 1, 1, 1, d("2024-05-01"), None, None, T0), (2, 1, 1, 1, d("2024-05-01"), None, "done", T0), (3, 1, 1, 1, d("2024-05-02"), None, "created", T0)],
    )
    pulled = [
        wide_row(1, "2024-05-01", None, MAKER, BOWL, ANNA),  # agrees with the first of two facts
        wide_row(2, "2024-05-02", "done", MAKER, BOWL, ANNA),
        wide_row(3, "2024-05-03", "done", MAKER, CHEAPER, ANNA),
        wide_row(3, "2024-05-03", "done", MAKER, CHEAPER, ANNA),
        wide_row(4, "2024-05-03", "done", MAKER, BOWL, NO_EMAIL),
    ]
    got = source_comparison.source_warehouse_reconciliation(sources(spark, craft_market_wide=pulled), given).collect()
    assert [tuple(r) for r in got] == [("wide", "2024-05", 4, 1, 1, 1, 1, Decimal("90.00"))]


def test_customers_spelled_differently_become_one_and_merging_again_changes_nothing(spark):
    people = [
        (3, "Anna Test", "Street 3", None, "ANNA@example.test", T0),
        (2, "anna test ", "Street 2", None, "anna@example.test", T0),
        (11, "Boris Test", "Street 11", None, "b@example.test", T0),
        (12, " Boris Test", "Street 12", None, "b@example.test", T0),
        (4, "Anna Test", "Street 4", None, None, T0),
        (5, "Anna Test", "Street 5", None, None, T0),
    ]
    goods = [(1, "Bowl", "clay bowl", "ceramics", Decimal("10.00"), T0), (2, "Cup", "clay cup", "ceramics", None, T0)]
    facts = [(n, 1 + n % 2, 1, customer, d("2024-05-01"), None, "done", T0) for n, customer in enumerate([3, 2, 2, 11, 5])]
    given = star(spark, people, [(1, *MAKER[1:], T0)], goods, facts)
    merge = duplicate_customers.merge_duplicate_customers(spark, given, last_old_id=10)
    assert sorted(map(tuple, merge.merged_ids.collect())) == [(3, 2), (11, 12)]  # a space comes before any letter
    got = {r.customer_address: (r.merged_rows, r.count_order, r.customer_money) for r in duplicate_customers.merged_customer_totals(merge).collect()}
    assert got == {
        "Street 2": (2, 3, Decimal("20.00")),
        "Street 12": (2, 1, Decimal("0.00")),
        "Street 4": (1, 0, Decimal("0.00")),
        "Street 5": (1, 1, Decimal("10.00")),
    }
    again = duplicate_customers.merge_duplicate_customers(spark, merge.star, last_old_id=10)
    assert again.merged_ids.isEmpty()
    assert sorted(again.star.f_order.collect()) == sorted(merge.star.f_order.collect())


def _recommended_by_hand(orders, types, most):
    """All pairs of customers and products, for a few rows."""
    out = []
    buyers = {p: len({c for c, q in orders if q == p}) for _, p in orders}
    for customer in {c for c, _ in orders}:
        typed = [types[p] for c, p in orders if c == customer and types[p]]
        if typed:
            favourite = min(set(typed), key=lambda t: (-typed.count(t), t))
            free = [p for p in buyers if types[p] == favourite and (customer, p) not in orders]
            ranked = sorted(free, key=lambda p: (-buyers[p], p))[:most]
            out += [(customer, i + 1, p, buyers[p]) for i, p in enumerate(ranked)]
    return sorted(out)


def test_recommendations_equal_those_from_all_pairs(spark):
    types = {p: (None, "wood", "wool", "clay")[p % 4] for p in range(1, 25)}
    orders = [(1 + (n * n) % 7, 1 + (n * 5 + n // 7) % 22) for n in range(90)] + [(9, p) for p in types if types[p] == "wool"] + [(10, 4)]
    given = star(
        spark,
        [(c, f"Customer {c}", None, date(1980, 1, 1), f"c{c}@example.test", T0) for c in range(1, 11)],
        [(1, *MAKER[1:], T0)],
        [(p, f"Product {p}", "made up", t, Decimal("1.00"), T0) for p, t in types.items()],
        [(n, p, 1, c, d("2024-05-01"), None, "done", T0) for n, (c, p) in enumerate(orders)],
    )
    for most in (10, 2):
        got = recommendations.recommend_products(given, most).select("customer_id", F.col("position").cast("int"), "product_id", "buyers")
        assert sorted(map(tuple, got.collect())) == _recommended_by_hand(orders, types, most)


def test_source_records_are_compared_with_the_facts_in_one_join(spark):
    compared = source_comparison.source_warehouse_reconciliation(sources(spark), star(spark, [], [], [], []))
    assert compared._jdf.queryExecution().analyzed().toString().count("Join LeftOuter") == 1
