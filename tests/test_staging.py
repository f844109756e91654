"""Staged records that refer to their members by number (people and products are made up for the tests)."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from loomstar.plans import warehouse
from loomstar.sources import consolidate
from tests.helpers import sources, star, ts
from tests.test_load import BOWL, MAKER, wide_row

DAY = date(2024, 5, 1)
ANNA = (1, "Anna", "Street 1", None, "anna@example.test")
NO_EMAIL, NO_ADDRESS = (2, "Bea", "same", None, None), (2, "Bea", None, None, "same")


def _given(spark):
    rows = [wide_row(n, "2024-05-01", "done", MAKER, BOWL, c) for n, c in enumerate((ANNA, ANNA, NO_EMAIL, NO_ADDRESS))]
    return sources(
        spark,
        craft_market_wide=[*rows, rows[0]],
        craft_market_masters_products=[MAKER + BOWL],
        craft_market_orders_customers=[(7, DAY, None, "created", *ANNA, MAKER[0], BOWL[0])],
        craft_market_orders=[(8, DAY, None, "created", *BOWL, MAKER[0], 5)],
        craft_market_craftsmans=[MAKER],
        craft_market_customers=[(5, "Carl", None, None, "carl@example.test"), (6, "Unused", None, None, "unused@example.test")],
        craft_products_orders=[(9, DAY, None, "created", *MAKER, *BOWL[:4], Decimal("2.00"), 5)],
        external_customers=[(5, None, None, None, None)],
    )


def _same(left, right):
    return sorted(map(str, left.collect())) == sorted(map(str, right.collect()))


def test_a_member_is_held_once_whatever_id_each_source_gives_it(spark, tmp_path):
    same_people = [wide_row(n, "2024-05-01", "done", (n, *MAKER[1:]), (n, *BOWL[1:]), (n, *ANNA[1:])) for n in range(3)]
    given = sources(spark, craft_market_wide=same_people)
    staged = warehouse.stage_records(spark, given, str(tmp_path))
    assert {name: members.count() for name, members in staged.members.items()} == {"customer": 1, "craftsman": 1, "product": 1}
    assert _same(staged.in_full(), consolidate.union_sources(given)), "each record keeps its own ids"


def test_a_load_merges_only_the_facts_that_changed(spark, tmp_path, monkeypatch):
    real, merged, live = warehouse.upsert, [], str(tmp_path)

    def load(hour, *status):
        orders = [wide_row(n, f"2024-05-0{n + 1}", s, MAKER, BOWL, ANNA) for n, s in enumerate(status)]
        return warehouse.load_warehouse(spark, sources(spark, craft_market_wide=orders), star(spark, [], [], [], []), ts(2024, 7, 1, hour), live=live)

    load(1, "done", None, "created")
    monkeypatch.setattr(warehouse, "upsert", lambda target, batch, spec, *a, **k: merged.append((spec.id_col, batch.count())) or real(target, batch, spec, *a, **k))
    facts = load(2, "done", "created", "created", "done").star.f_order.withColumn("hour", F.hour("load_dttm")).orderBy("order_id").collect()
    assert ("order_id", 2) in merged, "one order has a new status and one is new"
    assert [(f.order_id, f.order_status, f.hour) for f in facts] == [(1, "done", 1), (2, "created", 2), (3, "created", 1), (4, "done", 2)]
