"""Scheduled cycles that stop midway and go on with other sources (people and products are made up for the tests)."""

from decimal import Decimal

import pytest

from loomstar.plans import cleanup, incremental, reports, warehouse
from loomstar.plans.cycle import run_cycle
from loomstar.sources.monthly_table import MonthlyTable
from tests.helpers import sources, star, ts
from tests.test_load import BOWL, MAKER, wide_row


def _customer(number, name):
    return (number, name, f"Street {number}", None, f"{name.lower()}@example.test")


ABE, BEA, CAT = _customer(1, "Abe"), _customer(2, "Bea"), _customer(3, "Cat")
STOPS = {
    "between two dimensions": (warehouse, "write_dimension", 1),
    "before the fact": (warehouse, "lookup_surrogate_keys", 0),
    "before the load is committed": (MonthlyTable, "_append", 0),
    "before the refresh": (incremental, "refresh_report", 0),
    "before the report is committed": (incremental, "commit_refresh", 0),
}


def test_cycles_with_other_sources_follow_those_that_stopped(spark, tmp_path, monkeypatch):
    live, given = str(tmp_path / "live"), star(spark, [], [], [], [])
    store = incremental.ReportStore.reset(spark, folder=str(tmp_path / "report"))

    def cycle(hour, *customers):
        rows = [wide_row(c[0], "2024-05-02", "done", MAKER, BOWL, c, "2024-05-09") for c in customers]
        return run_cycle(spark, sources(spark, craft_market_wide=rows), given, store, ts(2024, 7, 1, hour), live=live)

    cycle(1, CAT)
    for stop, (place, name, calls) in STOPS.items():
        real, seen = getattr(place, name), []

        def stopping(*args, **kwargs):
            seen.append(1)
            if len(seen) > calls:
                raise InterruptedError(stop)
            return real(*args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(place, name, stopping)
            with pytest.raises(InterruptedError):
                cycle(2, BEA)
        assert [r.customer_name for r in store.current().collect()] == ["Cat"], "the last complete report stays readable"
    last = cycle(3, ABE)
    facts = [(r.customer_name, r.customer_address) for r in warehouse.business_view(last.load.star).collect()]
    assert sorted(facts) == [("Abe", "Street 1"), ("Bea", "Street 2"), ("Cat", "Street 3")]
    report = {r.customer_name: (r.count_order, r.customer_money) for r in store.current().collect()}
    assert report == {name: (1, Decimal("100.00")) for name in ("Abe", "Bea", "Cat")}
    full = reports.customer_report(last.load.star)
    assert sorted(map(str, store.current().drop("id").collect())) == sorted(map(str, full.collect()))

    tables = cleanup.warehouse_tables(live, store)
    before = {t.name: sorted(map(str, t.rows().collect())) for t in tables}
    counts = {r.table_name: (r.rows_before, r.rows_after, r.unused_files) for r in cleanup.remove_old_versions(spark, tables).collect()}
    assert counts == {name: (len(rows), len(rows), 0) for name, rows in before.items()}
    assert {t.name: sorted(map(str, t.rows().collect())) for t in tables} == before
    assert not cleanup.unused_paths(spark, tables), "a second cleanup finds nothing"
