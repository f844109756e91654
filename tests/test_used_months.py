"""Looking for changed dimension rows only in the months that use them (people are made up for the tests)."""

from loomstar.plans import incremental, reports, used_months
from loomstar.plans.cycle import run_cycle
from tests.helpers import sources, star, ts
from tests.test_load import BOWL, MAKER, wide_row


def _customer(number, name, street="Old Street"):
    return (number, name, street, None, f"{name.lower()}@example.test")


def test_one_changed_customer_makes_a_refresh_read_only_its_months(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(used_months, "MOST_FOLDERS", 2)
    live, given = str(tmp_path / "live"), star(spark, [], [], [], [])
    store = incremental.ReportStore.reset(spark, folder=str(tmp_path / "report"))

    def cycle(hour, *orders):
        rows = [wide_row(n, f"2024-{month}-02", "done", MAKER, BOWL, customer) for n, (month, customer) in enumerate(orders)]
        result = run_cycle(spark, sources(spark, craft_market_wide=rows), given, store, ts(2024, 7, 1, hour), live=live)
        full = reports.customer_report(result.load.star)
        assert sorted(map(str, store.current().drop("id").collect())) == sorted(map(str, full.collect()))
        return result

    cycle(1, ("01", _customer(1, "Abe")), ("02", _customer(2, "Bea")), ("03", _customer(2, "Bea")), ("04", _customer(3, "Cat")))
    before = store.state()
    moved = cycle(2, ("03", _customer(2, "Bea", "New Street")))
    changed = used_months.months_of_changed_rows(moved.load.star, before.mark, before.used)
    assert changed == ["2024-02", "2024-03"] and moved.refresh.updated == 2
    found = incremental.changed_facts(moved.load.star, before.mark, before.used)
    assert sorted(r.order_month for r in found.collect()) == changed

    cycle(3, ("05", _customer(1, "Abe")), ("04", _customer(3, "Cat")))
    assert len(store.state().used) == 1, "many small folders are merged"
    before = store.state()
    moved = cycle(4, ("05", _customer(1, "Abe", "New Street")))
    assert used_months.months_of_changed_rows(moved.load.star, before.mark, before.used) == ["2024-01", "2024-05"]
    before = store.state()
    assert cycle(5).refresh.updated == 0 and store.state().used == before.used
