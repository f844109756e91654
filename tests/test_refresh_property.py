"""Property: after any sequence of batches, the refreshed report equals the full report and ids never change."""

from datetime import date, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from loomstar.plans import incremental, reports
from tests.helpers import star, ts

T0 = ts(2022, 1, 1)
CUSTOMERS = [(i, f"Customer {i}", f"Street {i}", date(1980, 1, i), f"c{i}@example.test", T0) for i in (1, 2, 3)]
CRAFTSMEN = [(i, f"Maker {i}", f"Lane {i}", date(1970, 1, i), f"m{i}@example.test", T0) for i in (1, 2)]
PRODUCTS = [
    (1, "Bowl", "clay", "ceramics", Decimal("100.00"), T0),
    (2, "Scarf", "wool", "textile", Decimal("25.01"), T0),
    (3, "Odd", "untyped", None, Decimal("0.05"), T0),
]
STATUSES = ["created", "in progress", "delivery", "done", "Done", "done ", "cancelled", None]

order = st.tuples(
    st.integers(1, 3),  # product
    st.integers(1, 2),  # craftsman
    st.integers(1, 3),  # customer
    st.integers(0, 75),  # creation day offset
    st.one_of(st.none(), st.integers(-3, 20)),  # completion after creation, in days
    st.sampled_from(STATUSES),
    st.integers(0, 2),  # batch in which the order arrives
)


def _facts(orders, upto):
    rows, seen = [], set()
    for n, (p, m, c, day, done, status, batch) in enumerate(orders):
        created = date(2022, 1, 1) + timedelta(days=day)
        key = (p, m, c, created)
        if batch > upto or key in seen:
            continue
        seen.add(key)
        completed = created + timedelta(days=done) if done is not None else None
        rows.append((n + 1, p, m, c, created, completed, status, ts(2022, 4, 1) + timedelta(hours=batch)))
    return rows


def _values(df):
    return sorted((tuple(r) for r in df.drop("id").collect()), key=repr)


@settings(
    max_examples=4,
    deadline=None,
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)
@given(st.lists(order, min_size=1, max_size=12))
def test_refreshing_batch_by_batch_equals_a_full_build(spark, orders):
    store = incremental.ReportStore.reset(spark, reports.CUSTOMER)
    ids = {}
    for upto in range(3):
        s = star(spark, CUSTOMERS, CRAFTSMEN, PRODUCTS, _facts(orders, upto))
        report = incremental.refresh_report(s, store).report
        assert _values(report) == _values(reports.customer_report(s))
        now = {(r.customer_id, r.report_period): r.id for r in report.collect()}
        assert len(set(now.values())) == len(now)
        assert all(now[k] == v for k, v in ids.items())
        ids = now
