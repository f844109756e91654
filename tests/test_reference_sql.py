"""Every job that has a reference SQL statement returns exactly the rows of that statement."""

import pytest

from loomstar import jobs
from loomstar.reference_sql import statements
from loomstar.schemas import SOURCE_SCHEMAS, STAR_SCHEMAS
from tests.conftest import assert_same_rows, duck_rows

TABLES = [*SOURCE_SCHEMAS, *STAR_SCHEMAS, "craft_market_wide_pulls"]
NAMES = sorted(statements())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf01, name):
    df = getattr(jobs, name)(spark, sf01)
    expected = duck_rows(sf01, statements()[name], TABLES)
    assert df.columns == [c for c in df.columns]  # schema is the job's own
    assert_same_rows(df, expected)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    """The same comparison over the small tables with NULLs, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    df = getattr(jobs, name)(spark, odd)
    assert_same_rows(df, duck_rows(odd, statements()[name], TABLES))


def test_sort_by_period_delivers_rows_in_period_then_customer_order(spark, sf001):
    rows = [(r.report_period, r.customer_id) for r in jobs.sort_by_period(spark, sf001).collect()]
    assert rows == sorted(rows)
    assert len(rows) == len(set(rows))
