"""Scalar column expressions shared by the reports.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four order statuses the reports count, exactly as stored (case and spaces matter).
STATUS_CREATED = "created"
STATUS_IN_PROGRESS = "in progress"
STATUS_DELIVERY = "delivery"
STATUS_DONE = "done"

# The platform keeps 10% of every sale.
PLATFORM_FEE_RATE = Decimal("0.1")


def date_diff_days(end: str | Column, start: str | Column) -> Column:
    """Days from ``start`` to ``end`` (negative when ``end`` is earlier); NULL if either is NULL."""
    return F.datediff(_col(end), _col(start))


def format_period(date: str | Column) -> Column:
    """The reporting month of a date as ``yyyy-MM`` (``MM`` is the month; ``mm`` would be minutes)."""
    return F.date_format(_col(date), "yyyy-MM")


def platform_fee_exact(money: str | Column) -> Column:
    """The fee as an exact decimal: ``decimal(15,2) * 0.1`` gives ``decimal(17,3)``."""
    return _col(money) * F.lit(PLATFORM_FEE_RATE)


def platform_fee(money: str | Column) -> Column:
    """The fee stored as a whole number, rounded half away from zero (12.5 gives 13)."""
    return F.round(platform_fee_exact(money), 0).cast("bigint")


def exact_mean(total: str | Column, count: str | Column, scale: int = 2) -> Column:
    """``total / count`` rounded half up to ``scale`` decimals, without an intermediate rounding; NULL for no count.

    ``avg`` on a decimal keeps only six decimals before the final rounding, which
    can round twice on groups of more than ten thousand orders; dividing the exact
    decimal sum by the count keeps fifteen.
    """
    return F.round(_col(total) / F.nullif(_col(count).cast("decimal(20,0)"), F.lit(0)), scale)


def status_is(status: str | Column, value: str) -> Column:
    """True when the status equals ``value`` exactly; NULL status is never true."""
    return _col(status) == F.lit(value)


def status_not_done(status: str | Column) -> Column:
    """True for any non-NULL status other than exactly ``done`` (``cancelled``, ``Done``, ``done `` count)."""
    return _col(status) != F.lit(STATUS_DONE)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c
