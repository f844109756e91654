"""Column expressions: day differences, reporting months, the platform fee and status tests."""

from loomstar.functions.columns import (
    PLATFORM_FEE_RATE,
    STATUS_CREATED,
    STATUS_DELIVERY,
    STATUS_DONE,
    STATUS_IN_PROGRESS,
    date_diff_days,
    exact_mean,
    format_period,
    platform_fee,
    platform_fee_exact,
    status_is,
    status_not_done,
)

__all__ = [
    "PLATFORM_FEE_RATE",
    "STATUS_CREATED",
    "STATUS_DELIVERY",
    "STATUS_DONE",
    "STATUS_IN_PROGRESS",
    "date_diff_days",
    "exact_mean",
    "format_period",
    "platform_fee",
    "platform_fee_exact",
    "status_is",
    "status_not_done",
]
