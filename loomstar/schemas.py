"""Declared schemas of the sources, the warehouse star, the reports and the load log.

Every table is read with one of these schemas instead of inferring it, so a
source that drifts (a renamed column, a price stored as a double) is caught by
``check_source_schemas`` before any data moves.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)

ORDER_FIELDS = [
    T.StructField("order_id", T.LongType()),
    T.StructField("order_created_date", T.DateType()),
    T.StructField("order_completion_date", T.DateType()),
    T.StructField("order_status", T.StringType()),
]
CRAFTSMAN_FIELDS = [
    T.StructField("craftsman_id", T.LongType()),
    T.StructField("craftsman_name", T.StringType()),
    T.StructField("craftsman_address", T.StringType()),
    T.StructField("craftsman_birthday", T.DateType()),
    T.StructField("craftsman_email", T.StringType()),
]
PRODUCT_FIELDS = [
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_description", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("product_price", MONEY),
]
CUSTOMER_FIELDS = [
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_address", T.StringType()),
    T.StructField("customer_birthday", T.DateType()),
    T.StructField("customer_email", T.StringType()),
]
LOAD_DTTM = T.StructField("load_dttm", T.TimestampType())


def _field(name: str) -> T.StructField:
    for f in ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS:
        if f.name == name:
            return f
    raise KeyError(name)


# The consolidated order record every source is mapped to, in this column order.
ORDER_RECORD = T.StructType(ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + CUSTOMER_FIELDS)
ORDER_RECORD_COLUMNS = ORDER_RECORD.fieldNames()

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "craft_market_wide": ORDER_RECORD,
    "craft_market_masters_products": T.StructType(CRAFTSMAN_FIELDS + PRODUCT_FIELDS),
    "craft_market_orders_customers": T.StructType(
        ORDER_FIELDS + CUSTOMER_FIELDS + [_field("craftsman_id"), _field("product_id")]
    ),
    "craft_market_orders": T.StructType(
        ORDER_FIELDS + PRODUCT_FIELDS + [_field("craftsman_id"), _field("customer_id")]
    ),
    "craft_market_craftsmans": T.StructType(CRAFTSMAN_FIELDS),
    "craft_market_customers": T.StructType(CUSTOMER_FIELDS),
    "craft_products_orders": T.StructType(
        ORDER_FIELDS + CRAFTSMAN_FIELDS + PRODUCT_FIELDS + [_field("customer_id")]
    ),
    "external_customers": T.StructType(CUSTOMER_FIELDS),
}

D_CRAFTSMAN = T.StructType(CRAFTSMAN_FIELDS + [LOAD_DTTM])
D_CUSTOMER = T.StructType(CUSTOMER_FIELDS + [LOAD_DTTM])
D_PRODUCT = T.StructType(PRODUCT_FIELDS + [LOAD_DTTM])
F_ORDER = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("craftsman_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_created_date", T.DateType()),
        T.StructField("order_completion_date", T.DateType()),
        T.StructField("order_status", T.StringType()),
        LOAD_DTTM,
    ]
)
# The fact as stored by the loads: partitioned by the month of order creation (yyyy-MM).
F_ORDER_BY_MONTH = T.StructType(list(F_ORDER.fields) + [T.StructField("order_month", T.StringType())])
STAR_SCHEMAS: dict[str, T.StructType] = {
    "d_craftsman": D_CRAFTSMAN,
    "d_customer": D_CUSTOMER,
    "d_product": D_PRODUCT,
    "f_order": F_ORDER,
}


def _measure_fields(money_name: str, money_type: T.DataType, count_type: T.DataType) -> list[T.StructField]:
    return [
        T.StructField(money_name, money_type, True, {"comment": "Sum of the price of the group's orders, any status; NULL when none has a price"}),
        T.StructField("platform_money", T.LongType(), True, {"comment": "10% of the spend, rounded half away from zero"}),
        T.StructField("count_order", count_type, False, {"comment": "Number of orders"}),
        T.StructField("avg_price_order", T.DecimalType(10, 2), True, {"comment": "Mean order price, rounded half up to cents"}),
        T.StructField(
            "median_time_order_completed",
            T.DecimalType(10, 1),
            True,
            {"comment": "Exact median of days from creation to completion; NULL when no order is completed"},
        ),
    ]


def _status_fields() -> list[T.StructField]:
    return [
        T.StructField("count_order_created", T.LongType(), False, {"comment": "Orders with status 'created'"}),
        T.StructField("count_order_in_progress", T.LongType(), False, {"comment": "Orders with status 'in progress'"}),
        T.StructField("count_order_delivery", T.LongType(), False, {"comment": "Orders with status 'delivery'"}),
        T.StructField("count_order_done", T.LongType(), False, {"comment": "Orders with status 'done'"}),
        T.StructField("count_order_not_done", T.LongType(), False, {"comment": "Orders with a status other than 'done'"}),
    ]


PERIOD_FIELD = T.StructField("report_period", T.StringType(), False, {"comment": "Year and month of order creation, yyyy-MM"})
TOP_CATEGORY_FIELD = T.StructField(
    "top_product_category", T.StringType(), True, {"comment": "Most ordered product type; the lowest wins a tie"}
)
TOP_CRAFTSMAN_FIELD = T.StructField(
    "top_craftsman_id", T.LongType(), True, {"comment": "Craftsman with the most orders; the lowest id wins a tie"}
)
ID_FIELD = T.StructField("id", T.LongType(), False, {"comment": "Report row id, stable across refreshes"})


def _person_fields(prefix: str) -> list[T.StructField]:
    return [
        T.StructField(f"{prefix}_id", T.LongType(), False, {"comment": f"Warehouse {prefix} id"}),
        T.StructField(f"{prefix}_name", T.StringType(), True),
        T.StructField(f"{prefix}_address", T.StringType(), True),
        T.StructField(f"{prefix}_birthday", T.DateType(), True),
        T.StructField(f"{prefix}_email", T.StringType(), True),
    ]


CUSTOMER_REPORT = T.StructType(
    _person_fields("customer")
    + _measure_fields("customer_money", MONEY, T.IntegerType())
    + [TOP_CATEGORY_FIELD, TOP_CRAFTSMAN_FIELD]
    + _status_fields()
    + [PERIOD_FIELD]
)
CRAFTSMAN_REPORT = T.StructType(
    _person_fields("craftsman")
    + _measure_fields("craftsman_money", MONEY, T.IntegerType())
    + [TOP_CATEGORY_FIELD]
    + _status_fields()
    + [PERIOD_FIELD]
)
MARKETPLACE_REPORT = T.StructType(
    [PERIOD_FIELD]
    + _measure_fields("orders_money", T.DecimalType(25, 2), T.LongType())
    + [TOP_CATEGORY_FIELD, TOP_CRAFTSMAN_FIELD]
    + _status_fields()
)

LOAD_LOG = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("load_dttm", T.TimestampType(), False),
        T.StructField("months", T.MapType(T.StringType(), T.StringType()), False),  # where each month's rows are
        T.StructField("batch", T.StringType(), True),
        T.StructField("used_months", T.ArrayType(T.StringType()), True),  # folders telling when dimension rows are used
    ]
)


def with_id(schema: T.StructType) -> T.StructType:
    """The stored form of a report: the generated ``id`` first, then the report columns."""
    return T.StructType([ID_FIELD] + list(schema.fields))
