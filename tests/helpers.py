"""Small hand-built tables for the tests (all names, addresses and emails are made up for the tests)."""

from datetime import date, datetime, timezone
from decimal import Decimal

from loomstar.schemas import D_CRAFTSMAN, D_CUSTOMER, D_PRODUCT, F_ORDER, SOURCE_SCHEMAS
from loomstar.sources.readers import Sources, Star


def ts(*args):
    return datetime(*args, tzinfo=timezone.utc)


def d(s):
    return date.fromisoformat(s) if s else None


def star(spark, customers, craftsmen, products, facts):
    return Star(
        d_customer=spark.createDataFrame(customers, D_CUSTOMER),
        d_craftsman=spark.createDataFrame(craftsmen, D_CRAFTSMAN),
        d_product=spark.createDataFrame(products, D_PRODUCT),
        f_order=spark.createDataFrame(facts, F_ORDER),
    )


def sources(spark, **tables):
    return Sources({name: spark.createDataFrame(tables.get(name, []), schema) for name, schema in SOURCE_SCHEMAS.items()})


def money(x):
    return Decimal(x)
