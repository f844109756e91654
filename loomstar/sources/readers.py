"""Reading the source tables and the warehouse star with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from loomstar.operators.checks import CheckFailed
from loomstar.schemas import F_ORDER_BY_MONTH, SOURCE_SCHEMAS, STAR_SCHEMAS
from loomstar.session import path_exists
from loomstar.sources.monthly_table import MonthlyTable

FACT_MONTH = "order_month"  # the creation month by which a fact is stored


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` lives under ``folder``: ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with a declared schema (no inference, no footer merge)."""
    return spark.read.schema(schema).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Sources:
    """The eight source tables of the four order sources."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def without(self, *names: str) -> "Sources":
        """The same sources with some tables replaced by empty ones, as if not yet connected."""
        spark = next(iter(self.tables.values())).sparkSession
        tables = dict(self.tables)
        for name in names:
            tables[name] = spark.createDataFrame([], SOURCE_SCHEMAS[name])
        return Sources(tables)


@dataclass(frozen=True)
class Star:
    """The warehouse star: three dimensions and the order fact."""

    d_customer: DataFrame
    d_craftsman: DataFrame
    d_product: DataFrame
    f_order: DataFrame

    def replace(self, **tables: DataFrame) -> "Star":
        values = {
            "d_customer": self.d_customer,
            "d_craftsman": self.d_craftsman,
            "d_product": self.d_product,
            "f_order": self.f_order,
        }
        values.update(tables)
        return Star(**values)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "d_customer": self.d_customer,
            "d_craftsman": self.d_craftsman,
            "d_product": self.d_product,
            "f_order": self.f_order,
        }


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``, even an empty one."""
    return path_exists(spark, path)


def source_schema_problems(spark: SparkSession, folder: str) -> list[str]:
    """Expected source columns that are missing or of another type, read from the file footers only."""
    problems = []
    for name, schema in SOURCE_SCHEMAS.items():
        actual = {f.name: f.dataType for f in spark.read.parquet(table_path(folder, name)).schema.fields}
        for field in schema.fields:
            if field.name not in actual:
                problems.append(f"{name}.{field.name} is missing")
            elif actual[field.name] != field.dataType:
                problems.append(f"{name}.{field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}")
    return problems


def read_sources(spark: SparkSession, folder: str, validate: bool = True) -> Sources:
    """The eight source tables under ``folder``, each read with its declared schema.

    A declared schema turns a missing column into NULLs without complaint, so
    by default the footers are checked first and any missing or mistyped
    column stops the read.
    """
    if validate:
        problems = source_schema_problems(spark, folder)
        if problems:
            raise CheckFailed("source tables do not match their declared schemas: " + "; ".join(problems))
    return Sources({name: read_table(spark, folder, name, schema) for name, schema in SOURCE_SCHEMAS.items()})


def read_star(spark: SparkSession, folder: str, live: str | None = None) -> Star:
    """The four star tables under ``folder``, each read with its declared schema.

    ``live`` names a live warehouse that loads keep current. Once it has been loaded, all
    four tables are those of its last committed load and ``folder`` no longer matters. Its
    fact also carries the ``order_month`` column, which lets readers prune months.
    """
    fact = MonthlyTable(spark, live, F_ORDER_BY_MONTH, FACT_MONTH) if live else None
    version = fact.current() if fact else None
    if version and version.beside:
        folder = version.beside
    tables = {name: read_table(spark, folder, name, schema) for name, schema in STAR_SCHEMAS.items() if name != "f_order"}
    if version and version.number:
        return Star(f_order=fact.read(version), **tables)
    return Star(f_order=read_table(spark, folder, "f_order", STAR_SCHEMAS["f_order"]), **tables)
