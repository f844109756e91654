"""Data checks run before a write: NULLs in required columns, repeated keys, orphans, schemas.

Each check is one distributed aggregation whose result is a handful of rows, so
the decision to refuse a write is taken on counts, never on collected data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class CheckFailed(ValueError):
    """A write was refused because the data breaks a declared constraint."""


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``column_name`` and ``null_count`` (zero included), from one aggregation."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count")


def key_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows``, ``distinct_keys`` (NULL equal to NULL) and ``repeated_keys`` (held by 2+ rows).

    The per-key counts are partially aggregated before the shuffle, so a key held
    by a third of the rows costs one row per map task, not one per input row.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    )


def validate_report(df: DataFrame, keys: Sequence[str], required: Sequence[str], new_ids_above: int) -> int:
    """Check a written report in one pass and return how many of its ids are above ``new_ids_above``.

    Raises ``CheckFailed`` if a ``required`` column holds a NULL or a key value
    is repeated. One aggregation per key (partial before the shuffle) and one
    global fold of its results.
    """
    per_key = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("id") > new_ids_above).alias("_new"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
    )
    row = per_key.agg(
        F.count_if(F.col("_n") > 1).alias("_repeated"),
        F.coalesce(F.sum("_new"), F.lit(0)).alias("_new"),
        *[F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).alias(c) for c in required],
    ).first()
    nulls = {c: row[c] for c in required if row[c]}
    if nulls:
        raise CheckFailed(f"NULL values in required columns: {nulls}")
    if row["_repeated"]:
        raise CheckFailed(f"{row['_repeated']} repeated values of key {list(keys)}")
    return int(row["_new"])


def orphans(fact: DataFrame, fact_key: str, dim: DataFrame, dim_key: str, label: str, id_col: str) -> DataFrame:
    """Fact rows whose ``fact_key`` finds no ``dim_key`` (a NULL key never finds one)."""
    return (
        fact.select(id_col, F.col(fact_key).alias("_k"))
        .join(dim.select(F.col(dim_key).alias("_k")), "_k", "left_anti")
        .select(id_col, F.lit(label).alias("missing"))
    )


def schema_report(spark: SparkSession, actual: Mapping[str, T.StructType], expected: Mapping[str, T.StructType]) -> DataFrame:
    """One row per expected (table, column): whether it is present and whether its type matches.

    Only the table footers are read; extra columns are ignored.
    """
    rows = []
    for table, schema in expected.items():
        have = {f.name: f.dataType for f in actual.get(table, T.StructType([])).fields}
        for field in schema.fields:
            present = field.name in have
            rows.append((table, field.name, present, present and have[field.name] == field.dataType))
    out = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("present", T.BooleanType(), False),
            T.StructField("typed", T.BooleanType(), False),
        ]
    )
    return spark.createDataFrame(rows, out)
