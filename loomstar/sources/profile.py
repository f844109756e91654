"""Profiling source tables before they are integrated: gaps, distinct values, stray spaces and ranges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar.sources.readers import Sources


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``, from one pass over its rows.

    Every column's values are first counted by value, which hashes each value once and sorts
    none; all measures then come from these counts. Columns of one type share a place in the
    counted rows, so that these stay narrow however many columns there are.
    ``padded`` counts texts that begin or end with a space. The least and greatest
    values are compared by their own type (text by code point) and returned as text.
    """
    fields = df.schema.fields
    places = {kind: f"value_{k}" for k, kind in enumerate(dict.fromkeys(field.dataType for field in fields))}
    cells = []
    for i, field in enumerate(fields):
        cells.append(F.lit(i))
        cells += [F.col(field.name) if kind == field.dataType else F.lit(None).cast(kind) for kind in places]
    values = df.select(F.stack(F.lit(len(fields)), *cells).alias("column", *places.values()))
    counted = values.groupBy("column", *places.values()).agg(F.count(F.lit(1)).alias("times"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("times"))), F.lit(0))

    measures, columns = [], []
    for i, field in enumerate(fields):
        own, c = F.col("column") == i, F.col(places[field.dataType])
        padded = c.startswith(" ") | c.endswith(" ") if isinstance(field.dataType, T.StringType) else F.lit(False)
        found = {
            "rows": total(own),
            "nulls": total(own & c.isNull()),
            "distinct_values": F.count(F.when(own, c)),
            "padded": total(own & padded),
            "lowest": F.min(F.when(own, c)).cast("string"),
            "greatest": F.max(F.when(own, c)).cast("string"),
        }
        measures += [value.alias(f"{measure}_{i}") for measure, value in found.items()]
        columns.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                *[F.col(f"{measure}_{i}").alias(measure) for measure in found],
            )
        )
    return counted.agg(*measures).select(F.inline(F.array(*columns)))


def profile_sources(sources: Sources) -> DataFrame:
    """The profile of every column of the source tables."""
    return reduce(DataFrame.unionByName, [profile_table(df, name) for name, df in sources.tables.items()])
