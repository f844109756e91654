"""Tables that are replaced month by month, and never read half-written.

New contents of some months are written to a new folder. One row appended to the
table's log then names the folder of every month, for tables that follow changes the
mark up to which they are complete, and the folder of other tables that belong to this
version, such as the dimensions of a fact. Readers go by the last row alone, so a write
that stops before it leaves all of them as they were, whatever files it left behind.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomstar.session import COMPRESSION, path_exists, removable

MONTHS_LOG = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("months", T.MapType(T.StringType(), T.StringType()), False),
        T.StructField("mark", T.TimestampType(), True),
        T.StructField("beside", T.StringType(), True),
    ]
)


@dataclass(frozen=True)
class Version:
    """What one log row makes current; number 0 stands for a table without any."""

    number: int = 0
    months: dict[str, str] = field(default_factory=dict)
    mark: datetime | None = None
    beside: str | None = None


def read_months(spark: SparkSession, schema: T.StructType, month: str, months: dict[str, str]) -> DataFrame:
    """The rows of every month from the folder that ``months`` names for it; a filter on ``month`` prunes files."""
    folders: dict[str, list[str]] = {}
    for value, folder in months.items():
        folders.setdefault(folder, []).append(value)
    parts = [
        spark.read.schema(schema).parquet(folder).where(F.col(month).isin(values)) for folder, values in sorted(folders.items())
    ]
    return reduce(DataFrame.unionByName, parts).select(*schema.fieldNames()) if parts else spark.createDataFrame([], schema)


def write_months(rows: DataFrame, schema: T.StructType, month: str, folder: str, gathered: bool = False) -> dict[str, str]:
    """Write ``rows`` by month to the new ``folder``; returns the months written, each with that folder.

    Rows are gathered by month before they are written, large months still being split,
    unless they are ``gathered`` already.
    """
    spark, seen = rows.sparkSession, Observation()
    months = F.collect_set(month).alias("months")  # one short string per calendar month
    selected = rows.select(*schema.fieldNames())
    ordered = (selected if gathered else selected.hint("rebalance", month)).observe(seen, months)
    ordered.write.options(**COMPRESSION).mode("errorifexists").partitionBy(month).parquet(removable(spark, folder))
    written = sorted(seen.get["months"])
    for value in written:
        removable(spark, f"{folder}/{month}={value}")
    return {value: folder for value in written}


@dataclass(frozen=True)
class MonthlyTable:
    """A table under ``path`` with the columns of ``schema``, stored by the month in ``month``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    month: str

    @property
    def log_path(self) -> str:
        return f"{self.path.rstrip('/')}/log"

    def current(self) -> Version:
        """The version that the last log row names."""
        if not path_exists(self.spark, self.log_path):
            return Version()
        log = self.spark.read.schema(MONTHS_LOG).parquet(self.log_path)
        rows = log.orderBy(F.desc("version")).limit(1)
        for row in rows.select("version", "months", F.unix_micros("mark").alias("us"), "beside").collect():
            mark = None if row["us"] is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=row["us"])
            return Version(row["version"], dict(row["months"]), mark, row["beside"])
        return Version()

    def exists(self) -> bool:
        return self.current().number > 0

    def folders(self) -> dict[str, str]:
        """Where each month's current files are."""
        return self.current().months

    def mark(self) -> datetime | None:
        return self.current().mark

    def read(self, version: Version | None = None) -> DataFrame:
        """The contents (by default the current ones); a filter on the month column reaches only that month's files."""
        return read_months(self.spark, self.schema, self.month, (version or self.current()).months)

    def write(self, rows: DataFrame) -> dict[str, str]:
        """Write ``rows`` by month to a new folder; they become current with a later ``commit``."""
        return write_months(rows, self.schema, self.month, f"{self.path.rstrip('/')}/versions/{uuid.uuid4().hex}")

    def replace(self, rows: DataFrame, mark: datetime | None = None, beside: str | None = None) -> list[str]:
        """Make ``rows`` the whole contents of the months that occur in them, and return these months."""
        replaced = self.write(rows)
        self.commit(replaced, mark, beside)
        return list(replaced)

    def replace_all(self, rows: DataFrame, mark: datetime | None = None) -> None:
        """Make ``rows`` the whole contents of the table; months that do not occur in them are gone."""
        self._append(Version(self.current().number + 1, self.write(rows), mark))

    def commit(self, replaced: dict[str, str], mark: datetime | None = None, beside: str | None = None) -> None:
        """Make the written months and the tables ``beside`` them current, all at once."""
        last = self.current()
        self._append(Version(last.number + 1, {**last.months, **replaced}, mark, beside or last.beside))

    def _append(self, version: Version) -> None:
        row = self.spark.createDataFrame([(version.number, version.months, version.mark, version.beside)], MONTHS_LOG)
        row.coalesce(1).write.mode("append").parquet(self.log_path)
