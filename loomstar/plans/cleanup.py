"""Removing stored data that no table's current version uses.

Writes never touch current files, so they leave old ones behind: replaced months and
dimensions, the output of runs that stopped, and intermediate tables. Each run remembers
what it wrote, and only that is ever removed, so no path from elsewhere can be lost.
Storage left by earlier runs is listed by ``stored_files`` less ``used_files``.

No other job may be running on the tables meanwhile. A cleanup that stops halfway has
removed unused files only, and the next one goes on with the rest.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loomstar.plans.incremental import ReportStore
from loomstar.session import file_system, made_paths
from loomstar.sources.readers import read_star


DIMENSION_TABLES = ("d_customer", "d_craftsman", "d_product")


@dataclass(frozen=True)
class StoredTable:
    """A table with all its versions under ``folder``; ``files`` is a glob of its data files there, ``rows`` reads the current ones."""

    name: str
    folder: str
    files: str
    rows: Callable[[], DataFrame]

    def used_files(self) -> set[str]:
        return {_plain(path) for path in self.rows().inputFiles()}

    def stored_files(self, spark: SparkSession) -> set[str]:
        path, system = file_system(spark, self.files)
        return {_plain(status.getPath().toString()) for status in system.globStatus(path) or []}


def _plain(path: str) -> str:
    """A path without the scheme of local files, which Spark writes in several ways."""
    return "/" + path[5:].lstrip("/") if path.startswith("file:") else path


def warehouse_tables(live: str, store: ReportStore) -> list[StoredTable]:
    """The four tables of the live warehouse ``live`` and the report in ``store``."""
    spark, live = store.spark, live.rstrip("/")

    def current(name: str) -> Callable[[], DataFrame]:
        return lambda: read_star(spark, live, live).tables()[name]

    tables = [StoredTable(name, live, f"{live}/loads/*/{name}.parquet/*.parquet", current(name)) for name in DIMENSION_TABLES]
    tables.append(StoredTable("f_order", live, f"{live}/versions/*/*/*.parquet", current("f_order")))
    files = f"{store.folder}/versions/*/*/*.parquet"
    return [*tables, StoredTable(f"{store.spec.name}_report_datamart", store.folder, files, store.current)]


def unused_paths(spark: SparkSession, tables: list[StoredTable], keep: Collection[str] = ()) -> list[str]:
    """Intermediate tables of this run, and what it wrote for ``tables`` but their current versions do not need.

    Paths in ``keep`` are left alone, such as those that other work in the same session still reads.
    """
    used = {file.rsplit("/", depth)[0] for table in tables for file in table.used_files() for depth in (1, 2)}
    own = tuple(f"{table.folder}/" for table in tables)
    made = made_paths(spark).items()
    return [path for path, scratch in made if (scratch or path.startswith(own)) and path not in keep and _plain(path) not in used]


def remove(spark: SparkSession, paths: list[str]) -> None:
    """Remove ``paths`` that this run wrote; others are refused."""
    made = made_paths(spark)
    for name in paths:
        if name not in made:
            raise ValueError(f"{name} was not written by this run")
        path, system = file_system(spark, name)
        system.delete(path, True)
        del made[name]


def remove_old_versions(spark: SparkSession, tables: list[StoredTable], keep: Collection[str] = ()) -> DataFrame:
    """Remove ``unused_paths`` and compare the tables before and after.

    Returns per table ``table_name``, ``rows_before``, ``rows_after`` and ``unused_files``, the data
    files outside its current version that are still there. Rejected records, key conflicts
    and logs stay.
    """
    before = [table.rows().count() for table in tables]
    remove(spark, unused_paths(spark, tables, keep))
    found = [
        (table.name, rows, table.rows().count(), len(table.stored_files(spark) - table.used_files()))
        for table, rows in zip(tables, before)
    ]
    return spark.createDataFrame(found, "table_name string, rows_before long, rows_after long, unused_files long")
