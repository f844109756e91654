"""Incremental refresh of the monthly reports.

A report is stored by month, beside an append-only load log. Each log row holds a
high-water mark (the greatest load time the report has seen) and the folder of every
month's rows; the latest row names the current report. A refresh:

1. reads the current mark ``M`` and report;
2. finds the detail rows changed since ``M``: the fact, or any of the customer,
   craftsman and product rows it uses, has ``load_dttm > M``. Each table is
   filtered on its own load time (pushed into the Parquet scan) and only the
   small sets of changed dimension ids are joined to the fact, instead of
   filtering the full four-way join on an OR that no scan could use;
3. recomputes every affected (entity, month) group from its full history;
4. upserts those groups into their months: existing groups keep their id, new
   ones are numbered above the greatest id. Other months keep their files;
5. writes the changed months to a new folder, checks them (no NULL id, key or
   count, no NULL amount where an order has a price, no repeated key), and only
   then appends the log row. A failure at any point before that append leaves the
   previous report and mark current, so simply running the refresh again gives
   the same result. A first refresh takes every group, without a search for changes.

The median and the winners are not additive, hence step 3 recomputes groups
rather than adding deltas. That is exact because the entity and the creation
month are part of the fact key and nothing is deleted: an order never leaves
its group.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loomstar.functions import format_period
from loomstar.operators import checks
from loomstar.operators.detail import order_detail
from loomstar.operators.keys import assign_ids, max_id
from loomstar.plans.reports import CUSTOMER, MARKETPLACE, ReportSpec, report_from_detail
from loomstar.plans.used_months import add_used, months_of_changed_rows
from loomstar.schemas import LOAD_LOG, MARKETPLACE_REPORT, with_id
from loomstar.session import COMPRESSION, new_folder, scratch_folder, stored
from loomstar.sources.monthly_table import MonthlyTable, read_months, write_months
from loomstar.sources.readers import FACT_MONTH, Star, table_exists, table_path

FLOOR = datetime(1900, 1, 1, tzinfo=timezone.utc)
REFRESH_LABEL = "increment datamart"
RESET = "reset"  # marks the log row from which a report starts anew
LOAD_TIMES = ["fact_load_dttm", "customer_load_dttm", "craftsman_load_dttm", "product_load_dttm"]


# --- change detection ------------------------------------------------------------------------


def _mark(mark: datetime) -> F.Column:
    return F.lit(mark).cast("timestamp")


def _utc(micros: int) -> datetime:
    """An aware UTC datetime from epoch microseconds, independent of the local time zone."""
    return EPOCH + timedelta(microseconds=micros)


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def changed_facts(star: Star, mark: datetime, used: list[str] | None = None) -> DataFrame:
    """Fact rows that changed since ``mark`` themselves or through a dimension row they use.

    One pass over the facts finds both, by their own load time and by a join to the ids of the
    changed dimension rows. These are stored first: few of them are then known to be few, and
    the facts are not shuffled. If ``used`` names the folders of the months in which dimension
    rows occur, only the months of the changed ones are joined. In the others, a filter on the
    load time that reaches the Parquet scan finds the new facts.
    """
    m = _mark(mark)
    changed, elsewhere = F.col("load_dttm") > m, None
    facts = star.f_order.where(F.col("load_dttm").isNotNull())
    if used and FACT_MONTH in star.f_order.columns:
        joined = F.coalesce(F.col(FACT_MONTH).isin(months_of_changed_rows(star, mark, used)), F.lit(False))
        facts, elsewhere = facts.where(joined), star.f_order.where(~joined & changed)
    for dim, key in ((star.d_customer, "customer_id"), (star.d_craftsman, "craftsman_id"), (star.d_product, "product_id")):
        flag = f"_chg_{key}"
        changed_ids = stored(dim.where(F.col("load_dttm") > m).select(key).distinct(), "changed_ids")
        facts = facts.join(changed_ids.withColumn(flag, F.lit(True)), key, "left")
        changed = changed | F.col(flag).isNotNull()
    found = facts.where(changed).select(*star.f_order.columns)
    return found if elsewhere is None else found.unionByName(elsewhere)


def changed_detail(star: Star, mark: datetime, used: list[str] | None = None) -> DataFrame:
    """Detail rows whose fact or any of whose three dimension rows has ``load_dttm > mark``."""
    m = _mark(mark)
    detail = order_detail(star, changed_facts(star, mark, used))
    cond = F.lit(False)
    for c in LOAD_TIMES:
        cond = cond | (F.col(c) > m)
    return detail.where(cond)


def latest_load(star: Star) -> datetime | None:
    """The greatest of the four load times over all detail rows; None if there are none.

    Nearly always it is the greatest in the four tables, and looking for one order that has it
    joins few rows. Only if no complete order has it are all orders joined.
    """
    times = [table.agg(F.unix_micros(F.max("load_dttm")).alias("us")) for table in star.tables().values()]
    greatest = reduce(DataFrame.unionByName, times).agg(F.max("us")).first()[0]
    if greatest is None:
        return None
    if not changed_detail(star, _utc(greatest - 1)).isEmpty():
        return _utc(greatest)
    latest = order_detail(star).agg(F.unix_micros(F.max(F.greatest(*[F.col(c) for c in LOAD_TIMES])))).first()[0]
    return None if latest is None else _utc(latest)


def changed_groups(star: Star, mark: datetime, keys: list[str]) -> DataFrame:
    """The distinct report groups holding at least one changed detail row."""
    return changed_detail(star, mark).select(*keys).distinct()


def affected_detail(star: Star, groups: DataFrame, keys: list[str], without_customers: bool = False) -> DataFrame:
    """The full detail (changed or not) of the given groups, each order once.

    A semi join never multiplies a fact, however many changes its group has.
    When the fact is partitioned by creation month, the affected months (a list
    bounded by the calendar) become a partition filter, so the scan reads only
    those months' files.
    """
    f = star.f_order
    if "order_month" in f.columns:
        months = [r[0] for r in groups.select("report_period").distinct().collect()]
        month_keys = ["order_month" if k == "report_period" else k for k in keys]
        wanted = groups.select(*[F.col(k).alias(m) for k, m in zip(keys, month_keys)])
        f = f.where(F.col("order_month").isin(months)).join(wanted, month_keys, "left_semi")
    else:
        f = f.withColumn("report_period", format_period("order_created_date"))
        f = f.join(groups.select(*keys), keys, "left_semi").drop("report_period")
    return order_detail(star, f, without_customers)


def detect_changed_groups(star: Star, mark: datetime, keys: list[str] | None = None) -> DataFrame:
    """Changed groups and whether each is new: no fact of the group was loaded at or before ``mark``."""
    keys = keys or CUSTOMER.keys
    groups = changed_groups(star, mark, keys)
    detail = affected_detail(star, groups, keys)
    return detail.groupBy(*keys).agg((F.count_if(F.col("fact_load_dttm") <= _mark(mark)) == 0).alias("is_new"))


def dimension_change_fanout(star: Star, mark: datetime, keys: list[str] | None = None) -> DataFrame:
    """Each changed group (a customer-month by default) with the causes that reopen it: fact, customer, craftsman, product."""
    m = _mark(mark)
    causes = F.array_compact(
        F.array(
            F.when(F.col("fact_load_dttm") > m, F.lit("fact")),
            F.when(F.col("customer_load_dttm") > m, F.lit("customer")),
            F.when(F.col("craftsman_load_dttm") > m, F.lit("craftsman")),
            F.when(F.col("product_load_dttm") > m, F.lit("product")),
        )
    )
    detail = changed_detail(star, mark)
    return detail.select(*(keys or CUSTOMER.keys), F.explode(causes).alias("cause")).distinct()


def next_mark(star: Star, mark: datetime) -> DataFrame:
    """One row: the greatest of the four load times over all changed detail rows, or ``mark`` if none."""
    detail = changed_detail(star, mark)
    latest = F.max(F.greatest(*[F.col(c) for c in LOAD_TIMES]))
    return detail.agg(F.coalesce(latest, _mark(mark)).alias("load_dttm"))


# --- the report store -------------------------------------------------------------------------


@dataclass(frozen=True)
class ReportState:
    mark: datetime
    report: DataFrame
    months: dict[str, str]
    used: list[str] | None = None


class ReportStore:
    """A report's rows by month and its append-only load log under one folder."""

    def __init__(self, spark: SparkSession, folder: str, spec: ReportSpec = CUSTOMER):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.spec = spec
        self.schema = with_id(spec.schema)

    @property
    def log_path(self) -> str:
        return table_path(self.folder, "load_log")

    @classmethod
    def reset(cls, spark: SparkSession, spec: ReportSpec = CUSTOMER, folder: str | None = None) -> "ReportStore":
        """An empty report and an empty log, whether or not ``folder`` held some before.

        One appended row resets both at once: what came before it no longer counts, and
        the mark is the floor again.
        """
        store = cls(spark, folder or new_folder(spark, f"{spec.name}_report"), spec)
        if table_exists(spark, store.log_path):
            store.append_log(FLOOR, {}, RESET)
        else:
            spark.createDataFrame([], LOAD_LOG).write.mode("errorifexists").parquet(store.log_path)
        return store

    @classmethod
    def seed(cls, spark: SparkSession, report: DataFrame, mark: datetime, spec: ReportSpec = CUSTOMER, folder: str | None = None) -> "ReportStore":
        """A store whose first version is ``report`` (with ids) and whose log holds ``mark``."""
        store = cls.reset(spark, spec, folder)
        store.append_log(mark, store.write(report))
        return store

    def _all_rows(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG).parquet(self.log_path)

    def log(self) -> DataFrame:
        """The log since the last reset."""
        rows = self._all_rows()
        return rows.where(F.col("id") > max_id(rows.where(F.col("batch") == RESET), "id"))

    def state(self) -> ReportState:
        """The current mark and report: those of the log row with the greatest id."""
        last = (
            self.log()
            .orderBy(F.desc("id"))
            .limit(1)
            .select(F.unix_micros("load_dttm").alias("mark_us"), "months", "used_months")
            .collect()
        )
        if not last:
            return ReportState(FLOOR, self.read({}), {})
        months = dict(last[0]["months"])
        return ReportState(_utc(last[0]["mark_us"]), self.read(months), months, last[0]["used_months"])

    def current(self) -> DataFrame:
        return self.state().report

    def read(self, months: dict[str, str]) -> DataFrame:
        return read_months(self.spark, self.schema, "report_period", months)

    def write(self, rows: DataFrame, gathered: bool = False) -> dict[str, str]:
        """Write ``rows`` (``gathered``: already by month) to a new folder; they become current with the log row that names it."""
        return write_months(rows, self.schema, "report_period", f"{self.folder}/versions/{uuid.uuid4().hex}", gathered)

    def append_log(
        self, mark: datetime, months: dict[str, str], batch: str | None = None, used: list[str] | None = None
    ) -> None:
        """Append one log row (id one above the last); the commit point of a refresh.

        ``batch`` names the stream micro-batch the refresh belongs to, if any,
        so a replayed micro-batch can tell it was already applied.
        """
        next_id = max_id(self._all_rows(), "id") + 1
        row = self.spark.createDataFrame([(next_id, mark, months, batch, used)], LOAD_LOG)
        row.coalesce(1).write.mode("append").parquet(self.log_path)


# --- the refresh ------------------------------------------------------------------------------


@dataclass(frozen=True)
class PendingRefresh:
    """Written and checked months whose log row is not yet appended."""

    store: ReportStore
    mark: datetime
    months: dict[str, str]
    inserted: int
    updated: int
    used: list[str] | None = None


@dataclass(frozen=True)
class RefreshResult:
    report: DataFrame
    mark: datetime
    inserted: int
    updated: int

    def status(self, spark: SparkSession) -> DataFrame:
        """One row: the refresh label and the numbers of inserted and updated report rows."""
        return spark.createDataFrame(
            [(REFRESH_LABEL, self.inserted, self.updated)], "label string, inserted bigint, updated bigint"
        )


REQUIRED_COUNTS = [
    "count_order",
    "count_order_created",
    "count_order_in_progress",
    "count_order_delivery",
    "count_order_done",
    "count_order_not_done",
]


MOST_ROWS = 1_000_000  # in one task while a report is written


def upsert_groups(
    prior: DataFrame, fresh: DataFrame, keys: list[str], columns: list[str], start: int | None = None, parts: int = 1
) -> DataFrame:
    """Replace the prior rows of recomputed groups, keep their ids, number new groups above ``start``.

    ``start`` defaults to the greatest prior id. Only the keys of new groups are numbered.
    The whole rows are then shuffled once, to where they are written: in ``parts`` that keep
    the months of a customer or craftsman together. The name and address repeated in each
    month thus travel in neighbouring rows and compress to little more than one copy. There
    every group takes its id and its latest row.
    """
    start = max_id(prior, "id") if start is None else start
    new_ids = assign_ids(fresh.select(*keys).join(prior.select(*keys), keys, "left_anti"), keys, "id", start)
    id_only, old, new = F.lit(0).alias("_kind"), F.lit(1).alias("_kind"), F.lit(2).alias("_kind")
    rows = prior.select(*columns, old).sortWithinPartitions(*keys).unionByName(fresh.select("*", new), allowMissingColumns=True)
    rows = rows.unionByName(new_ids.select("id", *keys, id_only), allowMissingColumns=True)
    entity = [k for k in keys if k != "report_period"]
    rows, group = rows.repartition(parts, *entity), Window.partitionBy("report_period", *entity)
    latest = rows.withColumns({"id": F.max("id").over(group), "_latest": F.max("_kind").over(group)})
    return latest.where("_kind = _latest").select(*columns)


def prepare_refresh(star: Star, store: ReportStore) -> PendingRefresh:
    """Steps 1-5 of a refresh short of the log append: write and check the changed months.

    The changed detail rows are found in one pass over the fact and written (only their
    group keys, a small table), which also gives the new mark. The fact is thus scanned once to
    find changes and once more for the affected groups' history. Of a fact stored by month,
    the months in which each dimension row is used are kept beside the report, so that
    the next refresh looks for changed customers, craftsmen and products only there.
    """
    spark, keys = store.spark, store.spec.keys
    state = store.state()
    used_path = f"{store.folder}/used_months"
    if not state.months:
        pending = recompute_groups(star, store, None, latest_load(star) or state.mark, state)
        return replace(pending, used=add_used(star, state.mark, None, used_path))
    changes_path, seen = table_path(scratch_folder(spark, "changes"), "changed_rows"), Observation()
    latest = F.unix_micros(F.max(F.greatest(*[F.col(c) for c in LOAD_TIMES]))).alias("latest")
    changed_detail(star, state.mark, state.used).select(*keys, *LOAD_TIMES).observe(seen, latest).select(*keys).write.mode(
        "errorifexists"
    ).parquet(changes_path)
    if seen.get["latest"] is None:
        return PendingRefresh(store, state.mark, state.months, 0, 0, state.used)
    pending = recompute_groups(star, store, spark.read.parquet(changes_path), _utc(seen.get["latest"]), state)
    return replace(pending, used=add_used(star, state.mark, state.used, used_path))


def refuse_missing_amounts(star: Star, fresh: DataFrame, spec: ReportSpec) -> None:
    """Stop if a group without a spend, fee or mean has an order with a price.

    The filter reaches the Parquet scan, which passes over rows stored without such gaps.
    """
    amounts = [spec.money_name, "platform_money", "avg_price_order"]
    without = fresh.where(" OR ".join(f"{c} IS NULL" for c in amounts)).select(*spec.keys)
    if without.isEmpty():
        return
    if not affected_detail(star, without, spec.keys).where(F.col("product_price").isNotNull()).isEmpty():
        raise checks.CheckFailed(f"NULL in {amounts} of a group whose orders have a price")


def recompute_groups(
    star: Star, store: ReportStore, groups: DataFrame | None, mark: datetime, state: ReportState | None = None
) -> PendingRefresh:
    """Recompute the given groups (None: all) from their full history and write their months anew.

    ``groups`` is written once to the shared folder because the recomputation
    reads it more than once. Rows and months are counted while the tables are written or
    read for another purpose.
    """
    spark, spec = store.spark, store.spec
    keys = spec.keys
    state = state or store.state()
    run = scratch_folder(spark, "refresh")
    later = spec.entity == "customer"  # the report joins its customers to the groups
    if groups is None:
        detail = order_detail(star, without_customers=later)
    else:
        groups_path = table_path(run, "changed_groups")
        groups.select(*keys).distinct().write.mode("errorifexists").parquet(groups_path)
        detail = affected_detail(star, spark.read.parquet(groups_path), keys, later)
    fresh_path, recomputed, kept = table_path(run, "recomputed_groups"), Observation(), Observation()
    months = F.collect_set("report_period").alias("months")  # one short string per calendar month
    report = report_from_detail(detail, star, spec).sortWithinPartitions(*keys)
    report = report.observe(recomputed, F.count(F.lit(1)).alias("rows"), months)
    report.write.options(**COMPRESSION).mode("errorifexists").parquet(fresh_path)
    fresh = spark.read.schema(spec.schema).parquet(fresh_path)
    refuse_missing_amounts(star, fresh, spec)
    touched = F.col("report_period").isin(recomputed.get["months"])
    start = max_id(state.report.observe(kept, F.count_if(touched).alias("rows")), "id")
    prior = state.report.where(touched)
    parts = 1 + (kept.get["rows"] + recomputed.get["rows"]) // MOST_ROWS
    written = store.write(upsert_groups(prior, fresh, keys, store.schema.fieldNames(), start, parts), gathered=True)
    inserted = checks.validate_report(store.read(written), keys, ["id", *keys, *REQUIRED_COUNTS], new_ids_above=start)
    return PendingRefresh(store, mark, {**state.months, **written}, inserted, recomputed.get["rows"] - inserted)


def commit_refresh(pending: PendingRefresh, batch: str | None = None) -> RefreshResult:
    """Append the log row that makes the new months current."""
    pending.store.append_log(pending.mark, pending.months, batch, pending.used)
    return RefreshResult(pending.store.current(), pending.mark, pending.inserted, pending.updated)


def refresh_report(star: Star, store: ReportStore) -> RefreshResult:
    """Refresh the store's report from the changes in ``star`` since its mark."""
    return commit_refresh(prepare_refresh(star, store))


def initial_report_load(spark: SparkSession, star: Star, spec: ReportSpec = CUSTOMER, folder: str | None = None) -> RefreshResult:
    """Reset report and log together, then refresh from the floor mark: every group is inserted."""
    return refresh_report(star, ReportStore.reset(spark, spec, folder))


def initial_report_store(star: Star, spec: ReportSpec = CUSTOMER) -> ReportStore:
    """A new store that holds the first full report over ``star``."""
    store = ReportStore.reset(star.f_order.sparkSession, spec)
    refresh_report(star, store)
    return store


def report_as_of(star: Star, mark: datetime, spec: ReportSpec = CUSTOMER) -> DataFrame:
    """The report a full build at ``mark`` would have produced: facts loaded at or before it, ids 1..n by key."""
    facts = star.f_order.where(F.col("load_dttm") <= _mark(mark))
    report = report_from_detail(order_detail(star, facts, spec.entity == "customer"), star, spec)
    return assign_ids(report, spec.keys, "id", 0).select(*with_id(spec.schema).fieldNames())


# --- the marketplace view ---------------------------------------------------------------------


def marketplace_view(spark: SparkSession, folder: str) -> MonthlyTable:
    """The view of all sales under ``folder``, one row per month; readers call its ``read``."""
    return MonthlyTable(spark, folder, MARKETPLACE_REPORT, "report_period")


def refresh_marketplace_view(star: Star, view: MonthlyTable) -> list[str]:
    """Recompute the months with an order changed since the view's mark; returns these months.

    A new view gets every month. The other months' files stay as they are, and readers
    see the old view until the new months and the new mark are committed together.
    """
    changed = changed_detail(star, view.mark() or FLOOR)
    latest = F.unix_micros(F.max(F.greatest(*[F.col(c) for c in LOAD_TIMES]))).alias("us")
    months = changed.groupBy("report_period").agg(latest).collect()  # one row per calendar month
    if not months:
        return []
    touched = view.spark.createDataFrame([(row["report_period"],) for row in months], "report_period string")
    rows = report_from_detail(affected_detail(star, touched, ["report_period"]), star, MARKETPLACE)
    return view.replace(rows, _utc(max(row["us"] for row in months)))
