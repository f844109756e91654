"""One continuous path from pulled orders through the warehouse star to the customer report.

Every pull repeats an order with its state at that time, and pulls may arrive in any
order. A customer, craftsman, product or order therefore takes its values from its
latest pull, not from the latest arrival:

* the latest values per customer, craftsman and product are kept beside the dimensions
  of each load and become current with them, one row per key, so a batch never rereads
  old pulls for them;
* those of orders are found in the landed pulls of the batch's creation months only.

The records with these values are then merged as in every other load, and the report
is refreshed from what the load changed. Landing, replays and new checkpoints work as
in ``warehouse_stream``. A stop between a load and its refresh is made up for by the
next refresh, as that one starts from the report's own mark.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomstar.functions import format_period
from loomstar.plans import incremental, warehouse
from loomstar.schemas import ORDER_RECORD
from loomstar.sources.consolidate import loadable_records, quarantine_null_business_keys
from loomstar.sources.readers import table_path
from loomstar.streaming.warehouse_stream import PARTS, STAGED, StreamingWarehouseLoad

PULLED_ORDERS = T.StructType([*ORDER_RECORD.fields, T.StructField("pulled_at", T.TimestampType())])
LANDED_PULLS = T.StructType([*PULLED_ORDERS.fields, T.StructField("order_month", T.StringType()), T.StructField("arrival", T.StringType())])


def latest_values(pulls: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key with the values of its latest pull; of equally late ones the greatest, NULLs last."""
    return pulls.groupBy(*keys).agg(F.max(F.struct("pulled_at", *values)).alias("_last")).select(*keys, "_last.*")


def pulled_records(pulls: DataFrame) -> DataFrame:
    """The orders in ``pulls`` without the values that change between pulls, so that repeated pulls make one row."""
    merges = [warehouse.FACT_MERGE, *[spec for _, spec in warehouse.DIMENSIONS.values()]]
    changing = {value for merge in merges for value in merge.values}
    return pulls.select(*[c for c in ORDER_RECORD.fieldNames() if c not in changing]).distinct()


@dataclass
class PulledOrdersToReport(StreamingWarehouseLoad):
    """Loads a stream of pulled orders into the star and keeps the report in ``store`` current."""

    store: incremental.ReportStore | None = None

    landed_schema: ClassVar[T.StructType] = LANDED_PULLS
    landed_by: ClassVar[tuple[str, ...]] = ("order_month", "arrival")

    def delta_records(self, arrival: str, star_folder: str) -> DataFrame:
        """The batch's distinct records, each part with its latest values; rejected ones as they are."""
        landed = self.spark.read.schema(LANDED_PULLS).parquet(self.landed_path)
        batch = landed.where(F.col("arrival") == arrival)
        last = warehouse.live_fact_table(self.spark, self.live_path).current().beside
        records = pulled_records(loadable_records(batch))
        for name, (_, spec) in warehouse.DIMENSIONS.items():
            columns = [*spec.keys, "pulled_at", *spec.values]
            seen = loadable_records(batch).select(*columns)
            if last:
                seen = seen.unionByName(self.spark.read.schema(seen.schema).parquet(table_path(last, f"latest_{name}")))
            path = table_path(star_folder, f"latest_{name}")
            latest_values(seen, spec.keys, spec.values).write.mode("errorifexists").parquet(path)
            latest = self.spark.read.schema(seen.schema).parquet(path).drop("pulled_at")
            records = records.join(latest, list(spec.keys))
        months = [row[0] for row in batch.select("order_month").distinct().collect()]  # bounded by the calendar
        pulls = loadable_records(landed.where(F.col("order_month").isin(months)))
        states = latest_values(pulls, warehouse.FACT_BUSINESS_KEY, warehouse.FACT_MERGE.values).drop("pulled_at")
        records = records.join(states, warehouse.FACT_BUSINESS_KEY)
        whole = records.select(*ORDER_RECORD.fieldNames()).unionByName(
            quarantine_null_business_keys(batch).select(*ORDER_RECORD.fieldNames())
        )
        return whole.distinct().withColumns({f"new_{part}": F.lit(True) for part in PARTS}).select(*STAGED.fieldNames())

    def staged(self, arrival: str, star_folder: str) -> tuple[DataFrame, DataFrame, dict[str, DataFrame] | None]:
        """This batch's loadable and rejected records, written once with all their columns."""
        path = table_path(star_folder, "staged_records")
        self.delta_records(arrival, star_folder).write.mode("errorifexists").parquet(path)
        records = self.spark.read.schema(STAGED).parquet(path)
        return loadable_records(records), quarantine_null_business_keys(records), None

    def process(self, batch: DataFrame, stream_batch: int) -> None:
        """Load the batch unless it is already loaded, then refresh the report if anything changed."""
        super().process(batch, stream_batch)
        pending = incremental.prepare_refresh(self.current_star(), self.store)
        if pending.inserted or pending.updated:
            incremental.commit_refresh(pending)

    def start(self, pulls: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        """Start the stream over the files of the folder ``pulls``."""
        reader = self.spark.readStream.schema(PULLED_ORDERS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(pulls).withColumn("order_month", format_period("order_created_date"))
        return self.run(stream, checkpoint, available_now)
