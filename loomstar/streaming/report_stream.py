"""Keeping a monthly report current while facts arrive as a stream.

The fact stream is the change feed: every micro-batch names the groups
(entity, month) whose facts just arrived, however old the month. There is no
watermark, so a late order is never dropped; it reopens its month. Each
micro-batch:

1. lands its facts in a fact table partitioned by creation month and batch id
   (dynamic partition overwrite, so a replay rewrites only its own partitions,
   and recomputing a month reads only that month's files);
2. recomputes the affected groups from the latest version of every order landed
   so far and the dimensions, and upserts them into the report (ids kept, new ids above the
   greatest) as a new version;
3. appends a load log row carrying the batch's name and the greatest load time of
   the batch's facts and their dimension rows. A batch already in the log is
   skipped on replay; a batch without changes appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loomstar.functions import format_period
from loomstar.operators.detail import order_detail
from loomstar.plans import incremental
from loomstar.schemas import F_ORDER
from loomstar.session import stored
from loomstar.sources.readers import Star, table_exists, table_path
from loomstar.streaming.warehouse_stream import stream_identity

LANDED_FACTS = T.StructType(
    list(F_ORDER.fields) + [T.StructField("order_month", T.StringType()), T.StructField("batch", T.StringType())]
)


@dataclass
class StreamingReportRefresh:
    """Refreshes ``store`` from a stream of fact rows; dimensions come from ``dimensions``."""

    spark: SparkSession
    folder: str
    dimensions: Star
    store: incremental.ReportStore
    stream_id: str = "stream"  # tells the batches of one checkpoint from those of another

    @property
    def facts_path(self) -> str:
        return table_path(self.folder, "landed_facts")

    def ensure_tables(self) -> None:
        if not table_exists(self.spark, self.facts_path):
            self.spark.createDataFrame([], LANDED_FACTS).write.partitionBy("order_month", "batch").parquet(self.facts_path)

    def landed(self) -> DataFrame:
        return self.spark.read.schema(LANDED_FACTS).parquet(self.facts_path)

    def star_so_far(self) -> Star:
        """The dimensions with the latest version of every order that arrived.

        An order stays in its creation month, so a filter on months still reaches the files.
        It also stays with its customer and craftsman. The facts are therefore shuffled by the
        report's groups, where the affected ones are then picked without another shuffle.
        """
        group = ["order_month" if key == "report_period" else key for key in self.store.spec.keys]
        others = [c for c in F_ORDER.fieldNames() if c not in ("order_id", "load_dttm", *group)]
        versions = self.landed().repartition(*group).groupBy(*group, "order_id")
        newest = versions.agg(F.max(F.struct("load_dttm", *others)).alias("_last")).select(*group, "order_id", "_last.*")
        return self.dimensions.replace(f_order=newest.select(*F_ORDER.fieldNames(), "order_month"))

    def is_committed(self, batch: str) -> bool:
        return self.store.log().where(F.col("batch") == batch).limit(1).count() > 0

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function: land the facts, recompute their groups, commit."""
        name = f"{self.stream_id}-{batch_id}"
        if self.is_committed(name):
            return
        (
            batch.select(*F_ORDER.fieldNames())
            .withColumn("order_month", format_period("order_created_date"))
            .withColumn("batch", F.lit(name))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_month", "batch")
            .parquet(self.facts_path)
        )
        star = self.star_so_far()
        new_facts = self.landed().where(F.col("batch") == name)
        detail = order_detail(star, new_facts.select(*F_ORDER.fieldNames()))
        keys = self.store.spec.keys
        latest = F.greatest(*[F.col(c) for c in incremental.LOAD_TIMES])
        groups = stored(detail.groupBy(*keys).agg(F.max(latest).alias("_latest")), "changed_groups")
        last = groups.agg(F.unix_micros(F.max("_latest"))).first()[0]
        if last is None:
            return
        state = self.store.state()
        mark = max(state.mark, incremental._utc(last))
        pending = incremental.recompute_groups(star, self.store, groups.select(*keys), mark, state)
        incremental.commit_refresh(pending, name)

    def start(self, fact_folder: str, checkpoint: str, max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
        self.ensure_tables()
        self.stream_id = stream_identity(self.spark, checkpoint)
        reader = self.spark.readStream.schema(F_ORDER)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = reader.parquet(fact_folder).writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

