"""One scheduled cycle: load every source into the star, then refresh the customer report.

Both steps use the same ``run_ts``, so every row the load changes is stamped
with it and the refresh that follows sees exactly those rows as changed.
Running the cycle again with a later ``run_ts`` and the same sources restamps
nothing, finds nothing changed, and leaves every report row as it was.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession

from loomstar.plans import incremental, warehouse
from loomstar.sources.readers import Sources, Star


@dataclass(frozen=True)
class CycleResult:
    load: warehouse.LoadResult
    refresh: incremental.RefreshResult
    craftsman_refresh: incremental.RefreshResult | None = None


def run_cycle(
    spark: SparkSession,
    sources: Sources,
    star: Star,
    store: incremental.ReportStore,
    run_ts: datetime,
    craftsman_store: incremental.ReportStore | None = None,
    marketplace_folder: str | None = None,
    live: str | None = None,
) -> CycleResult:
    """Load ``sources`` into ``star`` (written to a new folder), then refresh the reports from the new star.

    The customer report is always refreshed; the craftsman report and the
    marketplace view are refreshed when their store or folder is given. With
    ``live`` the star is the live warehouse under that folder. A cycle that failed
    anywhere is followed by the next one, whatever its sources: what was loaded counts
    as a whole or not at all, and each report goes on from its own mark.
    """
    load = warehouse.load_warehouse(spark, sources, star, run_ts, live=live)
    refresh = incremental.refresh_report(load.star, store)
    craftsman = incremental.refresh_report(load.star, craftsman_store) if craftsman_store else None
    if marketplace_folder:
        incremental.refresh_marketplace_view(load.star, incremental.marketplace_view(spark, marketplace_folder))
    return CycleResult(load, refresh, craftsman)
