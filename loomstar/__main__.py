"""Command line: run a job on a cluster with ``spark-submit -m loomstar ...`` or locally with ``python -m loomstar``.

    python -m loomstar report --kind customer --star /wh/star --out /wh/out/customer_report
    python -m loomstar load --sources /wh/sources --star /wh/star --live /wh/live
    python -m loomstar reset --kind customer --store /wh/reports/customer
    python -m loomstar refresh --kind customer --star /wh/star --store /wh/reports/customer
    python -m loomstar cycle --sources /wh/sources --star /wh/star --store /wh/reports/customer

``load`` and ``cycle`` print the folder of the new star version; point the next
run's ``--star`` at it. With ``--live`` the star lives in that one folder instead: the
first load takes over ``--star``, later ones change it as a whole and rewrite only the
months in which a fact changed. Pass the same ``--live`` to every command that reads
the star. Other written tables go under ``spark.checkpoint.dir``, and the intermediate
ones are removed when the command ends.
"""

from __future__ import annotations

import argparse
import json
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from loomstar.plans import cleanup, cycle, incremental, reports, warehouse
from loomstar.session import apply_settings, made_paths
from loomstar.sources.readers import read_sources, read_star


def _run_ts(value: str | None) -> datetime:
    if not value:
        return datetime.now(timezone.utc)
    ts = datetime.fromisoformat(value)
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loomstar")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write a full monthly report")
    rep.add_argument("--kind", choices=sorted(reports.SPECS), default="customer")
    rep.add_argument("--star", required=True)
    rep.add_argument("--out", required=True)
    rep.add_argument("--live", help="live warehouse folder")
    load = sub.add_parser("load", help="load the sources into a new star version")
    load.add_argument("--sources", required=True)
    load.add_argument("--star", required=True)
    load.add_argument("--run-ts")
    load.add_argument("--live", help="live warehouse folder, kept current by loads")
    reset = sub.add_parser("reset", help="create an empty report and load log together")
    reset.add_argument("--kind", choices=["customer", "craftsman"], default="customer")
    reset.add_argument("--store", required=True)
    refresh = sub.add_parser("refresh", help="refresh a report incrementally")
    refresh.add_argument("--kind", choices=["customer", "craftsman"], default="customer")
    refresh.add_argument("--star", required=True)
    refresh.add_argument("--store", required=True)
    refresh.add_argument("--live", help="live warehouse folder")
    run = sub.add_parser("cycle", help="load the sources, then refresh the customer report")
    run.add_argument("--sources", required=True)
    run.add_argument("--star", required=True)
    run.add_argument("--store", required=True)
    run.add_argument("--run-ts")
    run.add_argument("--live", help="live warehouse folder, kept current by loads")
    run.add_argument("--craftsman-store", help="also refresh the craftsman report kept here")
    run.add_argument("--marketplace", help="also rewrite the marketplace view under this folder")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"loomstar-{args.command}").getOrCreate()
    apply_settings(spark)
    if args.command == "report":
        reports.compute_report(read_star(spark, args.star, args.live), reports.SPECS[args.kind]).write.mode("errorifexists").parquet(args.out)
        print(json.dumps({"report": args.out}))
    elif args.command == "load":
        result = warehouse.load_warehouse(
            spark, read_sources(spark, args.sources), read_star(spark, args.star, args.live), _run_ts(args.run_ts), live=args.live
        )
        print(json.dumps({"star": result.folder}))
    elif args.command == "reset":
        incremental.ReportStore.reset(spark, reports.SPECS[args.kind], args.store)
        print(json.dumps({"store": args.store}))
    elif args.command == "refresh":
        store = incremental.ReportStore(spark, args.store, reports.SPECS[args.kind])
        result = incremental.refresh_report(read_star(spark, args.star, args.live), store)
        print(json.dumps({"mark": result.mark.isoformat(), "inserted": result.inserted, "updated": result.updated}))
    elif args.command == "cycle":
        store = incremental.ReportStore(spark, args.store, reports.CUSTOMER)
        craftsman_store = incremental.ReportStore(spark, args.craftsman_store, reports.CRAFTSMAN) if args.craftsman_store else None
        result = cycle.run_cycle(
            spark,
            read_sources(spark, args.sources),
            read_star(spark, args.star, args.live),
            store,
            _run_ts(args.run_ts),
            craftsman_store=craftsman_store,
            marketplace_folder=args.marketplace,
            live=args.live,
        )
        print(
            json.dumps(
                {
                    "star": result.load.folder,
                    "mark": result.refresh.mark.isoformat(),
                    "inserted": result.refresh.inserted,
                    "updated": result.refresh.updated,
                }
            )
        )
    cleanup.remove(spark, [path for path, intermediate in made_paths(spark).items() if intermediate])


if __name__ == "__main__":
    main()
