"""Command line for the jobs and reports.

    python -m trendstate ingest  --landed PATH --warehouse DIR
    python -m trendstate sync    --warehouse DIR [--tables a,b] [--cutoff ISO]
    python -m trendstate merge   --feed trending|categories --warehouse DIR [--initial PATH] [--every "5 minutes"]
    python -m trendstate refresh --landed PATH --warehouse DIR [--initial PATH]
    python -m trendstate report  NAME --root DIR --out PATH

Run under ``spark-submit`` on a cluster; ``spark.checkpoint.dir`` must name a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from trendstate import queries, schemas
from trendstate.functions import time as Tm
from trendstate.plans import ingest as ingest_job
from trendstate.plans import refresh as refresh_job
from trendstate.plans import sync as sync_job
from trendstate.session import builder, configure
from trendstate.sources.warehouse import Warehouse
from trendstate.streaming import silver as silver_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="trendstate", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    ing = sub.add_parser("ingest", help="land fetch outcomes into bronze and audit the runs")
    ing.add_argument("--landed", required=True)
    ing.add_argument("--warehouse", required=True)

    syn = sub.add_parser("sync", help="replicate bronze tables by high-water mark")
    syn.add_argument("--warehouse", required=True)
    syn.add_argument("--tables", default=sync_job.DEFAULT_TABLES)
    syn.add_argument("--cutoff", default=None)

    mer = sub.add_parser("merge", help="consume pending bronze rows into the current state")
    mer.add_argument("--feed", choices=sorted(schemas.FEEDS), required=True)
    mer.add_argument("--warehouse", required=True)
    mer.add_argument("--initial", default=None, help="state table to start from on the first run")
    mer.add_argument("--every", default=None, help='processing-time trigger such as "5 minutes"; default: once')

    ref = sub.add_parser("refresh", help="ingest, sync and merge the video state in order")
    ref.add_argument("--landed", required=True)
    ref.add_argument("--warehouse", required=True)
    ref.add_argument("--initial", default=None)

    rep = sub.add_parser("report", help="run one report and write it as Parquet")
    rep.add_argument("name")
    rep.add_argument("--root", required=True)
    rep.add_argument("--out", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = configure(builder().getOrCreate())
    if args.command == "ingest":
        result = ingest_job.run_ingest(spark, spark.read.parquet(args.landed).select(*schemas.LANDED.fieldNames()), Warehouse(args.warehouse))
        ingest_job.audit_report(result.audit).show(truncate=False)
    elif args.command == "sync":
        wh = Warehouse(args.warehouse)
        sources = {schemas.TRENDING_TABLE: wh.trending, schemas.CATEGORY_TABLE: wh.categories}
        result = sync_job.run_sync(spark, sources, wh, tables=args.tables, cutoff=Tm.parse_ntz(args.cutoff))
        result.outcomes.show(truncate=False)
        result.summary.show()
    elif args.command == "merge":
        feed = schemas.FEEDS[args.feed]
        wh = Warehouse(args.warehouse)
        state = "video_state" if feed is schemas.VIDEOS else "category_state"
        initial = spark.read.parquet(args.initial) if args.initial else None
        trigger = {"processingTime": args.every} if args.every else None
        run = silver_stream.run_merge_stream(
            spark, wh.bronze(feed), feed, f"{wh.root}/{state}", wh.checkpoint(state), wh.path("process_log"),
            initial=initial, trigger=trigger,
        )
        print(run.message)
        return 0 if run.message.startswith("SUCCESS") else 1
    elif args.command == "refresh":
        wh = Warehouse(args.warehouse)
        initial = spark.read.parquet(args.initial) if args.initial else None
        result = refresh_job.run_refresh(spark, spark.read.parquet(args.landed).select(*schemas.LANDED.fieldNames()), wh, initial)
        print(result.merge.message)
        return 0 if result.merge.message.startswith("SUCCESS") else 1
    elif args.command == "report":
        report = getattr(queries, args.name, None)
        if report is None or args.name.startswith("_"):
            print(f"unknown report {args.name}", file=sys.stderr)
            return 2
        report(spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
