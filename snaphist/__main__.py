"""Command line: ``python -m snaphist <job> ...``.

  backfill  LANDING RATES WAREHOUSE [--seed DIR]   apply every landed snapshot
  load      LANDING RATES WAREHOUSE [--seed DIR] [--rate-day D] [--load-ts T] [--allow-empty]
                                                   load the newest landed snapshot
  load-files LANDING FETCHED ARCHIVE WAREHOUSE [--seed DIR]
                                                   the same, from a folder of rate XML files
  stream    LANDING RATES WAREHOUSE CHECKPOINT [--seed DIR] [--max-files N]
  undo      WAREHOUSE AFTER [--seed DIR]           take back all loads dated later
  export    SOURCE LANDING TIME                    export the operational table
  report    WAREHOUSE OUT [--seed DIR]             write the monthly report as Parquet
  compact   WAREHOUSE [--seed DIR] [--files N]     rewrite all loads as one
"""

from __future__ import annotations

import argparse
import json
from datetime import date, datetime

from snaphist.plans import jobs
from snaphist.plans.files import export_snapshot
from snaphist.plans.repairs import undo_after
from snaphist.session import build_session
from snaphist.streaming.loads import run_incremental_load


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="snaphist")
    sub = parser.add_subparsers(dest="job", required=True)
    for job in ("backfill", "load"):
        p = sub.add_parser(job)
        p.add_argument("landing")
        p.add_argument("rates")
        p.add_argument("warehouse")
        p.add_argument("--seed")
        if job == "load":
            p.add_argument("--rate-day", help="price at this day's rate, e.g. 2024-02-01")
            p.add_argument("--load-ts", help="date the versions at this time, e.g. 2024-02-01T00:00:00")
            p.add_argument("--allow-empty", action="store_true", help="let a header-only snapshot close every car")
    p = sub.add_parser("load-files")
    for a in ("landing", "fetched", "archive", "warehouse"):
        p.add_argument(a)
    p.add_argument("--seed")
    p = sub.add_parser("undo")
    p.add_argument("warehouse")
    p.add_argument("after", help="take back all loads dated later, e.g. 2024-02-01T00:00:00")
    p.add_argument("--seed")
    p = sub.add_parser("stream")
    for a in ("landing", "rates", "warehouse", "checkpoint"):
        p.add_argument(a)
    p.add_argument("--seed")
    p.add_argument("--max-files", type=int)
    p = sub.add_parser("export")
    p.add_argument("source")
    p.add_argument("landing")
    p.add_argument("time", help="snapshot time, e.g. 2025-01-24T23:00:00")
    p = sub.add_parser("report")
    p.add_argument("warehouse")
    p.add_argument("out")
    p.add_argument("--seed")
    p = sub.add_parser("compact")
    p.add_argument("warehouse")
    p.add_argument("--seed")
    p.add_argument("--files", type=int)
    args = parser.parse_args(argv)

    spark = build_session()
    if args.job == "backfill":
        print(json.dumps({"load": jobs.backfill(spark, args.landing, args.rates, args.warehouse, args.seed)}))
    elif args.job == "load":
        rate_day = date.fromisoformat(args.rate_day) if args.rate_day else None
        load_ts = datetime.fromisoformat(args.load_ts) if args.load_ts else None
        result = jobs.nightly_load(spark, args.landing, args.rates, args.warehouse, args.seed, rate_day, load_ts, args.allow_empty)
        print(json.dumps(result, default=str))
    elif args.job == "load-files":
        print(json.dumps(jobs.nightly_load_from_files(spark, args.landing, args.fetched, args.archive, args.warehouse, args.seed), default=str))
    elif args.job == "undo":
        print(json.dumps({"load": undo_after(jobs.open_warehouse(spark, args.warehouse, args.seed), datetime.fromisoformat(args.after))}))
    elif args.job == "stream":
        wh = jobs.open_warehouse(spark, args.warehouse, args.seed)
        run_incremental_load(spark, args.landing, args.rates, wh, args.checkpoint, args.max_files)
    elif args.job == "export":
        print(export_snapshot(spark, args.source, args.landing, datetime.fromisoformat(args.time)))
    elif args.job == "report":
        jobs.monthly_report(spark, args.warehouse, args.seed).write.mode("errorifexists").parquet(args.out)
    elif args.job == "compact":
        print(json.dumps({"load": jobs.open_warehouse(spark, args.warehouse, args.seed).compact(args.files)}))


if __name__ == "__main__":
    main()
