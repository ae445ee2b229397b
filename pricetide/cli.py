"""Command line entry for the scheduled jobs.

    python -m pricetide.cli sync TABLES_DIR [--month yyyy-MM ...] [--months N] [--store DIR]
        [--force] [--lookups-only] [--skip-lookups] [--skip-aggregate] [--skip-alerts]
    python -m pricetide.cli load FILE.csv ... --store DIR [--force]
    python -m pricetide.cli prune TABLES_DIR [--keep-days N] [--force] [--dry-run] [--store DIR]

--store names the folder whose tables are kept between calls; without it a call
works on a fresh copy of the stored tables.

`load` fills or updates a store from published CSV files alone.
`sync` exits with status 1 when any month failed, so a scheduler sees it.
"""

from __future__ import annotations

import argparse
import sys

from pricetide.plans import jobs
from pricetide.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricetide")
    sub = parser.add_subparsers(dest="command", required=True)
    sync = sub.add_parser("sync")
    sync.add_argument("tables_dir")
    sync.add_argument("--month", action="append", default=None)
    sync.add_argument("--months", type=int, default=None)
    options = ["force", "lookups_only", "skip_lookups", "skip_aggregate", "skip_alerts"]
    for option in options:
        sync.add_argument(f"--{option.replace('_', '-')}", action="store_true")
    sync.add_argument("--store", default=None)
    load = sub.add_parser("load")
    load.add_argument("files", nargs="+")
    load.add_argument("--store", required=True)
    load.add_argument("--force", action="store_true")
    prune = sub.add_parser("prune")
    prune.add_argument("tables_dir")
    prune.add_argument("--keep-days", type=int, default=70)
    prune.add_argument("--force", action="store_true")
    prune.add_argument("--dry-run", action="store_true")
    prune.add_argument("--store", default=None)
    args = parser.parse_args(argv)

    spark = build_session(app=f"pricetide-{args.command}")
    if args.command == "sync":
        periods = jobs.resolve_periods(args.month, args.months) if (args.month or args.months) else None
        result = jobs.sync_report(spark, args.tables_dir, periods, store=args.store, **{o: getattr(args, o) for o in options})
        result["outcomes"].show(truncate=False)
        result["totals"].orderBy("period").show(1000, truncate=False)
        return 1 if result["failed"] else 0
    if args.command == "load":
        pw = jobs.load_files(spark, args.files, args.store, args.force)
        columns = ["dataset", "period", "status", "rows_read", "rows_upserted", "rows_quarantined", "lines_dropped"]
        pw.current_runs().orderBy("run_id").select(*columns).show(1000, truncate=False)
        return 0
    pw = (jobs.PriceWarehouse.opened(spark, args.tables_dir, args.store) if args.store
          else jobs.PriceWarehouse.seeded(spark, args.tables_dir, "prune"))
    pw.prune(args.keep_days, args.force, args.dry_run).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
