"""Command line: run the morning refresh, or another job, over a folder of tables.

    python -m candlewick --data /data/market --out /data/out [--as-of 2024-06-28]
    python -m candlewick --data /data/market --out /data/out --job catch-up
    python -m candlewick --data /data/market --out /data/out --job restate-prices
    python -m candlewick --data /data/market --out /data/out --job backfill-archives [--zips /landing/zips]

Runs the news, price and options refreshes in sequence (a failing one is
reported and the others still run), writing each job's tables under
``--out/news``, ``--out/prices`` and ``--out/options``, and prints one
status line per refresh with the size of its report.  ``catch-up`` refreshes
every landed date in turn and prints the rows each one added;
``restate-prices`` applies late corrections to the stored bars and prints the
bars they changed; ``backfill-archives`` fills the stored expiry table from zip archives and
prints those that gave no rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from candlewick import config
from candlewick.plans.catch_up import catch_up_refresh
from candlewick.plans.daily import daily_refresh
from candlewick.plans.options import run_archive_backfill
from candlewick.plans.prices import run_price_restatement
from candlewick.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candlewick", description="Daily equity refresh on Spark")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="folder receiving versioned outputs")
    parser.add_argument("--as-of", default=config.RUN_DATE.isoformat(), help="run date, yyyy-mm-dd")
    parser.add_argument("--job", default="refresh", choices=["refresh", "catch-up", "restate-prices", "backfill-archives"])
    parser.add_argument("--zips", default=None, help="folder of landed zip archives (default: the eod_archives table)")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "catch-up":
        for row in catch_up_refresh(spark, args.data, f"{args.out}/catch-up").orderBy("run_date", "dataset").toLocalIterator():
            print(f"{row['run_date']} {row['dataset']}: {row['rows_added']} rows added, {row['rows_after']} in all")
        return 0
    if args.job == "restate-prices":
        changes = run_price_restatement(spark, args.data, f"{args.out}/prices", f"{args.as_of}-restated")
        for row in changes.where("change IS NOT NULL").orderBy("symbol", "trade_date").toLocalIterator():
            print(f"{row['symbol']} {row['trade_date']}: {row['change']} {row['old_close']} -> {row['close']}")
        return 0
    if args.job == "backfill-archives":
        for row in run_archive_backfill(spark, args.data, args.out, args.as_of.replace("-", ""), args.zips).toLocalIterator():
            print(f"skipped {row['file_name']} ({row['archive_id']}): {row['reason']}")
        return 0
    status = daily_refresh(spark, args.data, args.out, dt.date.fromisoformat(args.as_of)).collect()
    for row in status:
        print(f"{row['job']}: {'ok' if row['ok'] else 'FAILED'} rows={row['result_rows']} {row['error'] or ''}")
    return 0 if all(r["ok"] for r in status) else 1


if __name__ == "__main__":
    sys.exit(main())
