"""Command line: run one report or pipeline over a folder of staging tables.

    python -m stockpulse list
    python -m stockpulse stockout_days --root /data/stock --out /data/reports/stockout_days
    python -m stockpulse warehouse_build --root /data/stock

Reports print their first rows unless ``--out`` names a folder to write the
full result to as Parquet. Stored-table pipelines (``warehouse_build``,
``snapshot_publish``, ``snapshot_refresh``, ``fact_sales_merge``,
``fact_receipt_merge``, ``kpi_worksheet``) write under the session's
``spark.checkpoint.dir`` and print what they published.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from stockpulse.plans import jobs, pipelines

PIPELINES = {
    "warehouse_build": pipelines.warehouse_build_job,
    "kpi_worksheet": pipelines.kpi_worksheet_job,
    "snapshot_publish": pipelines.snapshot_publish_job,
    "snapshot_refresh": pipelines.snapshot_refresh_job,
    "fact_sales_merge": pipelines.fact_sales_merge_job,
    "fact_receipt_merge": pipelines.fact_receipt_merge_job,
}


def _reports() -> dict:
    return {n: f for n, f in inspect.getmembers(jobs, inspect.isfunction)
            if f.__module__ == jobs.__name__ and not n.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    available = {**_reports(), **PIPELINES}
    parser = argparse.ArgumentParser(prog="stockpulse", description="Stock and sales reports on Spark.")
    parser.add_argument("name", help="report or pipeline to run, or 'list'")
    parser.add_argument("--root", help="folder holding raw_<table>.parquet staging tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    if args.name == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()[0]
            print(f"{name:34s} {doc}")
        return 0
    if args.name not in available or not args.root:
        parser.error(f"unknown name {args.name!r} or missing --root; try 'list'")
    from stockpulse.session import build_session
    spark = build_session(args.master)
    df = available[args.name](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
