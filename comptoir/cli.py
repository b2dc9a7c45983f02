"""Command line: run the whole build, or one job, against a folder of raw tables.

    spark-submit --py-files comptoir.zip comptoir/__main__.py build /data/sales
    python -m comptoir run top_clients_revenue /data/sales --show 20
    python -m comptoir run sales_by_month /data/sales --output /reports/monthly --format parquet
    python -m comptoir list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from comptoir.operators.quality import QualityGateError
from comptoir.plans import (
    approx,
    audit,
    bronze,
    build,
    changes,
    clients,
    conversion,
    forecast,
    incremental,
    periods,
    products,
    quality,
    rates,
    reports,
    segments,
    silver,
    star,
    client_history,
    client_outlook,
    journal,
    live_star,
    loyalty,
    price_drift,
    recommendations,
    repair,
    summary,
)
from comptoir.streaming import rates_history

# Modules whose public functions of (spark, data_dir) are jobs.
JOB_MODULES = (
    bronze, silver, rates, audit, star, build, quality, reports, periods, clients, products,
    conversion, incremental, approx, forecast, segments, changes, summary,
    live_star, client_history, journal, recommendations, loyalty, price_drift, repair, client_outlook,
    rates_history,
)


def jobs() -> dict:
    """Every job of the library by name: public functions whose first two parameters
    are ``spark`` and ``data_dir``."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run it, and return the process exit code."""
    parser = argparse.ArgumentParser(prog="comptoir", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    b = sub.add_parser("build", help="run the whole build into the bronze, silver and gold layers")
    b.add_argument("data_dir")
    b.add_argument("--keep-going", action="store_true", help="report failed quality rules instead of stopping")
    r = sub.add_parser("run", help="run one job")
    r.add_argument("job")
    r.add_argument("data_dir")
    r.add_argument("--show", type=int, default=0, help="print the first N rows")
    r.add_argument("--output", help="write the result to this path")
    r.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:38s} {doc}")
        return 0

    spark = SparkSession.builder.appName("comptoir").getOrCreate()
    if args.command == "build":
        try:
            counts, failed, _ = build.run_sales_build(spark, args.data_dir, stop_on_failure=not args.keep_going)
        except QualityGateError as err:
            print(err, file=sys.stderr)
            err.row_counts.show(truncate=False)
            return 2
        counts.show(truncate=False)
        failed.show(truncate=False)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'comptoir list'")
    df = registry[args.job](spark, args.data_dir)
    if args.output:
        df.write.format(args.format).mode("overwrite").save(args.output)
    if args.show or not args.output:
        df.show(args.show or 20, truncate=False)
    return 0
