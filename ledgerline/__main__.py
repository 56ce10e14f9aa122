"""Run one ledger job from the command line.

    python -m ledgerline profit_and_loss /data/ledger --as-of 2026-06-15
    python -m ledgerline client_statement_lines /data/ledger --output /shared/out/lines
    python -m ledgerline --list

Every public job in ``ledgerline.plans`` takes (spark, root, settings) and is
available by its function name. Results are shown, or written as Parquet with
``--output``.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import importlib
import inspect
import sys

from ledgerline.settings import DEFAULT_SETTINGS

PLAN_MODULES = ["reports", "receivables", "payables", "exports", "billing", "forms", "settlement", "streams", "clients", "planning", "models"]


def available_jobs() -> dict:
    jobs = {}
    for module_name in PLAN_MODULES:
        module = importlib.import_module(f"ledgerline.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description="Run a ledger job on a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the ledger tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_SETTINGS.as_of)
    parser.add_argument("--period-start", default=DEFAULT_SETTINGS.period_start, help="first day of the fiscal year, MM-DD")
    parser.add_argument("--business", default=DEFAULT_SETTINGS.business_name)
    parser.add_argument("--operator-email", default=DEFAULT_SETTINGS.operator_email)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--output", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show")
    parser.add_argument("--shared-folder", help="folder for results and intermediate tables of jobs that write")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(f"{name:40s} {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error("give a job name from --list and the folder of tables")

    from pyspark.sql import SparkSession

    from ledgerline.session import build_session

    already_running = SparkSession.getActiveSession() is not None
    settings = dataclasses.replace(DEFAULT_SETTINGS, as_of=args.as_of, period_start=args.period_start,
                                   business_name=args.business, operator_email=args.operator_email)
    spark = build_session(master=args.master, shared_folder=args.shared_folder)
    result = jobs[args.job](spark, args.root, settings)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=60)
    if not already_running:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
