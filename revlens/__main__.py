"""Run one job over a folder of tables from the command line.

    python -m revlens dashboard.sentiment_count_job /data/comments [--show 20]

The first argument names a two-argument job as ``<plans module>.<function>``;
the job writes under the session's output folder and its result is counted
and, with ``--show``, printed.
"""

from __future__ import annotations

import argparse
import importlib

from revlens.session import local_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="revlens")
    parser.add_argument("job", help="<plans module>.<function>, e.g. dashboard.sentiment_count_job")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args()
    module_name, _, func_name = args.job.partition(".")
    job = getattr(importlib.import_module(f"revlens.plans.{module_name}"), func_name)
    spark = local_session(cores=args.cores)
    result = job(spark, args.folder)
    print(f"{args.job}: {result.count()} rows")
    if args.show:
        result.show(args.show, truncate=80)
    spark.stop()


if __name__ == "__main__":
    main()
