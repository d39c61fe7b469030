"""Run one job from the command line.

    python -m lakeloader audit:hourly_event_counts /data/tables --out /data/out/hourly
    python -m lakeloader people:first_by_id /data/tables --show 20

The job is ``<module>:<function>`` from ``lakeloader.plans``; it is called
with the session and the data folder. The result is written as Parquet to
``--out`` (overwriting), or its first rows are printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import os

from pyspark.sql import SparkSession

from lakeloader.session import prepare, ship_code


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeloader", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<function> in lakeloader.plans, e.g. audit:error_summary")
    parser.add_argument("data", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--ship", action="store_true",
                        help="send this package to the executors (when it is not installed there)")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.partition(":")
    job = getattr(importlib.import_module(f"lakeloader.plans.{module_name}"), func_name)
    spark = SparkSession.builder.appName(f"lakeloader {args.job}").getOrCreate()
    prepare(spark)
    if args.ship:
        ship_code(spark, os.path.dirname(os.path.abspath(__file__)))
    result = job(spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
