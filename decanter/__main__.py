"""Run one job from the command line.

    python -m decanter JOB ROOT [--warehouse FOLDER] [--input-folder FOLDER] [--out FOLDER] [--rows N]

JOB is the name of a function in ``decanter.jobs`` (for example
``quarterly_profit_report``), ROOT the folder holding the tables.  With
``--out`` the result is written there as Parquet (the folder must not exist
yet); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from decanter.jobs import analysis, files, loads, staging, upkeep, warehouse
from decanter.session import configure, ship_package

MODULES = (staging, warehouse, loads, files, analysis, upkeep)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m decanter", description=__doc__.split("\n\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--warehouse", help="folder of the warehouse that upkeep jobs go on from")
    parser.add_argument("--input-folder", help="folder of new sales files for upkeep jobs")
    args = parser.parse_args(argv)
    named = {k: v for k, v in {"warehouse": args.warehouse, "input_folder": args.input_folder}.items() if v}
    spark = configure(SparkSession.builder.appName(f"decanter-{args.job}").getOrCreate())
    ship_package(spark)
    result = find_job(args.job)(spark, args.root, **named)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
