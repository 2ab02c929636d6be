"""Run one job on a folder of raw tables and print or store its result.

    python -m teamlens <job> <raw-folder> [--as-of YYYY-MM-DD] [--only NAME] [--out PATH] [--show N]
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from teamlens.config import RECOMMENDED_CONF
from teamlens.plans.catalog import JOBS
from teamlens.plans.inputs import AS_OF_CONF

# Jobs whose report has a status per node; the command fails when a node fails.
GATED = ("refresh_all", "refresh_from_csv", "refresh_selected")
# Jobs that can be limited to one node or layer, or to the checks of one relation.
SELECTIVE = ("refresh_selected", "audit_checks")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="teamlens")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("root", help="folder holding <table>.parquet (refresh_from_csv: <table>.csv) for the raw inputs")
    parser.add_argument("--as-of", help="reporting date of dated jobs")
    parser.add_argument("--only", help="node or layer to refresh, or relation to audit")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if args.only and args.job not in SELECTIVE:
        parser.error(f"--only applies to {' and '.join(SELECTIVE)}")

    builder = SparkSession.builder.appName(f"teamlens-{args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if args.as_of:
        spark.conf.set(AS_OF_CONF, args.as_of)
    options = {"only": args.only} if args.only else {}
    result = JOBS[args.job](spark, args.root, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if args.job in GATED and result.where("status = 'fail'").limit(1).count():
        sys.exit(1)


if __name__ == "__main__":
    main()
