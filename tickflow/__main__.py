"""Run one job and write its result as Parquet.

    python -m tickflow JOB BASE_DIR OUT_PATH [--work-dir DIR] [--every INTERVAL] [--seconds N]

BASE_DIR holds one Parquet table per name (tick_log.parquet, summary_log.parquet,
quote_responses.parquet, watchlist.parquet, reader_commits.parquet).  The
session's spark.checkpoint.dir should name a shared folder.

Streaming jobs take a work folder: a later run with the same one reads only what has landed since.  With an interval
such as "1 second" they keep following their source, for N seconds or until they are stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickflow.plans.catalog import JOBS


def main(argv: list[str]) -> int:
    parser = argparse.ArgumentParser(prog="tickflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS), metavar="JOB", help=", ".join(sorted(JOBS)))
    parser.add_argument("base_dir")
    parser.add_argument("out_path")
    parser.add_argument("--work-dir")
    parser.add_argument("--every")
    parser.add_argument("--seconds", type=float)
    args = parser.parse_args(argv)
    options = {name: value for name in ("work_dir", "every", "seconds") if (value := getattr(args, name)) is not None}
    if unknown := options.keys() - inspect.signature(JOBS[args.job]).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"tickflow-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    JOBS[args.job](spark, args.base_dir, **options).write.mode("overwrite").parquet(args.out_path)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
