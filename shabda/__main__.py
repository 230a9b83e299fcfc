"""Run one job from the command line and write its result.

    python -m shabda JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--show N]
    python -m shabda --list

DATA_DIR holds one Parquet dataset per table. Without --out the first rows are shown.
The session reads spark.checkpoint.dir from the usual Spark configuration (spark-submit
--conf or spark-defaults); models, streams and scored tables are written below it.
"""

from __future__ import annotations

import argparse
import sys

from shabda.jobs import JOBS
from shabda.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shabda", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in JOBS.items():
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in JOBS:
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(app_name=f"shabda-{args.job}")
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
