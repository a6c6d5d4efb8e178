"""Run one job and print or save its result.

    python -m tripstats list
    python -m tripstats run NAME DATA_DIR [--out PATH] [--master local[*]] [--state-dir PATH]
"""

from __future__ import annotations

import argparse
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tripstats")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as parquet here instead of printing it")
    run.add_argument("--master", default=None)
    run.add_argument("--state-dir", help="folder in which a streaming job keeps its state, to resume from")
    run.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    from tripstats.jobs import JOBS

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0
    from pyspark.sql import SparkSession

    from tripstats.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    df = JOBS[args.name](spark, args.data_dir, **({"state_dir": args.state_dir} if args.state_dir else {}))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
