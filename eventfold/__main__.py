"""Run one job from the command line and write its result.

    python -m eventfold list
    python -m eventfold run JOB --tables FOLDER --out FOLDER [--master local[8]]

``FOLDER`` holds the logs as ``<name>.parquet``; the result is written as Parquet to
``--out`` (replaced if present).  On a cluster, submit with spark-submit and leave
``--master`` out.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from eventfold import jobs
from eventfold.session import build_session


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventfold", description="Run eventfold jobs.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <log>.parquet tables")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--master", default=None)
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)
    available = _jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see `python -m eventfold list`", file=sys.stderr)
        return 2
    spark = build_session(args.master, args.shuffle_partitions)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
