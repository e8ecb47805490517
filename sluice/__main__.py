"""Run a named job from the command line.

    python -m sluice <job> <tables_dir> [--output PATH] [--show N]
    spark-submit --py-files sluice.zip sluice/__main__.py <job> <tables_dir> --output PATH
    python -m sluice <job> <tables_dir> --explain
    python -m sluice --list

The job's result is written as Parquet to ``--output`` (replacing it), or
shown. Jobs that write their own tables need ``spark.checkpoint.dir`` set to
a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import sys

from sluice import discovery_jobs, jobs, lifecycle_jobs
from sluice.streaming import jobs as stream_jobs


def job_table() -> dict:
    return {name[4:]: getattr(module, name) for module in (jobs, lifecycle_jobs, discovery_jobs, stream_jobs)
            for name in dir(module) if name.startswith("run_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="sluice", description="Run a named readings job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    args = parser.parse_args(argv)
    table = job_table()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()[0] if table[name].__doc__ else ""
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in table or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    from sluice.session import build_session

    spark = build_session()
    result = table[args.job](spark, args.tables_dir)
    if args.explain:
        result.explain("formatted")
        return 0
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
