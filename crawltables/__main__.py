"""Run one job from the command line and write its result as Parquet.

    python -m crawltables page_table /data/crawl /data/out/page_table
    python -m crawltables --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from . import queries


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == queries.__name__
    }


def main(argv=None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="python -m crawltables", description="Run a crawltables job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            print(f"{name:28s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.root or not args.out:
        parser.error("give a job name, an input folder and an output path")
    spark = SparkSession.builder.appName(f"crawltables-{args.job}").getOrCreate()
    jobs[args.job](spark, args.root).write.parquet(args.out)


if __name__ == "__main__":
    main()
