"""Run one job from the command line and write its result as Parquet.

    python -m tideline JOB BASE_DIR OUTPUT [--master local[8]] [--log-dir DIR]

JOB is any function of ``tideline.jobs``; BASE_DIR holds the input tables;
OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect

from tideline import jobs
from tideline.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tideline", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("base_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--log-dir", default=None)
    args = parser.parse_args(argv)
    spark = build_session(app=f"tideline-{args.job}", master=args.master)
    fn = registry[args.job]
    kwargs = {"log_dir": args.log_dir} if args.log_dir and "log_dir" in inspect.signature(fn).parameters else {}
    fn(spark, args.base_dir, **kwargs).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
