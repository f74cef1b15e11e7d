"""Command line: list the jobs, or run one over a data folder.

    python -m runway list
    python -m runway run delay_by_origin_bos /data/flights_db --show 20
    python -m runway run dedupe_flights /data/flights_db --output /data/out/flights_unique

``run`` either shows the first rows or writes the whole result as Parquet to a
new folder (it refuses an existing one). Without ``--master`` the session
comes from the environment (``spark-submit``), or is a local one.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of ``runway.plans``: functions taking (spark, data_dir)."""
    from runway.plans import experiments, feed, ingest, models, scoring, streams

    found = {}
    for module in (feed, scoring, models, experiments, ingest, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("runway")
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runway", description="Flight-delay analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a data folder")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing (default 20)")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m runway list'", file=sys.stderr)
        return 2
    session = spark or _session(args.master)
    result = registry[args.job](session, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.job} to {args.output}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
