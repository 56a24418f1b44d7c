"""Run one job from the command line and write its result as Parquet.

    python -m tracescope list
    python -m tracescope <job> <root> <out> [--conf key=value ...]

``root`` holds the stored tables (``<table>.parquet``); ``out`` must not
exist yet.  Jobs are the ``<job>_query`` functions of the plan, ingest and
streaming modules.
"""

from __future__ import annotations

import argparse
import importlib
import sys

MODULES = [
    "tracescope.plans.logbook",
    "tracescope.plans.profiling",
    "tracescope.plans.quality",
    "tracescope.plans.machines",
    "tracescope.plans.attributes",
    "tracescope.plans.jobs",
    "tracescope.plans.tasks",
    "tracescope.plans.constraints",
    "tracescope.plans.usage",
    "tracescope.plans.reports",
    "tracescope.plans.approx",
    "tracescope.plans.graph",
    "tracescope.plans.models",
    "tracescope.plans.backlog",
    "tracescope.plans.consolidation",
    "tracescope.plans.contention",
    "tracescope.plans.coverage",
    "tracescope.plans.forecast",
    "tracescope.plans.ship_names",
    "tracescope.plans.voyages",
    "tracescope.ingest.logbook",
    "tracescope.sources.trace_export",
    "tracescope.streaming.trace_streams",
]


def jobs() -> dict:
    found = {}
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_query") and not attr.startswith("_"):
                found[attr[: -len("_query")]] = getattr(mod, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tracescope")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("out", nargs="?", help="Parquet output folder (must not exist)")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root or not args.out:
        parser.error(f"unknown job or missing root/out; try 'list' ({len(available)} jobs)")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"tracescope-{args.job}")
    for kv in args.conf:
        key, _, value = kv.partition("=")
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    available[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
