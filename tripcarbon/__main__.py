"""Command line: run one job on a delivery folder.

    python -m tripcarbon emissions_report /data/deliveries/2024 --show 20
    python -m tripcarbon fleet_monthly_co2 /data/deliveries/2024 --output /data/reports/monthly

The session takes its settings from the usual Spark configuration
(``spark-submit`` options or ``spark-defaults.conf``); stage tables go
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripcarbon.plans import jobs, patterns, studies
from tripcarbon.session import build_session


def all_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Jobs taking a session and a folder, and nothing else that must be given."""
    out = {}
    for module in (jobs, studies, patterns):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            given = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if given == ["spark", "folder"]:
                out[name] = fn
    return out


def job_names() -> list[str]:
    return sorted(all_jobs())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripcarbon", description="Run a trip-emissions job on a delivery folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding the delivered trip tables and the lookup")
    parser.add_argument("--output", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = build_session("tripcarbon-" + args.job)
    result = all_jobs()[args.job](spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
