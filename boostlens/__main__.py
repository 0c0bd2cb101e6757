"""Command line for the nightly runs: ``python -m boostlens <command> ...``.

    build      rebuild every mart from the raw tables into a folder
    test       run the 49 declared data tests over the newest finished build, or over marts
               built for the test; store violations, exit 1 on a failure
    freshness  report the age of each activity log, exit 1 on an error level

The session comes from the environment (``spark-submit`` settings or defaults); set
``spark.checkpoint.dir`` to a folder the cluster shares.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark import SparkConf
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from . import jobs, session
from .operators.quality import DataQualityError, assert_quality
from .plans import build, quality_marts
from .plans.models import Models


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m boostlens")
    sub = p.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="rebuild every mart")
    b.add_argument("--root", required=True, help="folder of raw tables")
    b.add_argument("--out", required=True, help="folder of the marts")
    b.add_argument("--as-of", type=dt.datetime.fromisoformat, help="build time")
    t = sub.add_parser("test", help="run the declared data tests")
    tested = t.add_mutually_exclusive_group(required=True)
    tested.add_argument("--marts", help="folder of finished builds")
    tested.add_argument("--root", help="folder of raw tables to build marts from")
    t.add_argument("--out", required=True, help="folder for violations and new marts")
    f = sub.add_parser("freshness", help="age of each activity log")
    f.add_argument("--root", required=True)
    f.add_argument("--as-of", type=dt.datetime.fromisoformat, default=None)
    return p


def _session(name: str) -> SparkSession:
    """A session with the recommended settings, except where the caller's own say otherwise."""
    given = {key for key, _ in SparkConf().getAll()}
    builder = SparkSession.builder.appName(name)
    for key, value in session.recommended_conf().items():
        if key not in given:
            builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = _session(f"boostlens-{args.command}")
    session.checkpoint_root(spark)
    if args.command == "build":
        build.nightly_mart_build(spark, args.root, args.out, args.as_of)
        return 0
    if args.command == "test":
        counted = {}
        if args.marts:
            folder = build.latest_marts(spark, args.marts)
            marts = {name: spark.read.parquet(f"{folder}/{name}") for name in build.MARTS}
        else:
            marts = build.build_marts(spark, Models(spark, args.root), f"{args.out}/marts",
                                      rules=quality_marts.ALL_RULES, failures=counted)
        report = quality_marts.run_tests(spark, marts, failures_path=f"{args.out}/failures", known=counted)
        report.show(len(quality_marts.ALL_RULES), truncate=False)
        try:
            assert_quality(report)
        except DataQualityError as err:
            print(err, file=sys.stderr)
            return 1
        return 0
    report = jobs.source_freshness(spark, args.root, args.as_of or dt.datetime.now())
    report.show(truncate=False)
    return 1 if report.where(F.col("status") == "error").limit(1).count() else 0


if __name__ == "__main__":
    sys.exit(main())
