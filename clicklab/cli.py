"""Command-line entry point: run one job over a folder of raw tables.

    spark-submit clicklab/cli.py ab_test_report --root s3a://shop-landing/raw \\
        --out s3a://shop-marts/readouts/ab_test_report

The result is written as Parquet to ``--out`` (replacing a previous result there) or
shown on the console. Jobs that persist tables on the way (staging, clean events,
marts) write them under ``--work`` when given, else under the session's checkpoint
folder.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clicklab.plans import activity, cleaning, marts, quality, readouts, regression, staging
from clicklab.sources import write_parquet

# Modules whose public functions of (spark, root, ...) are jobs.
_MODULES = (activity, cleaning, marts, quality, readouts, regression, staging)
# Keyword through which each writing job accepts its output folder.
_WORK_ARGS = ("out_root", "out")


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "root"], ["spark", "csv_path"]):
                found[name] = fn
    return found


def run(spark: SparkSession, job: str, root: str, out: str | None = None,
        work: str | None = None, show: int = 20) -> DataFrame:
    fn = jobs()[job]
    kwargs = {}
    if work:
        params = inspect.signature(fn).parameters
        for arg in _WORK_ARGS:
            if arg in params:
                kwargs[arg] = work
                break
    result = fn(spark, root, **kwargs)
    if out:
        write_parquet(result, out)
    else:
        result.show(show, truncate=False)
    return result


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("--root", required=True,
                        help="folder holding <table>.parquet raw tables (for ingest_event_log_csv: "
                             "the folder of CSV files)")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--work", help="folder for the tables a job writes on the way")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"clicklab-{args.job}").getOrCreate()
    run(spark, args.job, args.root, args.out, args.work)


if __name__ == "__main__":
    main()
