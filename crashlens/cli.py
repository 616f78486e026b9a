"""Command line: run one report, or all eight, from a configuration folder.

    spark-submit -m crashlens.cli --job analytics1 --config_folder /path/to/conf
    python -m crashlens.cli --job all --config_folder /path/to/conf [--resume]

The folder holds ``config.json`` (see :mod:`crashlens.plans.pipeline`).  The
session is named after the configuration's ``app_name``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from crashlens.plans import pipeline
from crashlens.session import apply_scale_settings


def parse_arguments(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Run collision reports.")
    parser.add_argument("--job", required=True, help="analytics1 ... analytics8, or 'all'")
    parser.add_argument("--config_folder", required=True, help="folder holding config.json")
    parser.add_argument("--resume", action="store_true", help="keep report folders a previous run finished")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_arguments(argv)
    config = pipeline.load_config(args.config_folder)
    builder = apply_scale_settings(SparkSession.builder).appName(config.get("app_name", "crashlens"))
    spark = builder.getOrCreate()
    if args.job.strip().lower() == "all":
        result = pipeline.run_reports(spark, config, resume=args.resume)
    else:
        result = pipeline.run_named_report(spark, args.job, args.config_folder)
    for row in result.collect():
        print(", ".join(f"{k}={v}" for k, v in row.asDict().items()))


if __name__ == "__main__":
    main()
