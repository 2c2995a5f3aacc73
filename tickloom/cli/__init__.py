"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import SparkSession

from tickloom.cli import batch_commands, model_commands, stream_commands
from tickloom.session import build_session
from tickloom.streaming.progress import ProgressLog


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Market data jobs on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit or the settings name",
    )
    parser.add_argument(
        "--progress-log",
        help="folder for Spark's figures on every micro-batch of the job's streams",
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for module in (stream_commands, batch_commands, model_commands):
        module.commands.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a Spark session if none is given."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = spark or build_session(options.master)
    with (
        ProgressLog(spark, options.progress_log).listening()
        if options.progress_log
        else nullcontext()
    ):
        options.run(spark, options)
