"""CLI entry point for the recurring jobs: ``python -m cargolink INPUT_FOLDER OUTPUT_FOLDER``."""

import argparse
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cargolink import (
    Inputs,
    Rules,
    SchemaError,
    run_export,
    run_matching,
    session_builder,
)
from cargolink.plans.matching import TIERS
from cargolink.publishing.job import OUTPUT_TABLES
from cargolink.rules import DEFAULT_RULES


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job once and print a summary of its output."""
    parser = _parser()
    options = parser.parse_args(argv)
    spark = spark or session_builder().getOrCreate()
    try:
        inputs = Inputs.from_folder(spark, options.input_folder).check()
    except (SchemaError, AnalysisException) as error:
        parser.exit(1, f"cargolink: {error}\n")
    if options.backdate:
        inputs = inputs.known_before(options.run_time)
    (_match if options.job == "match" else _publish)(inputs, options)


def _publish(inputs: Inputs, options: argparse.Namespace) -> None:
    rules = Rules(repeat_quarantine=not options.quarantine_once)
    views = dict(zip(OUTPUT_TABLES, options.views))
    outputs = run_export(
        inputs.spark, inputs, options.output_folder, options.run_time, rules, views
    )
    for name in OUTPUT_TABLES:
        print(f"{name}: {outputs.read(name).count()} rows")


def _match(inputs: Inputs, options: argparse.Namespace) -> None:
    tier_limits = {f"{tier}_days": getattr(options, f"{tier}_days") for tier in TIERS}
    rules = Rules(cascade_commodities=tuple(options.classes), **tier_limits)
    outcomes = run_matching(inputs.spark, inputs, options.output_folder, rules)
    for outcome, file_count in sorted(outcomes.groupBy("outcome").count().collect()):
        print(f"{outcome}: {file_count} files")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cargolink", description="Reconcile export bills with ship movements."
    )
    parser.add_argument(
        "input_folder", help="holds the twelve input tables as <name>.parquet"
    )
    parser.add_argument("output_folder", help="holds the tables that the jobs maintain")
    parser.add_argument(
        "--job",
        choices=["publish", "match"],
        default="publish",
        help="publish the shipments (default), or match bills to departures by place",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO time of the run, in UTC unless it has a zone (default: now)",
    )
    parser.add_argument(
        "--backdate",
        action="store_true",
        help="use only the rows dated before the run time",
    )

    publish_group = parser.add_argument_group("publish")
    publish_group.add_argument(
        "--quarantine-once",
        action="store_true",
        help="skip rows that are quarantined already",
    )
    publish_group.add_argument(
        "--views",
        nargs=len(OUTPUT_TABLES),
        default=(),
        metavar=tuple(name.upper() for name in OUTPUT_TABLES),
        help="catalog names under which to offer the output tables",
    )

    match_group = parser.add_argument_group("match")
    match_group.add_argument(
        "--classes",
        nargs="+",
        default=DEFAULT_RULES.cascade_commodities,
        help="commodity classes",
    )
    for tier in TIERS:
        match_group.add_argument(
            f"--{tier}-days",
            type=int,
            default=getattr(DEFAULT_RULES, f"{tier}_days"),
            help=f"the widest gap accepted by {tier} (default: %(default)s)",
        )
    return parser


if __name__ == "__main__":
    main()
