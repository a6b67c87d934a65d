"""Command-line interface: ``python -m riskloom <command> ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.columns import standardize_names
from riskloom.config import DEFAULT_CONFIG, FeatureConfig
from riskloom.functions.temporal import DAY_SECONDS
from riskloom.operators.cleaning import clean
from riskloom.operators.merging import merge_unique
from riskloom.operators.sampling import sample_exactly
from riskloom.plans import analysis, batch, classifier, exploration
from riskloom.plans.model import FeatureModel
from riskloom.session import build_session
from riskloom.sources import files
from riskloom.sources.csv_tables import read_csv
from riskloom.sources.scratch import ScratchFolder, materialize_columnar
from riskloom.sources.tables import write_parquet


def run_batch(spark: SparkSession, arguments: Namespace) -> None:
    """Turn a folder of four raw CSV tables into feature tables, a fitted model and reports."""
    config = _load_config(spark, arguments)
    batch.run_batch(
        spark, arguments.input, arguments.output, config, fall_back=arguments.fall_back
    )


def transform(spark: SparkSession, arguments: Namespace) -> None:
    """Build the selected features of a table of new transactions with a saved model."""
    model = FeatureModel.load(spark, arguments.model)
    identity_df = (
        clean(_read_table(spark, arguments.identity)) if arguments.identity else None
    )
    merged_df = materialize_columnar(
        merge_unique(clean(_read_table(spark, arguments.input)), identity_df)
    )
    write_parquet(model.transform(merged_df), arguments.output)


def explore(spark: SparkSession, arguments: Namespace) -> None:
    """Profile one table."""
    df = _read_table(spark, arguments.input)
    if arguments.sample:
        df = sample_exactly(df, arguments.sample)
    if arguments.sample or _is_csv(arguments.input):
        df = materialize_columnar(df)
    exploration.explore(df, arguments.output)


def analyze(spark: SparkSession, arguments: Namespace) -> None:
    """Analyse the engineered tables in the output folder of a batch run."""
    train_df, test_df, _ = batch.load_engineered(spark, arguments.input)
    analysis.analyze(train_df, test_df, arguments.output, arguments.sample).show(
        truncate=False, vertical=True
    )


def classify(spark: SparkSession, arguments: Namespace) -> None:
    """Train a classifier on the cleaned tables in the output folder of a batch run, and score its test split."""
    train_df, test_df = batch.load_cleaned(spark, arguments.input)
    holdout_start = arguments.holdout_day * DAY_SECONDS
    result = classifier.train_and_score(
        train_df,
        test_df,
        holdout_start,
        arguments.output,
        _load_config(spark, arguments),
    )
    write_parquet(result.test, f"{arguments.output}/test_scores")


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(memory=arguments.memory)
    with ScratchFolder(spark):
        arguments.run(spark, arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="riskloom",
        description="Tables whose path ends in .csv are CSV, all others Parquet.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.add_argument("input")
        command.add_argument("output")
        command.add_argument(
            "--memory", default="4g", help="heap size when not started by spark-submit"
        )
        command.set_defaults(run=handler)
        return command

    command = add_command("batch", run_batch)
    command.add_argument("--settings", help="JSON file with fields of FeatureConfig")
    command.add_argument(
        "--fall-back",
        action="store_true",
        help="if fitting fails, save the aligned inputs instead",
    )

    command = add_command("transform", transform)
    command.add_argument("--model", required=True, help="folder of the saved model")
    command.add_argument("--identity", help="table of device records")

    command = add_command("explore", explore)
    command.add_argument(
        "--sample", type=int, help="profile this many random rows instead of all"
    )

    command = add_command("analyze", analyze)
    command.add_argument(
        "--sample",
        type=int,
        help="rank features on this many random rows instead of all",
    )

    command = add_command("classify", classify)
    command.add_argument("--settings", help="JSON file with fields of FeatureConfig")
    command.add_argument(
        "--holdout-day",
        type=int,
        required=True,
        help="first day that is held out for checking",
    )
    return parser


def _load_config(spark: SparkSession, arguments: Namespace) -> FeatureConfig:
    return (
        FeatureConfig.from_dict(files.read_json(spark, arguments.settings))
        if arguments.settings
        else DEFAULT_CONFIG
    )


def _is_csv(path: str) -> bool:
    return path.rstrip("/").endswith(".csv")


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    return standardize_names(
        read_csv(spark, path) if _is_csv(path) else spark.read.parquet(path)
    )
