"""Command-line interface. Master, memory and other Spark settings come from ``spark-submit`` or its defaults."""

import argparse
import inspect
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from homestand.models.training import TreeSettings
from homestand.operators.examples import count_games
from homestand.operators.sampling import SPLIT_METHODS, WEIGHT_SCHEMES
from homestand.plans.ingest import RAW_TEXT_RULES, ReadingRules, SeasonArchive
from homestand.plans.study import EXPERIMENTS, StudyDesign, run_study
from homestand.queries import (
    corrections,
    examples,
    forecasts,
    logs,
    stored_models,
    streams,
    teams,
    tokens,
    training,
)
from homestand.session import session_builder
from homestand.sources.season_files import SeasonFiles, read_season_files
from homestand.sources.storage import write_table

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        logs,
        examples,
        tokens,
        training,
        stored_models,
        forecasts,
        corrections,
        teams,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


class _SeasonFilesAction(argparse.Action):
    """Parse plain paths into a list, or ``SEASON=PATH`` arguments into a mapping of season to paths."""

    def __call__(self, parser, namespace, values, option_string=None):
        matches = [re.fullmatch(r"(-?[0-9]+)=(.+)", value) for value in values]
        files: SeasonFiles = values
        if any(matches):
            if not all(matches):
                parser.error("give a season for every input path or for none")
            files = {}
            for match in matches:
                files.setdefault(int(match[1]), []).append(match[2])
        setattr(namespace, self.dest, files)


def _study(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    design = StudyDesign(
        season=args.season,
        other_seasons=tuple(args.other_seasons),
        reading=RAW_TEXT_RULES if args.raw_text else ReadingRules(),
        tree=TreeSettings(args.max_depth, args.min_games, args.weighting),
        train_share=args.train_share,
        seed=args.seed,
        split_method=args.split_method,
        vocabulary_scope=args.vocabulary_scope,
    )
    report = run_study(spark, args.input, args.output, design, args.experiments)
    return report.orderBy("experiment", "season")


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    archive = SeasonArchive(spark, args.archive)
    archive.load(read_season_files(spark, args.input, args.seasons))
    return count_games(archive.table.read(), ["season", "status"]).orderBy(
        "season", "status"
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = QUERIES[args.name](spark, args.data_dir)
    return write_table(result, args.output) if args.output else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="homestand", description="Predict home wins from season logs."
    )
    subparsers = parser.add_subparsers(required=True)
    input_kwargs = dict(
        nargs="+",
        action=_SeasonFilesAction,
        help="season files or folders, each PATH or SEASON=PATH",
    )

    study = subparsers.add_parser(
        "study", help="train and evaluate trees on season files"
    )
    study.add_argument("input", **input_kwargs)
    study.add_argument("output", help="new folder for the report, rules and models")
    study.add_argument("--season", type=int, default=StudyDesign.season)
    study.add_argument(
        "--other-seasons", type=int, nargs="*", default=StudyDesign.other_seasons
    )
    study.add_argument(
        "--experiments", nargs="+", choices=EXPERIMENTS, default=EXPERIMENTS
    )
    study.add_argument("--max-depth", type=int, default=TreeSettings.max_depth)
    study.add_argument("--min-games", type=int, default=TreeSettings.min_games)
    study.add_argument(
        "--weighting", choices=WEIGHT_SCHEMES, default=TreeSettings.weighting
    )
    study.add_argument("--train-share", type=float, default=StudyDesign.train_share)
    study.add_argument(
        "--split-method", choices=SPLIT_METHODS, default=StudyDesign.split_method
    )
    study.add_argument("--seed", type=int, default=StudyDesign.seed)
    study.add_argument(
        "--vocabulary-scope",
        choices=("train", "all"),
        default=StudyDesign.vocabulary_scope,
    )
    study.add_argument(
        "--raw-text",
        action="store_true",
        help="ignore quotes, keep blanks, compare scores as text",
    )
    study.set_defaults(run=_study)

    ingest = subparsers.add_parser(
        "ingest", help="load season files into an archive, replacing their seasons"
    )
    ingest.add_argument("input", **input_kwargs)
    ingest.add_argument("archive", help="folder of the archive")
    ingest.add_argument(
        "--seasons", type=int, nargs="+", help="load only these seasons"
    )
    ingest.set_defaults(run=_ingest)

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of tables"
    )
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument("--output", help="new folder to write the whole result to")
    query.set_defaults(run=_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    spark = session_builder().getOrCreate()
    args.run(spark, args).show(truncate=False)
