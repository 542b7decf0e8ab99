"""A study of how well a decision tree predicts home wins, within a season and across seasons.

It has three experiments:

* ``holdout`` trains on part of the main season and tests on the rest of it;
* ``backtest`` tests the holdout model on each of the other seasons, encoded with that model's vocabulary;
* ``pooled`` trains on all the other seasons together and tests on the whole main season.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from homestand.defaults import MAIN_SEASON, OTHER_SEASONS, SEED, TRAIN_FRACTION
from homestand.frames import (
    join_group_summary,
    create_literal_df,
    persisted,
    union_tables,
)
from homestand.functions.metrics import CONFUSION_CELLS, METRIC_FORMULAS
from homestand.functions.sql import any_of
from homestand.models.classifier import TreeModels
from homestand.models.inspection import tree_rules
from homestand.models.store import save_models
from homestand.models.training import TrainingSet, TreeSettings, fit_trees
from homestand.operators.sampling import SPLIT_METHODS, split_train_test_with_duplicates
from homestand.operators.vectors import Vectorizer
from homestand.plans.ingest import EXAMPLE_SCHEMA, ExampleTable, ReadingRules
from homestand.plans.trials import summarize_predictions
from homestand.sources.season_files import SeasonFiles, read_season_files
from homestand.sources.storage import HadoopFileSystem, write_table

EXPERIMENTS = ("holdout", "backtest", "pooled")

_PREVIEW_ROWS = 10


@dataclass(frozen=True)
class StudyDesign:
    """Study configuration: the seasons and the ingestion, split and training settings.

    ``vocabulary_scope`` controls whether the holdout model's vocabulary is fitted on its ``"train"`` games or on
    ``"all"`` games of the main season. For ``split_method`` see ``split_train_test_with_duplicates``.
    """

    season: int = MAIN_SEASON
    other_seasons: tuple[int, ...] = OTHER_SEASONS
    reading: ReadingRules = ReadingRules()
    tree: TreeSettings = TreeSettings()
    train_share: float = TRAIN_FRACTION
    seed: int = SEED
    split_method: str = "hash"
    vocabulary_scope: str = "train"

    def __post_init__(self):
        if self.season in self.other_seasons or len(set(self.other_seasons)) < len(
            self.other_seasons
        ):
            raise ValueError("a study may name each season only once")
        if self.split_method not in SPLIT_METHODS:
            raise ValueError(
                f"split_method must be one of {SPLIT_METHODS}, not {self.split_method!r}"
            )
        if self.vocabulary_scope not in ("train", "all"):
            raise ValueError(
                f"vocabulary_scope must be 'train' or 'all', not {self.vocabulary_scope!r}"
            )


def run_study(
    spark: SparkSession,
    files: SeasonFiles,
    output_dir: str,
    design: StudyDesign = StudyDesign(),
    experiments: Collection[str] = EXPERIMENTS,
    keep_models: bool = True,
) -> DataFrame:
    """Run experiments on a directory of season files, or on explicit per-season paths, and return the report.

    The report has one row per experiment and test season that has both training and test games. The files
    are parsed once, and both models are trained in the same passes. ``output_dir`` must be new, and will contain:

    * ``examples``: the labelled, tokenized examples and the quarantined lines;
    * ``cleaning``: each season's line count before and after cleaning;
    * ``rules``: one decision rule per tree leaf, using token names;
    * ``models`` and ``previews``, if ``keep_models`` is set: the saved models, and ten games per season
      encoded with each model's vocabulary;
    * ``report``, which is written last.
    """
    if not experiments or not set(experiments) <= set(EXPERIMENTS):
        raise ValueError(
            f"experiments must be some of {EXPERIMENTS}, not {experiments!r}"
        )
    if HadoopFileSystem(spark, output_dir).exists(f"{output_dir}/examples"):
        raise FileExistsError(
            f"{output_dir} holds an earlier study; give each run a new folder"
        )
    other_seasons = () if set(experiments) == {"holdout"} else design.other_seasons
    seasons = [design.season, *other_seasons]

    lines = read_season_files(spark, files, seasons)
    table = ExampleTable.build(lines, f"{output_dir}/examples", design.reading)
    cleaning_counts = write_table(table.cleaning_counts(), f"{output_dir}/cleaning")

    stored_df = table.examples()
    main_df = stored_df.filter(f"season = {design.season}")
    with persisted(
        split_train_test_with_duplicates(
            main_df, design.train_share, design.seed, design.split_method
        )
    ) as main_df:
        unsplit_df = stored_df.selectExpr("*", "'other' AS split", "1L AS copies")
        examples = union_tables(
            [
                main_df,
                *(unsplit_df.filter(f"season = {season}") for season in other_seasons),
            ]
        )
        training_sets, test_sets = _build_train_test_sets(design, experiments)
        models = fit_trees(examples, training_sets)

        tree_rules(spark, models).write.parquet(f"{output_dir}/rules")
        if keep_models:
            save_models(spark, models, f"{output_dir}/models")
            _build_previews(models, stored_df, seasons).write.parquet(
                f"{output_dir}/previews"
            )

        predictions = [
            models.predict(main_df.filter(any_of(test_sets.values())), test_sets)
        ]
        if "backtest" in experiments and "holdout" in models.trees:
            predictions.append(
                models.only("holdout").encode_and_predict(
                    examples.filter("split = 'other'")
                )
            )
        metrics = summarize_predictions(
            models, union_tables(predictions), by=["season"]
        )
        report = join_group_summary(
            metrics.drop("n_home_wins"), cleaning_counts, ["season"]
        ).selectExpr(
            f"IF(season = {design.season}, model_name, 'backtest') AS experiment",
            *cleaning_counts.columns,
            "n_train",
            "n_test",
            *CONFUSION_CELLS,
            *METRIC_FORMULAS,
        )
        return write_table(report, f"{output_dir}/report")


def _build_train_test_sets(
    design: StudyDesign, experiments: Collection[str]
) -> tuple[dict[str, TrainingSet], dict[str, str]]:
    """Return the training sets and main-season test filters that the experiments need, keyed by model name."""
    training_sets, test_sets = {}, {}
    if {"holdout", "backtest"} & set(experiments):
        vocabulary_filter = (
            "split <> 'other'" if design.vocabulary_scope == "all" else None
        )
        training_sets["holdout"] = TrainingSet(
            "split = 'train'", design.tree, vocabulary_where=vocabulary_filter
        )
    if "holdout" in experiments:
        test_sets["holdout"] = "split = 'test'"
    if "pooled" in experiments:
        training_sets["pooled"] = TrainingSet("split = 'other'", design.tree)
        test_sets["pooled"] = "split <> 'other'"
    return training_sets, test_sets


def _build_previews(
    models: TreeModels, examples: DataFrame, seasons: Sequence[int]
) -> DataFrame:
    spark = examples.sparkSession
    sort_keys = F.asc_nulls_last("game_id"), "tokens", "label"
    samples = [
        examples.filter(f"season = {season}").orderBy(*sort_keys).limit(_PREVIEW_ROWS)
        for season in seasons
    ]
    sample_df = create_literal_df(
        spark,
        map(Row.asDict, union_tables(samples).collect()),
        f"season int, {EXAMPLE_SCHEMA}",
    )
    previews = [
        create_literal_df(
            spark,
            [],
            f"model_name string, season int, {EXAMPLE_SCHEMA}, features string",
        )
    ]
    for name in models.trees:
        vectorizer = Vectorizer(models.vocabulary().filter(f"model_name = '{name}'"))
        previews.append(
            vectorizer.describe(sample_df).selectExpr("*", f"'{name}' AS model_name")
        )
    return union_tables(previews)
