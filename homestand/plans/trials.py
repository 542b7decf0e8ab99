"""Train/test trials for decision trees, batched so that multiple trials share each scan."""

import dataclasses
import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from homestand.defaults import SEED
from homestand.frames import (
    aggregate,
    join_group_summary,
    split_into_batches,
    collect_bounded,
    create_literal_df,
    union_tables,
)
from homestand.functions.draws import hash_bucket
from homestand.functions.sql import any_of, string_literal
from homestand.models.classifier import LabelWeights, TreeModels
from homestand.models.training import TrainingSet, TreeSettings, fit_trees
from homestand.models.tree import ROOT, Tree
from homestand.operators.evaluation import classification_scores
from homestand.operators.examples import game_count_expr
from homestand.operators.sampling import WEIGHT_SCHEMES

MAX_TRIALS = 10_000
_TRIALS_PER_SCAN = 64


@dataclass(frozen=True)
class Trial:
    """SQL conditions that select the training and test examples."""

    train: str
    test: str
    settings: TreeSettings = TreeSettings()


def evaluate_models(
    models: TreeModels,
    examples: DataFrame,
    test_sets: Mapping[str, str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Evaluate newly trained models on their test sets: ``n_train``, ``n_test``, confusion counts and metrics."""
    return summarize_predictions(
        models,
        models.predict(examples.filter(any_of(test_sets.values())), test_sets),
        by,
    )


def summarize_predictions(
    models: TreeModels, predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the same output as ``evaluate_models`` from existing test set predictions."""
    train_sizes = [
        dict(model_name=name, n_train=tree.values[ROOT].n_games)
        for name, tree in models.trees.items()
    ]
    return join_group_summary(
        classification_scores(predictions, ["model_name", *by]).withColumnRenamed(
            "n_games", "n_test"
        ),
        create_literal_df(
            predictions.sparkSession, train_sizes, "model_name string, n_train bigint"
        ),
        ["model_name"],
    )


def run_trials(
    examples: DataFrame,
    trials: Mapping[str, Trial],
    trials_per_scan: int = _TRIALS_PER_SCAN,
) -> DataFrame:
    """Return one row of metrics, keyed by ``model_name``, for each trial that has training and test examples."""
    results = []
    for batch in split_into_batches(list(trials.items()), trials_per_scan):
        training_sets = {
            name: TrainingSet(trial.train, trial.settings) for name, trial in batch
        }
        models = fit_trees(examples, training_sets, readable=False)
        results.append(
            evaluate_models(
                models, examples, {name: trial.test for name, trial in batch}
            )
        )
    return union_tables(results)


def walk_forward_backtest(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Evaluate each season after the first with a model trained only on earlier seasons."""
    seasons = sorted(
        row.season
        for row in collect_bounded(
            examples.select("season").distinct(), MAX_TRIALS, "seasons"
        )
    )
    trials = {
        str(season): Trial(f"season < {season}", f"season = {season}", settings)
        for season in seasons[1:]
    }
    return run_trials(examples, trials).selectExpr(
        "INT(model_name) AS season", "* EXCEPT (model_name)"
    )


def run_trial_by_group(examples: DataFrame, column: str, trial: Trial) -> DataFrame:
    """Run a separate trial per value of a string column that has test games and enough training games to split."""
    game_count = game_count_expr(examples)
    group_sizes = aggregate(
        examples.filter(f"{column} <> ''"),
        [column],
        f"sum(IF({trial.train}, {game_count}, 0)) AS n_train",
        f"count_if({trial.test}) AS n_test",
    )
    eligible_groups = group_sizes.filter(
        f"n_train >= {2 * trial.settings.min_games} AND n_test > 0"
    )
    trials = {}
    for value in sorted(
        row[column]
        for row in collect_bounded(eligible_groups, MAX_TRIALS, f"values of {column}")
    ):
        in_group = f"{column} = {string_literal(value)}"
        trials[value] = Trial(
            f"{in_group} AND ({trial.train})",
            f"{in_group} AND ({trial.test})",
            trial.settings,
        )
    return run_trials(examples, trials).withColumnRenamed("model_name", column)


def compare_weight_schemes(examples: DataFrame, trial: Trial) -> DataFrame:
    """Run a trial with each class weighting ``scheme``. ``weight_0`` or ``weight_1`` is NULL for an absent label."""
    settings = {
        scheme: dataclasses.replace(trial.settings, weighting=scheme)
        for scheme in WEIGHT_SCHEMES
    }
    training_sets = {
        scheme: TrainingSet(trial.train, tree_settings)
        for scheme, tree_settings in settings.items()
    }
    models = fit_trees(examples, training_sets, readable=False)
    weights = []
    for scheme, tree in models.trees.items():
        vis_weight, home_weight = settings[scheme].class_weights(
            tree.values[ROOT].n_games, tree.values[ROOT].n_home_wins
        )
        weights.append(
            dict(
                scheme=scheme,
                weight_0=float(vis_weight) or None,
                weight_1=float(home_weight) or None,
            )
        )
    metrics = evaluate_models(models, examples, dict.fromkeys(settings, trial.test))
    return join_group_summary(
        metrics.withColumnRenamed("model_name", "scheme"),
        create_literal_df(
            examples.sparkSession,
            weights,
            "scheme string, weight_0 double, weight_1 double",
        ),
        ["scheme"],
    )


def search_tree_parameters(
    examples: DataFrame,
    max_depths: Sequence[int] = (3, 5, 7),
    min_games: Sequence[int] = (10, 100),
    n_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate a grid of depths and minimum leaf sizes and flag the best; ties go to the simpler tree.

    Folds are hashed on ``game_id``, so duplicates share a fold. Training is greedy, so only the deepest tree is
    fitted and then truncated to each smaller depth. A fold without training games always predicts 0.
    """
    folds_df = examples.selectExpr(
        "*", f"{hash_bucket(n_folds, seed, 'game_id')} AS fold"
    )
    fit_params = {
        f"{min_leaf}/{fold}": (min_leaf, fold)
        for min_leaf, fold in itertools.product(min_games, range(n_folds))
    }
    training_sets = {
        name: TrainingSet(f"fold <> {fold}", TreeSettings(max(max_depths), min_leaf))
        for name, (min_leaf, fold) in fit_params.items()
    }
    deepest_models = fit_trees(folds_df, training_sets, readable=False)

    fallback_tree = Tree({ROOT: LabelWeights(vis_weight=1.0, home_weight=0.0)})
    trees, test_sets = {}, {}
    for depth, (name, (_, fold)) in itertools.product(max_depths, fit_params.items()):
        trees[f"{depth}/{name}"] = deepest_models.trees.get(
            name, fallback_tree
        ).cut_to_depth(depth)
        test_sets[f"{depth}/{name}"] = f"fold = {fold}"
    predictions = dataclasses.replace(deepest_models, trees=trees).predict(
        folds_df, test_sets
    )

    fold_metrics = classification_scores(predictions, ["model_name"]).selectExpr(
        "*",
        "INT(split_part(model_name, '/', 1)) AS max_depth",
        "INT(split_part(model_name, '/', 2)) AS min_games",
    )
    totals = aggregate(
        fold_metrics,
        ["max_depth", "min_games"],
        "sum(n_games) AS n_games",
        "sum(tn + tp) AS n_correct",
    )
    return totals.selectExpr(
        "*",
        "n_correct / n_games AS accuracy",
        "row_number() OVER (ORDER BY n_correct DESC, max_depth, min_games DESC) = 1 AS is_best",
    )
