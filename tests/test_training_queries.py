"""Check each model training query against reference models that are fitted and applied separately."""

import math
from collections import Counter

import numpy as np
import pytest

from homestand.defaults import SEED
from homestand.functions.draws import hash_bucket
from homestand.models.boosting import BoostSettings, fit_boosted_trees
from homestand.models.classifier import LabelWeights
from homestand.models.logistic import fit_logistic
from homestand.models.training import TrainingSet, TreeSettings, fit_tree, fit_trees
from homestand.models.tree import Split, Tree
from homestand.operators.examples import union_seasons
from homestand.plans.trials import Trial, run_trials, search_tree_parameters
from homestand.queries import training
from homestand.queries.common import read_examples
from tests import brute_force
from tests.made_up import make_df, random_games, write_tables
from tests.support import assert_rows_equal, read_stored_games

SCHEMA = "label int, tokens array<string>"
POOLED_SEASONS = (2019, 2020)


def build_examples(games, seasons=None):
    filtered_games = (
        game for game in games if seasons is None or game["season"] in seasons
    )
    return list(filter(None, map(brute_force.to_example, filtered_games)))


def fit_and_verify_tree(spark, examples, settings=TreeSettings()):
    tree = fit_tree(make_df(spark, examples, SCHEMA), settings).trees["tree"]
    brute_force.assert_is_greedy_tree(tree, examples, settings)
    return tree


def compute_expected_trial_row(spark, train, test, settings=TreeSettings()):
    return (
        len(train),
        len(test),
        *brute_force.compute_confusion_counts(
            fit_and_verify_tree(spark, train, settings), test
        ),
    )


def select_trial_columns(df, *keys):
    return df.select(*keys, "n_train", "n_test", "tn", "fp", "fn", "tp")


@pytest.fixture(scope="module")
def games(odd_dir):
    return read_stored_games(odd_dir)


def test_fit_tree_returns_nodes_of_greedy_tree(spark, odd_dir, games):
    rows = training.fit_tree(spark, odd_dir).collect()
    tree = Tree(
        {
            row.node
            - 1: LabelWeights(
                1 - row.prediction, row.prediction, row.n_games, row.n_home_wins
            )
            for row in rows
        },
        {
            row.node
            - 1: Split(row.token, row.threshold, 2 * row.node - 1, 2 * row.node)
            for row in rows
            if row.token
        },
    )
    brute_force.assert_is_greedy_tree(tree, build_examples(games), TreeSettings())


def test_unplayed_game_forecasts_match_leaf_values(spark, odd_dir, games):
    tree = fit_and_verify_tree(spark, build_examples(games))
    expected = set()
    for game in games:
        if not game["vis_score"] and not game["home_score"]:
            _, tokens = brute_force.to_example(
                game | dict(vis_score="0", home_score="0")
            )
            leaf = tree.values[brute_force.get_decision_path(tree, tokens)[-1]]
            expected.add(
                (game["game_id"], game["season"], leaf.prediction, leaf.p_home)
            )
    assert len(expected) >= 2
    assert_rows_equal(training.forecast_unplayed_games(spark, odd_dir), expected)


def test_walk_forward_backtest_trains_only_on_earlier_seasons(spark, odd_dir, games):
    expected = [
        (
            season,
            *compute_expected_trial_row(
                spark,
                build_examples(games, range(season)),
                build_examples(games, [season]),
            ),
        )
        for season in (2019, 2020, 2021, 2023)
    ]
    assert_rows_equal(
        select_trial_columns(training.walk_forward_backtest(spark, odd_dir), "season"),
        expected,
    )


def test_fits_one_tree_per_league_with_enough_games(spark, odd_dir, games):
    expected = []
    for league in ("L0", "L1"):
        league_games = [game for game in games if game["home_league"] == league]
        expected.append(
            (
                league,
                *compute_expected_trial_row(
                    spark,
                    build_examples(league_games, POOLED_SEASONS),
                    build_examples(league_games, [2021]),
                ),
            )
        )
    assert_rows_equal(
        select_trial_columns(training.league_trees(spark, odd_dir), "home_league"),
        expected,
    )


def test_fits_one_tree_per_weight_scheme(spark, odd_dir, games):
    train = build_examples(games, POOLED_SEASONS)
    test = build_examples(games, [2021])
    win_rate = sum(label for label, _ in train) / len(train)
    weights = {
        "prevalence": (1 - win_rate, win_rate),
        "balanced": (0.5 / (1 - win_rate), 0.5 / win_rate),
        "none": (1.0, 1.0),
    }
    expected = [
        (
            scheme,
            *pair,
            *compute_expected_trial_row(
                spark, train, test, TreeSettings(weighting=scheme)
            ),
        )
        for scheme, pair in weights.items()
    ]
    result_df = training.weight_scheme_comparison(spark, odd_dir)
    assert_rows_equal(
        select_trial_columns(result_df, "scheme", "weight_0", "weight_1"), expected
    )


def test_trial_results_are_independent_of_trials_per_scan(spark, odd_dir):
    trials = {
        str(year): Trial(f"season = {year}", "season = 2021", TreeSettings(1))
        for year in (1900, 2017, 2019)
    }
    single_scan_rows = run_trials(read_examples(spark, odd_dir), trials).collect()
    assert {row.model_name for row in single_scan_rows} == {"2017", "2019"}
    assert_rows_equal(
        run_trials(read_examples(spark, odd_dir), trials, trials_per_scan=2),
        single_scan_rows,
    )


def test_parameter_search_scores_out_of_fold_predictions(spark, odd_dir):
    folds_df = read_examples(spark, odd_dir).selectExpr(
        "label", "tokens", f"{hash_bucket(3, SEED, 'game_id')} AS fold"
    )
    rows = folds_df.collect()
    grid = [
        (depth, min_games, fold)
        for depth in (3, 5, 7)
        for min_games in (10, 100)
        for fold in range(3)
    ]
    training_sets = {
        str(trial): TrainingSet(f"fold <> {trial[2]}", TreeSettings(*trial[:2]))
        for trial in grid
    }
    trees = fit_trees(folds_df, training_sets).trees
    n_correct = Counter()
    for trial in grid:
        tn, _, _, tp = brute_force.compute_confusion_counts(
            trees[str(trial)], [row[:2] for row in rows if row.fold == trial[2]]
        )
        n_correct[trial[:2]] += tn + tp
    best_params = max(
        n_correct, key=lambda params: (n_correct[params], -params[0], params[1])
    )
    expected = [
        (*params, len(rows), n, n / len(rows), params == best_params)
        for params, n in n_correct.items()
    ]
    assert_rows_equal(training.tree_parameter_search(spark, odd_dir), expected)


def test_fold_with_empty_training_set_predicts_negative_class(spark):
    duplicates_df = make_df(spark, [(7, 0, ["a"])] * 4, f"game_id bigint, {SCHEMA}")
    expected = [(2, 1, 4, 4, 1.0, False), (2, 5, 4, 4, 1.0, True)]
    assert_rows_equal(
        search_tree_parameters(duplicates_df, max_depths=[2], min_games=[1, 5]),
        expected,
    )


def test_logistic_probabilities_match_newton_solver(spark, odd_dir, games):
    train = build_examples(games, POOLED_SEASONS)
    vocabulary = brute_force.vocabulary(train)

    def build_features(tokens):
        return [1, *(tokens.count(token) for token in vocabulary)]

    x = np.array([build_features(tokens) for _, tokens in train])
    y = np.array([label for label, _ in train])
    ridge = np.diag([0] + [0.01] * len(vocabulary))
    weights = np.zeros(x.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )

    test_examples = {
        game["game_id"]: brute_force.to_example(game)
        for game in games
        if game["season"] == 2021
    }
    rows = training.logistic_home_win(spark, odd_dir).collect()
    assert sorted(row.game_id for row in rows) == sorted(
        game_id for game_id, example in test_examples.items() if example
    )
    for row in rows:
        label, tokens = test_examples[row.game_id]
        assert row.p_home == pytest.approx(
            1 / (1 + math.exp(-weights @ build_features(tokens))), abs=0.002
        )
        assert (row.label, row.prediction) == (label, row.p_home > 0.5)


def test_logistic_model_predicts_after_session_uses_observation(spark):
    pooled_df, observation = union_seasons([make_df(spark, [(1, ["a"])], SCHEMA)])
    assert len(pooled_df.collect()) == observation.get["n_games"]
    examples_df = make_df(spark, [(1, ["a"]), (0, ["b"])] * 5, SCHEMA).repartition(2)
    assert_rows_equal(
        fit_logistic(examples_df).predict(examples_df).select("label", "prediction"),
        [(1, 1), (0, 0)] * 5,
    )


def test_fit_logistic_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        fit_logistic(
            make_df(spark, build_examples(random_games(60, seed=23)), SCHEMA),
            max_iterations=2,
        )


@pytest.mark.parametrize("fit", [fit_logistic, fit_boosted_trees])
def test_degenerate_training_sets(spark, fit):
    assert fit(make_df(spark, [(1, ["a"]), (1, ["b"])], SCHEMA)) is None
    no_tokens_df = make_df(spark, [(1, []), (1, []), (1, []), (0, [])], SCHEMA)
    assert [
        row.p_home for row in fit(no_tokens_df).predict(no_tokens_df).collect()
    ] == pytest.approx([0.75] * 4)


def test_boosted_trees_match_numpy_reference(spark):
    examples = build_examples(random_games(150, seed=21))
    labels = np.array([label for label, _ in examples])
    vocabulary = brute_force.vocabulary(examples, 60)
    counts = [
        np.array([tokens.count(token) for _, tokens in examples])
        for token in vocabulary
    ]
    split_masks = [column >= k for column in counts for k in range(1, 5)]

    def build_leaf_masks(node_mask, residuals, depth):
        splits = [
            (node_mask & mask, node_mask & ~mask)
            for mask in split_masks
            if 10 <= (node_mask & mask).sum() <= node_mask.sum() - 10
        ]
        if depth == 0 or not splits or np.ptp(residuals[node_mask]) == 0:
            return [node_mask]
        best_split = max(
            splits,
            key=lambda split: sum(
                residuals[child].sum() ** 2 / child.sum() for child in split
            ),
        )
        return [
            leaf
            for child in best_split
            for leaf in build_leaf_masks(child, residuals, depth - 1)
        ]

    log_odds = np.full(len(labels), math.log(labels.mean() / (1 - labels.mean())))
    for _ in range(4):
        residuals = labels - 1 / (1 + np.exp(-log_odds))
        for leaf in build_leaf_masks(np.full(len(labels), True), residuals, 2):
            log_odds[leaf] += 0.25 * 4 * residuals[leaf].sum() / (leaf.sum() + 20)

    settings = BoostSettings(n_trees=4, max_depth=2)
    examples_df = make_df(spark, examples, SCHEMA)
    probabilities = [
        row.p_home
        for row in fit_boosted_trees(examples_df, settings, vocabulary_size=60)
        .predict(examples_df)
        .collect()
    ]
    assert probabilities == pytest.approx(1 / (1 + np.exp(-log_odds)), abs=1e-5)


def test_boosting_is_at_least_as_accurate_as_single_tree_on_later_season(
    spark, tmp_path
):
    games = random_games(900, seed=22, dirt=0.02)
    test = build_examples(games, [2021])
    tree = fit_tree(
        make_df(spark, build_examples(games, POOLED_SEASONS), SCHEMA),
        TreeSettings(weighting="none"),
    ).trees["tree"]
    tn, _, _, tp = brute_force.compute_confusion_counts(tree, test)

    duplicates = [game for game in games if game["season"] == 2021][:20]
    rows = training.boosted_home_win(
        spark, write_tables(tmp_path, games=games + duplicates)
    ).collect()
    assert len(rows) == len(test)
    assert all(
        0 < row.p_home < 1 and row.prediction == (row.p_home > 0.5) for row in rows
    )
    accuracy = sum(row.prediction == row.label for row in rows) / len(rows)
    assert accuracy >= max((tn + tp) / len(test) - 0.01, 0.8)
