import itertools

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from homestand.models import growth, store, tallies
from homestand.models.boosting import BoostSettings, fit_boosted_trees
from homestand.models.inspection import prune_trees, rule_coverage, tree_rules
from homestand.models.store import load_models, save_models
from homestand.models.training import TrainingSet, TreeSettings, fit_tree, fit_trees
from homestand.models.tree import ROOT
from homestand.operators.sampling import class_weights
from homestand.operators.vectors import Vectorizer
from homestand.operators.vocabulary import fit_vocabulary
from homestand.queries import stored_models
from tests import brute_force
from tests.made_up import MODEL_VOCAB, make_df, random_games, write_tables
from tests.support import assert_rows_equal, read_stored_games

SCHEMA = "label int, tokens array<string>"
EXAMPLES = list(
    filter(None, map(brute_force.to_example, random_games(260, seed=11, dirt=0.03)))
)


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, EXAMPLES, SCHEMA)


@pytest.fixture(scope="module")
def models(examples):
    return fit_tree(examples)


@pytest.fixture(params=["tallied afresh", "subtracted"])
def either_way(request, monkeypatch):
    """Run a test on both training paths: direct aggregation (small tables) and sibling subtraction (large tables)."""
    if request.param == "subtracted":
        monkeypatch.setattr(growth, "MIN_GAMES_TO_STORE_LEVELS", 0)


def test_every_node_uses_an_optimal_split(models):
    assert models.trees["tree"].depth == 5
    brute_force.assert_is_greedy_tree(models.trees["tree"], EXAMPLES, TreeSettings())


def test_tree_is_independent_of_partitioning(examples, models):
    assert fit_tree(examples.repartition(5)).trees == models.trees


def test_sibling_subtraction_produces_identical_trees(examples, models, monkeypatch):
    boost_settings = BoostSettings(n_trees=3, max_depth=3)
    boosted_model = fit_boosted_trees(examples, boost_settings)
    monkeypatch.setattr(growth, "MIN_GAMES_TO_STORE_LEVELS", 0)
    assert fit_tree(examples).trees == models.trees
    assert fit_boosted_trees(examples, boost_settings) == boosted_model


def test_predictions_match_mllib_decision_tree(examples, models):
    vectors_df = class_weights(Vectorizer(fit_vocabulary(examples)).transform(examples))
    classifier = DecisionTreeClassifier(
        featuresCol="vector", weightCol="weight", minInstancesPerNode=10
    )
    expected_df = (
        classifier.fit(vectors_df)
        .transform(vectors_df)
        .selectExpr("tokens", "INT(prediction)")
    )
    assert_rows_equal(
        models.predict(examples).select("tokens", "prediction"), expected_df.collect()
    )


def test_jointly_trained_models_use_their_own_rows_and_settings(examples, either_way):
    night_games = [example for example in EXAMPLES if "N" in example[1]]
    cases = {
        "balanced": (TrainingSet(settings=TreeSettings(3, 10, "balanced")), EXAMPLES),
        "coarse": (TrainingSet(settings=TreeSettings(4, 45, "none")), EXAMPLES),
        "night's": (
            TrainingSet("array_contains(tokens, 'N')", TreeSettings(2, 1)),
            night_games,
        ),
        "leaf": (TrainingSet(settings=TreeSettings(0)), EXAMPLES),
    }
    training_sets = {
        name: training_set for name, (training_set, _) in cases.items()
    } | {"void": TrainingSet("false")}
    trees = fit_trees(examples, training_sets).trees
    assert list(trees) == list(cases)
    for name, (training_set, rows) in cases.items():
        brute_force.assert_is_greedy_tree(trees[name], rows, training_set.settings)


@pytest.mark.parametrize("max_broadcast", [10**6, 0])
def test_splits_stay_within_each_models_vocabulary(
    examples, monkeypatch, max_broadcast, either_way
):
    monkeypatch.setattr(tallies, "MAX_BROADCAST_TOKENS", max_broadcast)
    settings = TreeSettings(max_depth=2)
    day_filter = "array_contains(tokens, 'D')"
    day_games = [example for example in EXAMPLES if "D" in example[1]]
    training_sets = {
        "all": TrainingSet(settings=settings),
        "day": TrainingSet(day_filter, settings),
        "mixed": TrainingSet(settings=settings, vocabulary_where=day_filter),
    }
    trees = fit_trees(examples, training_sets, vocabulary_size=20).trees
    rows_by_model = {
        "all": (EXAMPLES, EXAMPLES),
        "day": (day_games, day_games),
        "mixed": (EXAMPLES, day_games),
    }
    for name, (train_rows, vocab_rows) in rows_by_model.items():
        brute_force.assert_is_greedy_tree(
            trees[name], train_rows, settings, brute_force.vocabulary(vocab_rows, 20)
        )


def test_vocabularies_are_not_broadcast_at_any_tree_level(
    examples, monkeypatch, capsys
):
    original_best_splits = growth._best_splits

    def best_splits_with_explain(token_counts_df, level):
        token_counts_df.explain()
        return original_best_splits(token_counts_df, level)

    monkeypatch.setattr(growth, "_best_splits", best_splits_with_explain)
    training_sets = {
        time: TrainingSet(
            f"array_contains(tokens, '{time}')", TreeSettings(max_depth=2)
        )
        for time in "DN"
    }
    fit_trees(examples, training_sets, vocabulary_size=20, readable=False)
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") == 2 and "BroadcastExchange" not in plans


def test_splits_on_token_count_and_weights_rows_by_copies(spark):
    rows = [(1, ["p", "q", "p"], 10), (0, ["q", "p"], 30), (0, [], 5)]
    tree = fit_tree(make_df(spark, rows, f"{SCHEMA}, copies bigint")).trees["tree"]
    assert [(split.token, split.threshold) for split in tree.splits.values()] == [
        ("p", 1.5)
    ]
    assert tree.values[ROOT].n_games == 45


def test_zero_gain_prevents_split_and_tie_predicts_visitor(spark):
    rows = [
        (label, [token], 7 if label else 21)
        for label, token in itertools.product((0, 1), "abc")
    ]
    tree = fit_tree(
        make_df(spark, rows, f"{SCHEMA}, copies bigint"),
        TreeSettings(weighting="balanced"),
    ).trees["tree"]
    assert (tree.splits, tree.values[ROOT].prediction, tree.values[ROOT].p_home) == (
        {},
        0,
        0.5,
    )


def test_prevalence_weights_favour_majority_class(spark):
    rows = [(1, ["xH"], 16), (0, ["xH"], 4), (1, ["yH"], 9), (0, ["yH"], 11)]
    examples = make_df(spark, rows, f"{SCHEMA}, copies bigint")
    training_sets = {
        name: TrainingSet(settings=TreeSettings(weighting=name))
        for name in ("prevalence", "balanced", "none")
    }
    predictions_df = fit_trees(examples, training_sets, readable=False).predict(
        make_df(spark, [(0, ["unseen", "yH"])], SCHEMA)
    )
    assert dict(predictions_df.select("model_name", "prediction").collect()) == {
        "prevalence": 1,
        "balanced": 0,
        "none": 0,
    }


def test_unreadable_model_predicts_identically_but_rejects_rule_extraction(
    spark, examples, models
):
    unreadable_models = fit_trees(examples, {"tree": TrainingSet()}, readable=False)
    assert_rows_equal(
        unreadable_models.predict(examples), models.predict(examples).collect()
    )
    with pytest.raises(ValueError, match="readable=False"):
        tree_rules(spark, unreadable_models)


def test_each_rule_selects_exactly_the_games_in_its_leaf(spark, examples, models):
    def matches(tokens, condition):
        token, comparison, count = condition.rsplit(" ", 2)
        return (tokens.count(token) > int(count)) == (comparison == ">")

    rules = tree_rules(spark, models).collect()
    assert_rows_equal(rule_coverage(models, examples), rules)
    for row in rules:
        labels = [
            label
            for label, tokens in EXAMPLES
            if all(matches(tokens, part) for part in row.rule.split(" AND "))
        ]
        assert (row.n_games, row.n_home_wins) == (len(labels), sum(labels))


def test_save_and_load_preserve_predictions_and_vocabulary(
    spark, examples, models, tmp_path
):
    save_models(spark, models, str(tmp_path))
    loaded = load_models(spark, str(tmp_path))
    assert_rows_equal(loaded.predict(examples), models.predict(examples).collect())
    assert_rows_equal(
        loaded.vocabulary(),
        [("tree", *entry) for entry in enumerate(brute_force.vocabulary(EXAMPLES))],
    )


def test_load_models_validates_tokens_and_node_limit(
    spark, odd_dir, tmp_path, monkeypatch
):
    with pytest.raises(ValueError, match="'deep' has no token 0"):
        load_models(spark, write_tables(tmp_path, model_vocab=MODEL_VOCAB[1:]))
    monkeypatch.setattr(store, "MAX_NODES", 4)
    assert list(load_models(spark, odd_dir, ["stump", "leaf"]).trees) == [
        "leaf",
        "stump",
    ]
    with pytest.raises(ValueError, match="at most 4 tree nodes"):
        load_models(spark, odd_dir)


def test_pruning_finds_the_smallest_tree_with_the_fewest_errors(spark, odd_dir):
    rows = list(filter(None, map(brute_force.to_example, read_stored_games(odd_dir))))

    def get_misclassified_paths(tree):
        paths = [
            (label, brute_force.get_decision_path(tree, tokens))
            for label, tokens in rows
        ]
        return [
            path for label, path in paths if label != tree.values[path[-1]].prediction
        ]

    expected = []
    for name, tree in load_models(spark, odd_dir).trees.items():
        prune_sets = (
            set(nodes)
            for n in range(len(tree.splits) + 1)
            for nodes in itertools.combinations(tree.splits, n)
        )
        best_tree = min(
            map(tree.cut_at, prune_sets),
            key=lambda pruned: (
                len(get_misclassified_paths(pruned)),
                len(pruned.values),
            ),
        )
        for node, node_value in best_tree.values.items():
            n_games = sum(
                node in brute_force.get_decision_path(best_tree, tokens)
                for _, tokens in rows
            )
            n_errors = sum(node in path for path in get_misclassified_paths(best_tree))
            expected.append(
                (
                    name,
                    node,
                    node not in best_tree.splits,
                    node_value.prediction,
                    n_games,
                    n_errors,
                )
            )
    assert_rows_equal(stored_models.prune_stored_trees(spark, odd_dir), expected)


def test_pruning_is_idempotent(examples, models):
    pruned_models, _ = prune_trees(models, examples)
    assert (
        1 < len(pruned_models.trees["tree"].values) < len(models.trees["tree"].values)
    )
    assert prune_trees(pruned_models, examples)[0].trees == pruned_models.trees


@pytest.mark.parametrize(
    "options", [dict(max_depth=31), dict(min_games=0), dict(weighting="heavy")]
)
def test_rejects_invalid_settings(options):
    with pytest.raises(ValueError):
        TreeSettings(**options)
