"""Tests that boosting on packed blocks matches row-based boosting."""

import random

import pytest

from homestand.models import blocks, boosting, growth
from homestand.models.boosting import BoostSettings, fit_boosted_trees
from tests.made_up import make_df

SETTINGS = BoostSettings(n_trees=2, max_depth=3)


@pytest.fixture(scope="module")
def examples(spark):
    """Build training examples with repeated, out-of-vocabulary and missing tokens, and ties between ``a`` and ``twin``."""
    rng = random.Random(5)
    rows = [(1, None, 3), (0, [], 2), (None, ["a"], 1), (1, ["c"] * 40, 1)]
    for _ in range(200):
        tokens = rng.choices("aabbbccdefghijkl", k=6)
        label = int(
            rng.random() < 0.1 + 0.5 * (tokens.count("b") > 1) + 0.35 * ("a" in tokens)
        )
        rows.append((label, tokens + ["twin"] * tokens.count("a"), rng.randint(1, 3)))
    return make_df(spark, rows, "label int, tokens array<string>, copies bigint")


@pytest.fixture(scope="module")
def grown_on_rows(examples):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "MAX_CELLS", 0)
        return fit_boosted_trees(examples, SETTINGS, vocabulary_size=9)


@pytest.mark.parametrize("min_games_to_store", [0, 10**6])
def test_block_training_matches_row_training_without_fallback(
    examples, grown_on_rows, monkeypatch, min_games_to_store
):
    monkeypatch.setattr(growth, "MIN_GAMES_TO_STORE_LEVELS", min_games_to_store)
    monkeypatch.setattr(blocks, "GAMES_PER_BLOCK", 60)
    monkeypatch.delattr(boosting, "grow_trees")
    model = fit_boosted_trees(examples, SETTINGS, vocabulary_size=9)
    assert model == grown_on_rows
    assert any(split.threshold > 1 for split in model.trees[0].splits.values())
