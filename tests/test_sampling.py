import math
from collections import Counter

import pytest

from homestand.operators.sampling import (
    class_priors,
    class_weights,
    split_train_test_with_duplicates,
    split_train_test,
)
from homestand.queries import examples as queries
from tests.made_up import make_df
from tests.support import assert_rows_equal, run_duckdb_query


def test_split_depends_only_on_seed_and_game_id(spark):
    games_df = spark.range(5000).toDF("game_id")
    splits = dict(split_train_test(games_df).collect())
    assert abs(Counter(splits.values())["train"] - 3500) < 2 * math.sqrt(5000)
    shuffled_subset_df = games_df.filter("game_id > 4000").repartition(7)
    assert (
        dict(split_train_test(shuffled_subset_df).collect()).items() <= splits.items()
    )
    assert dict(split_train_test(games_df, seed=1).collect()) != splits


def test_random_split_is_reproducible_on_same_input(spark):
    games_df = spark.range(5000).selectExpr("0 AS game_id")
    first, second = (
        split_train_test(games_df, 0.2, method="random").collect() for _ in range(2)
    )
    assert first == second
    assert abs(sum(row.split == "train" for row in first) - 1000) < 2 * math.sqrt(5000)


def test_split_query_preserves_rows_and_assigns_duplicates_to_same_split(
    spark, odd_dir
):
    rows = queries.split_train_test(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        run_duckdb_query("SELECT game_id, season FROM games", odd_dir),
    )
    assert len({(row.game_id, row.split) for row in rows}) == len(
        {row.game_id for row in rows}
    )
    assert {row.split for row in rows} == {"train", "test"}


def test_split_preserves_train_fraction_with_null_ids_and_hot_key(spark):
    rows = [(None, i % 2, [f"t{i}"]) for i in range(1000)] + [("hot", 1, ["t"])] * 1000
    examples_df = make_df(
        spark, rows, "game_id string, label int, tokens array<string>"
    )
    split_rows = split_train_test_with_duplicates(examples_df).collect()
    assert sum(row.copies for row in split_rows) == 2000
    assert abs(
        sum(row.copies for row in split_rows if row.split == "train") - 1400
    ) < 2 * math.sqrt(1000)
    assert_rows_equal(
        split_train_test_with_duplicates(examples_df.repartition(5)), split_rows
    )


def test_split_is_proportional_for_any_duplicate_count(spark):
    counts_df = spark.range(400).selectExpr(
        "id", "explode(array(1, 2, 4, 5, 1000)) AS times"
    )
    duplicates_df = counts_df.selectExpr("*", "explode(sequence(1, times))")
    examples_df = duplicates_df.selectExpr(
        "STRING(id) AS game_id", "array(STRING(times)) AS tokens"
    )
    split_rows = split_train_test_with_duplicates(examples_df).collect()
    for n_copies in (1, 2, 4, 5, 1000):
        group_rows = [row for row in split_rows if row.tokens == [str(n_copies)]]
        train_counts = [row.copies for row in group_rows if row.split == "train"]
        assert sum(row.copies for row in group_rows) == 400 * n_copies
        assert all(abs(n - 0.7 * n_copies) < 1 for n in train_counts)
        assert abs(sum(train_counts) - 280 * n_copies) < 1.5 * math.sqrt(400)
    assert_rows_equal(
        split_train_test_with_duplicates(examples_df.repartition(5)), split_rows
    )


def test_class_priors_include_labels_with_zero_count(spark):
    labelled_df = make_df(
        spark,
        [(2020, 1), (2021, 1), (2021, 0), (2021, 0), (2021, 0)],
        "season int, label int",
    )
    expected = [
        (2020, 0, 0, 0.0),
        (2020, 1, 1, 1.0),
        (2021, 0, 3, 0.75),
        (2021, 1, 1, 0.25),
    ]
    assert_rows_equal(class_priors(labelled_df, ["season"]), expected)


def test_class_weights_for_each_scheme(spark):
    labelled_df = make_df(spark, [(1, 25), (0, 15)], "label int, copies bigint")
    schemes = {"own": "prevalence", "even": "balanced", "flat": "none"}
    assert_rows_equal(
        class_weights(labelled_df, schemes),
        [(1, 25, 0.625, 0.8, 1.0), (0, 15, 0.375, 4 / 3, 1.0)],
    )
    assert_rows_equal(
        class_weights(labelled_df.filter("label = 1"), schemes),
        [(1, 25, 1.0, 0.5, 1.0)],
    )


@pytest.mark.parametrize("options", [dict(train_share=1.5), dict(method="coin")])
def test_split_rejects_invalid_options(spark, options):
    with pytest.raises(ValueError):
        split_train_test(spark.range(1).toDF("game_id"), **options)
