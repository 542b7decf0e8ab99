import itertools
from collections import Counter

import pytest

from homestand.operators import sketches
from homestand.queries import forecasts, tokens
from tests import brute_force
from tests.support import sample_dir, run_duckdb_query, read_stored_games


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else sample_dir("sf0.01")


def tokens_by_season(data_dir):
    season_tokens = {}
    for game in read_stored_games(data_dir):
        if example := brute_force.to_example(game):
            season_tokens.setdefault(game["season"], []).extend(example[1])
    return dict(sorted(season_tokens.items()))


def test_approx_vocabulary_size_is_within_tolerance(spark, data_dir):
    rows = sorted(tokens.approx_vocabulary_size(spark, data_dir).collect())
    pooled = set()
    for row, (season, season_tokens) in zip(
        rows, tokens_by_season(data_dir).items(), strict=True
    ):
        pooled |= set(season_tokens)
        assert (row.season, row.n_occurrences) == (season, len(season_tokens))
        assert (row.season_tokens, row.pooled_tokens) == pytest.approx(
            (len(set(season_tokens)), len(pooled)), rel=0.03
        )


def assert_frequent_token_bounds(rows, counts):
    total = counts.total()
    assert {token for token, n in counts.items() if n >= total / 1000} <= {
        row.token for row in rows
    }
    for row in rows:
        assert row.n_occurrences == total and counts[row.token] >= total / 2000
        assert abs(row.approx_count - counts[row.token]) <= total / 4000


def test_finds_frequent_tokens(spark, data_dir):
    counts = Counter(itertools.chain(*tokens_by_season(data_dir).values()))
    assert_frequent_token_bounds(
        tokens.approx_frequent_tokens(spark, data_dir).collect(), counts
    )


@pytest.mark.parametrize("n_partitions", [2, 100])
def test_finds_frequent_tokens_when_cardinality_exceeds_sketch_capacity(
    spark, n_partitions
):
    ids_df = spark.range(150_000, numPartitions=n_partitions)
    tokens_df = ids_df.selectExpr(
        "array('rare' || id, 'step' || INT(sqrt(id))) AS tokens"
    )
    counts = Counter(
        token for n in range(150_000) for token in (f"rare{n}", f"step{int(n**0.5)}")
    )
    assert_frequent_token_bounds(
        sketches.approx_frequent_tokens(tokens_df).collect(), counts
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    monthly_rows = run_duckdb_query(
        """SELECT run_name, date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE, list(p_home)
        FROM (SELECT DISTINCT * FROM forecasts) WHERE p_home BETWEEN 0 AND 1 GROUP BY 1, 2""",
        data_dir,
    )
    probabilities = {(run, month): values for run, month, values in monthly_rows}
    rows = forecasts.approx_probability_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, pct) for key in probabilities for pct in (5, 25, 50, 75, 95)
    )
    for row in rows:
        values = probabilities[row.run_name, row.scored_month]
        assert row.n_forecasts == len(values) and row.p_home in values
        assert 100 * sum(value <= row.p_home for value in values) >= (
            row.pct - 1
        ) * len(values)
        assert 100 * sum(value < row.p_home for value in values) <= (row.pct + 1) * len(
            values
        )
