from collections import Counter

import pytest
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.linalg import Vectors

from homestand.operators import vectors
from homestand.operators.vectors import Vectorizer
from homestand.operators.vocabulary import fit_vocabularies, fit_vocabulary
from tests import brute_force
from tests.made_up import make_df, random_games
from tests.support import assert_rows_equal

SCHEMA = "label int, tokens array<string>"
EXAMPLES = list(
    filter(None, map(brute_force.to_example, random_games(120, seed=7, dirt=0.1)))
)


def collect_ordered_tokens(vocabulary_df):
    rows = sorted(vocabulary_df.select("token_idx", "token").collect())
    assert [row.token_idx for row in rows] == list(range(len(rows)))
    return [row.token for row in rows]


@pytest.mark.parametrize("size, partitions", [(1, 1), (57, 3), (150, 7), (10_000, 2)])
def test_size_limit_keeps_most_frequent_tokens_in_order(spark, size, partitions):
    vocabulary_df = fit_vocabulary(
        make_df(spark, EXAMPLES, SCHEMA).repartition(partitions), size
    )
    assert collect_ordered_tokens(vocabulary_df) == brute_force.vocabulary(
        EXAMPLES, size
    )


def test_size_limit_breaks_many_ties_in_code_point_order(spark):
    # In UTF-16 order the emoji would come before the full-width letter.
    tokens = ["ｚ", *(f"😀{number}" for number in range(3000))]
    assert (
        collect_ordered_tokens(fit_vocabulary(make_df(spark, [(1, tokens)], SCHEMA), 5))
        == sorted(tokens)[:5]
    )


def test_overlapping_sets_each_get_their_own_vocabulary(spark):
    rows = [(number, tokens) for number, (_, tokens) in enumerate(EXAMPLES)]
    limits = [*range(70), 5]
    conditions = [f"number < {limit}" for limit in limits]
    vocabularies_df = fit_vocabularies(
        make_df(spark, rows, "number int, tokens array<string>"), conditions, size=9
    )
    expected = [
        (index, token_idx, token)
        for index, limit in enumerate(limits)
        for token_idx, token in enumerate(brute_force.vocabulary(EXAMPLES[:limit], 9))
    ]
    assert_rows_equal(
        vocabularies_df.select("vocabulary", "token_idx", "token"), expected
    )


def test_vector_counts_match_mllib_count_vectorizer(spark):
    examples = make_df(spark, EXAMPLES, SCHEMA)
    vocabulary_df = fit_vocabulary(examples)
    mllib_model = CountVectorizer(inputCol="tokens", outputCol="theirs").fit(examples)
    tokens_by_column = {
        "vector": collect_ordered_tokens(vocabulary_df),
        "theirs": mllib_model.vocabulary,
    }
    for row in mllib_model.transform(
        Vectorizer(vocabulary_df).transform(examples)
    ).collect():
        for column, tokens in tokens_by_column.items():
            assert {
                tokens[idx]: n
                for idx, n in zip(row[column].indices, row[column].values)
            } == Counter(row.tokens)


def test_unknown_tokens_are_dropped_and_long_tokens_match_exactly(spark):
    long_token = "rain " * 5000
    vectorizer = Vectorizer(
        make_df(spark, [(long_token, 1), ("a", 0)], "token string, token_idx int")
    )
    examples = make_df(
        spark,
        [(0, [long_token, "a", "z", "a"]), (1, [long_token + "!"]), (2, [])],
        SCHEMA,
    )
    features_df = vectorizer.describe(examples).select("label", "features", "n_unseen")
    assert_rows_equal(features_df, [(0, "0:2 1:1", 1), (1, "", 1), (2, "", 0)])
    assert vectorizer.transform(examples).first().vector == Vectors.sparse(
        2, {0: 2, 1: 1}
    )


def test_rejects_vocabulary_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(vectors, "MAX_VECTOR_SIZE", 2)
    with pytest.raises(ValueError, match="at most 2 tokens"):
        Vectorizer(spark.range(5).selectExpr("STRING(id) AS token", "id AS token_idx"))
