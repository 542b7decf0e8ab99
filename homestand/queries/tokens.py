"""Queries on tokens: vocabularies, vectors, drift and the predictive power of individual tokens."""

from pyspark.sql import DataFrame, SparkSession

from homestand.layout import GAME_LOG
from homestand.operators import drift, sketches, token_stats, vocabulary
from homestand.operators.cleaning import clean_games, deduplicate_games
from homestand.operators.examples import assemble_tokens, to_examples
from homestand.operators.vectors import Vectorizer
from homestand.queries.common import (
    ATTRIBUTES_SQL,
    EXAMPLES_CTE,
    IN_MAIN_SEASON,
    IN_POOLED_SEASONS,
    JOINED_TOKENS,
    read_examples,
)
from homestand.sources.tables import read_table

# terms: the term frequency of each token in each scorable row.
_TERMS_CTE = f"""{EXAMPLES_CTE},
terms AS (
    SELECT row_no, season, label, token, count(*) AS n
    FROM (SELECT row_no, season, label, unnest(tokens) AS token FROM examples) GROUP BY ALL
)"""

# vectors: sparse count vectors for the rows with at least one token in the ``vocabulary`` table.
_VECTORS_CTE = """
vectors AS (
    SELECT row_no, string_agg(token_idx || ':' || n, ' ' ORDER BY token_idx) AS features, sum(n) AS n_seen
    FROM terms JOIN vocabulary USING (token) GROUP BY row_no
)"""


def _vocabulary_sql(predicate: str = "true") -> str:
    return f"""
    SELECT token, (row_number() OVER (ORDER BY sum(n) DESC, token) - 1)::INT AS token_idx,
        sum(n)::BIGINT AS term_count, count(*) AS doc_count
    FROM terms WHERE {predicate} GROUP BY token QUALIFY token_idx < 262144"""


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tokens in the scorable games, indexed by descending frequency."""
    ranked = vocabulary.rank_tokens(
        vocabulary.count_tokens(read_examples(spark, data_dir))
    )
    return ranked.select("token", "token_idx", "term_count", "doc_count")


FIT_VOCABULARY_SQL = f"WITH {_TERMS_CTE} {_vocabulary_sql()}"


def vectorize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a vocabulary on all scorable games and encode each game as a token count vector."""
    examples = read_examples(spark, data_dir)
    vectorizer = Vectorizer(vocabulary.fit_vocabulary(examples))
    return vectorizer.describe(examples).selectExpr(
        "game_id", "label", f"{vectorizer.size} AS vector_size", "features"
    )


VECTORIZE_TOKENS_SQL = f"""
WITH {_TERMS_CTE}, vocabulary AS ({_vocabulary_sql()}), {_VECTORS_CTE}
SELECT game_id, label, (SELECT count(*) FROM vocabulary)::INT AS vector_size, coalesce(features, '') AS features
FROM examples LEFT JOIN vectors USING (row_no)"""


def vectorize_other_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 2021 vocabulary to games from all other seasons and count their out-of-vocabulary tokens."""
    examples = read_examples(spark, data_dir)
    vectorizer = Vectorizer(vocabulary.fit_vocabulary(examples.filter(IN_MAIN_SEASON)))
    encoded = vectorizer.describe(examples.filter(f"NOT {IN_MAIN_SEASON}"))
    return encoded.select("game_id", "season", "label", "features", "n_unseen")


VECTORIZE_OTHER_SEASON_SQL = f"""
WITH {_TERMS_CTE}, vocabulary AS ({_vocabulary_sql("season = 2021")}), {_VECTORS_CTE}
SELECT game_id, season, label, coalesce(features, '') AS features,
    (len(tokens) - coalesce(n_seen, 0))::INT AS n_unseen
FROM examples LEFT JOIN vectors USING (row_no) WHERE season <> 2021"""


def preview_examples(
    spark: SparkSession, data_dir: str, n_games: int = 10
) -> DataFrame:
    """Return the first ``n_games`` games of the pooled training set by ID, with their tokens and vectors."""
    pooled = read_table(spark, data_dir, "games").filter(IN_POOLED_SEASONS)
    ids = [
        row.game_id
        for row in clean_games(pooled)
        .select("game_id")
        .distinct()
        .orderBy("game_id")
        .take(n_games)
    ]
    preview = to_examples(pooled.filter(pooled["game_id"].isin(ids))).select(
        "game_id", "season", "label", "tokens"
    )
    vectorizer = Vectorizer(
        vocabulary.fit_vocabulary(
            read_examples(spark, data_dir).filter(IN_POOLED_SEASONS)
        )
    )
    return vectorizer.describe(deduplicate_games(preview)).selectExpr(
        "game_id", "season", "label", JOINED_TOKENS, "features"
    )


PREVIEW_EXAMPLES_SQL = f"""
WITH {_TERMS_CTE}, vocabulary AS ({_vocabulary_sql("season IN (2019, 2020)")}), {_VECTORS_CTE}
SELECT DISTINCT game_id, season, label, coalesce(array_to_string(tokens, '|'), '') AS tokens,
    coalesce(features, '') AS features
FROM examples LEFT JOIN vectors USING (row_no) WHERE season IN (2019, 2020) ORDER BY game_id LIMIT 10"""


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-vocabulary tokens and games with no known tokens, per stored vocabulary and season."""
    tokenized_games = assemble_tokens(read_table(spark, data_dir, "games", spread=True))
    return drift.vocabulary_coverage(
        tokenized_games, read_table(spark, data_dir, "model_vocab")
    )


VOCABULARY_COVERAGE_SQL = f"""
WITH {EXAMPLES_CTE},
per_model AS (
    SELECT row_no, season, tokens, unnest((SELECT list(DISTINCT model_name) FROM model_vocab)) AS model_name
    FROM bags
),
looked_up AS (
    SELECT * FROM (SELECT row_no, season, model_name, unnest(list_append(tokens, NULL)) AS token FROM per_model)
    LEFT JOIN model_vocab USING (model_name, token)
)
SELECT model_name, season, count(DISTINCT row_no) AS n_games, count(token) AS n_tokens,
    count(token) FILTER (token_idx IS NULL) AS n_unseen,
    count(DISTINCT token) FILTER (token_idx IS NULL) AS n_distinct_unseen,
    n_unseen / nullif(n_tokens, 0) AS unseen_share,
    n_games - count(DISTINCT row_no) FILTER (token_idx IS NOT NULL) AS n_blind_games
FROM looked_up GROUP BY model_name, season"""


def vocabulary_index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare token indices to show how the pooled model would misinterpret vectors from the 2021 vocabulary."""
    examples = read_examples(spark, data_dir)
    return drift.vocabulary_index_drift(
        single=vocabulary.fit_vocabulary(examples.filter(IN_MAIN_SEASON)),
        pooled=vocabulary.fit_vocabulary(examples.filter(IN_POOLED_SEASONS)),
    )


VOCABULARY_INDEX_DRIFT_SQL = f"""
WITH {_TERMS_CTE},
single AS ({_vocabulary_sql("season = 2021")}),
pooled AS ({_vocabulary_sql("season IN (2019, 2020)")})
SELECT coalesce(single.token, pooled.token) AS token, single.token_idx AS single_idx,
    pooled.token_idx AS pooled_idx, misread.token AS read_as
FROM single FULL JOIN pooled ON single.token = pooled.token
LEFT JOIN pooled AS misread ON misread.token_idx = single.token_idx"""


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each attribute's value distribution between consecutive seasons."""
    return drift.attribute_drift(read_table(spark, data_dir, "games", spread=True))


ATTRIBUTE_DRIFT_SQL = f"""
WITH cells AS (
    SELECT season, unnest({GAME_LOG.attribute_names}) AS attribute, unnest([{ATTRIBUTES_SQL}]) AS raw FROM games
),
shares AS (
    SELECT season, attribute, coalesce(raw, '') AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY season, attribute) AS share
    FROM cells GROUP BY 1, 2, 3
),
steps AS (
    SELECT season, lag(season) OVER (ORDER BY season) AS prev_season
    FROM games GROUP BY season QUALIFY prev_season IS NOT NULL
),
later AS (SELECT steps.*, attribute, value, share AS p FROM steps JOIN shares USING (season)),
earlier AS (SELECT steps.*, attribute, value, share AS q FROM steps JOIN shares ON shares.season = prev_season)
SELECT season, attribute, prev_season, sum(abs(coalesce(p, 0) - coalesce(q, 0))) / 2 AS distance,
    count(*) FILTER (q IS NULL AND value <> '') AS n_new, count(*) FILTER (p IS NULL AND value <> '') AS n_gone
FROM later FULL JOIN earlier USING (season, prev_season, attribute, value) GROUP BY 1, 2, 3"""


def token_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate per season and token."""
    return token_stats.token_win_rates(read_examples(spark, data_dir))


TOKEN_WIN_RATES_SQL = f"""
WITH {_TERMS_CTE}, seasons AS (SELECT season, avg(label) AS base_rate FROM examples GROUP BY season)
SELECT season, token, count(*) AS n_games, sum(label)::BIGINT AS n_home_wins, avg(label) AS win_rate,
    avg(label) / nullif(any_value(base_rate), 0) AS lift
FROM terms JOIN seasons USING (season) GROUP BY season, token HAVING count(*) >= 10"""


def root_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate root split for the weighted tree, with its resulting impurity."""
    return token_stats.root_split_candidates(read_examples(spark, data_dir))


ROOT_SPLIT_CANDIDATES_SQL = f"""
WITH {_TERMS_CTE},
holders AS (
    SELECT token, min_count::INT AS min_count, count(*) AS n_games, sum(label)::BIGINT AS n_home_wins,
        (SELECT count(*) FROM examples) AS n, (SELECT sum(label) FROM examples) AS wins
    FROM (SELECT token, label, unnest(generate_series(1, n)) AS min_count FROM terms) GROUP BY 1, 2
),
weighed AS (
    SELECT *, n_home_wins * wins / n AS home_in, (wins - n_home_wins) * wins / n AS home_out,
        home_in + (n_games - n_home_wins) * (n - wins) / n AS weight_in,
        home_out + (n - wins - n_games + n_home_wins) * (n - wins) / n AS weight_out
    FROM holders WHERE n_games >= 10 AND n - n_games >= 10
)
SELECT token, min_count, n_games, n_home_wins,
    (2 * home_in * (1 - home_in / weight_in) + 2 * home_out * (1 - home_out / weight_out))
        / (weight_in + weight_out) AS impurity
FROM weighed"""


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-season and cumulative distinct token counts, to see when the vocabulary limit will be reached."""
    return sketches.approx_vocabulary_size(read_examples(spark, data_dir))


def approx_frequent_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tokens that make up at least 0.1% of all occurrences, without counting rare tokens."""
    return sketches.approx_frequent_tokens(read_examples(spark, data_dir))
