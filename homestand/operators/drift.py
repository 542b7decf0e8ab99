"""Measure token drift between seasons and its effect on a frozen vocabulary."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.frames import (
    MAX_BROADCAST_BYTES,
    aggregate,
    join_group_summary,
    split_into_batches,
    estimate_broadcast_bytes,
    collect_bounded,
    salted_join,
    union_tables,
)
from homestand.functions.sql import array_literal
from homestand.layout import GAME_LOG, Layout

_MAX_MODELS = 10_000
_MODELS_PER_SCAN = 63


def attribute_drift(games: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """Compare each attribute's value distribution with the previous season's.

    ``distance`` is the total variation distance between the two distributions, treating missing values as a
    separate category. ``n_new`` and ``n_gone`` count the non-missing values that appear and disappear.
    """
    seasons = aggregate(
        games, ["season"], "CAST(count(*) AS DOUBLE) AS n_rows"
    ).selectExpr(
        "*",
        "lag(season) OVER (ORDER BY season) AS prev_season",
        "lag(n_rows) OVER (ORDER BY season) AS prev_rows",
        "lead(season) OVER (ORDER BY season) AS next_season",
    )
    value_exprs = ", ".join(f"coalesce({name}, '')" for name in layout.attribute_names)
    values = games.selectExpr(
        "season", f"posexplode(array({value_exprs})) AS (place, value)"
    )
    counts = aggregate(values, ["season", "place", "value"], "count(*) AS n")

    # Emit each count twice: as the current count for its own season and as the baseline for the next season.
    stacked_counts = join_group_summary(counts, seasons, ["season"]).selectExpr(
        "place",
        "value",
        "stack(2, season, n, 0L, next_season, 0L, n) AS (season, now, before)",
    )
    paired_counts = aggregate(
        stacked_counts,
        ["season", "place", "value"],
        "sum(now) AS now",
        "sum(before) AS before",
    )
    drift = aggregate(
        join_group_summary(
            paired_counts, seasons.filter("prev_season IS NOT NULL"), ["season"]
        ),
        ["season", "place", "prev_season"],
        "least(1D, sum(abs(now * prev_rows - before * n_rows)) / max(2 * n_rows * prev_rows)) AS distance",
        "count_if(before = 0 AND value <> '') AS n_new",
        "count_if(now = 0 AND value <> '') AS n_gone",
    )
    attribute_expr = (
        f"{array_literal(layout.attribute_names, 'string')}[place] AS attribute"
    )
    return drift.selectExpr("season", attribute_expr, "* EXCEPT (season, place)")


def vocabulary_index_drift(single: DataFrame, pooled: DataFrame) -> DataFrame:
    """Compare each token's index in two vocabularies.

    ``read_as`` is the token that a model trained on the ``pooled`` vocabulary would interpret it as, given
    vectors encoded with the ``single`` vocabulary.
    """
    indices = single.selectExpr("token", "token_idx AS single_idx").join(
        pooled.selectExpr("token", "token_idx AS pooled_idx"), "token", "full"
    )
    # Give tokens missing from ``single`` distinct negative join keys to avoid skew on NULL.
    keyed = indices.selectExpr(
        "*", "coalesce(single_idx, -1 - pooled_idx) AS token_idx"
    )
    # Force a sort-merge join: the planner would broadcast based on row count alone, but tokens can be long.
    tokens_by_index = pooled.selectExpr("token_idx", "token AS read_as").hint("merge")
    return keyed.join(tokens_by_index, "token_idx", "left").drop("token_idx")


def vocabulary_coverage(bags: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Compute out-of-vocabulary statistics for each model and season.

    ``bags`` has ``game_id``, ``season`` and ``tokens``; ``vocabularies`` has ``model_name`` and ``token``.
    ``n_blind_games`` counts games with no in-vocabulary token. Each scan of ``bags`` covers up to 63 models.
    """
    sizes = aggregate(
        vocabularies, ["model_name"], f"{estimate_broadcast_bytes('token')} AS n_bytes"
    )
    bytes_by_model = dict(collect_bounded(sizes, _MAX_MODELS, "models"))
    return union_tables(
        [
            _compute_coverage(
                bags,
                vocabularies,
                model_names,
                sum(bytes_by_model[name] for name in model_names),
            )
            for model_names in split_into_batches(
                sorted(bytes_by_model), _MODELS_PER_SCAN
            )
        ]
    )


def _compute_coverage(
    bags: DataFrame, vocabularies: DataFrame, model_names: Sequence[str], n_bytes: int
) -> DataFrame:
    models_expr = array_literal(model_names, "string")
    indexed = vocabularies.selectExpr(
        "token", f"INT(array_position({models_expr}, model_name)) - 1 AS model"
    )
    token_bitmasks = aggregate(
        indexed.filter("model >= 0"),
        ["token"],
        "bit_or(shiftleft(1L, model)) AS known_to",
    )
    occurrences = bags.selectExpr(
        "season", "game_id", "posexplode_outer(tokens) AS (place, token)"
    )
    if n_bytes <= MAX_BROADCAST_BYTES:
        joined = occurrences.join(F.broadcast(token_bitmasks), "token", "left")
    else:
        joined = salted_join(occurrences, token_bitmasks, ["token"], "game_id", "left")
    token_and_game_counts = joined.groupingSets(
        [["season", "token"], ["season", "game_id"]], "season", "token", "game_id"
    ).agg(
        F.expr("coalesce(bit_or(known_to), 0) AS known_to"),
        F.expr("IF(token IS NULL, 0, count(*)) AS n_tokens"),
        F.expr(
            "IF(grouping(token) = 1, count_if(coalesce(place, 0) = 0), 0) AS n_games"
        ),
    )
    counts_by_bitmask = aggregate(
        token_and_game_counts,
        ["season", "known_to"],
        "sum(n_games) AS games",
        "sum(n_tokens) AS tokens",
        "count(token) AS distinct_tokens",
    )
    is_unseen = "(1 - getbit(known_to, model))"
    return aggregate(
        counts_by_bitmask.selectExpr(
            "*", f"posexplode({models_expr}) AS (model, model_name)"
        ),
        ["model_name", "season"],
        "sum(games) AS n_games",
        "sum(tokens) AS n_tokens",
        f"sum({is_unseen} * tokens) AS n_unseen",
        f"sum({is_unseen} * distinct_tokens) AS n_distinct_unseen",
        f"try_divide(sum({is_unseen} * tokens), sum(tokens)) AS unseen_share",
        f"sum({is_unseen} * games) AS n_blind_games",
    )
