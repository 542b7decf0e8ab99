"""Measure the association between individual tokens and game outcomes."""

from pyspark.sql import DataFrame

from homestand.defaults import MIN_GAMES
from homestand.frames import aggregate, join_group_summary
from homestand.operators.examples import game_count_expr
from homestand.operators.vocabulary import (
    explode_occurrences,
    explode_tokens,
    sort_bags,
)


def _game_and_win_count_exprs(examples: DataFrame, prefix: str) -> list[str]:
    copies = game_count_expr(examples)
    return [
        f"sum({copies}) AS {prefix}_games",
        f"sum({copies} * label) AS {prefix}_home_wins",
    ]


def token_win_rates(examples: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Compute the per-season home win rate of games containing each token, and its lift over the season's rate."""
    game_tokens = explode_tokens(
        examples.selectExpr("* EXCEPT (tokens)", "array_distinct(tokens) AS tokens")
    )
    token_counts = aggregate(
        game_tokens, ["season", "token"], *_game_and_win_count_exprs(examples, "n")
    )
    season_totals = aggregate(
        examples, ["season"], *_game_and_win_count_exprs(examples, "all")
    )
    return join_group_summary(
        token_counts.filter(f"n_games >= {min_games:d}"), season_totals, ["season"]
    ).selectExpr(
        *token_counts.columns,
        "n_home_wins / n_games AS win_rate",
        "try_divide(n_home_wins / n_games, all_home_wins / all_games) AS lift",
    )


def _class_weight_exprs(n_games: str, n_home_wins: str) -> tuple[str, str]:
    """Return SQL expressions for the prevalence-weighted counts of labels 0 and 1, up to a common factor."""
    return (
        f"(({n_games} - {n_home_wins}) * CAST(all_games - all_home_wins AS DOUBLE))",
        f"({n_home_wins} * CAST(all_home_wins AS DOUBLE))",
    )


def root_split_candidates(examples: DataFrame, min_games: int = MIN_GAMES) -> DataFrame:
    """Return every candidate root split of a prevalence-weighted decision tree, with its resulting Gini impurity.

    Each candidate separates the games that contain ``token`` at least ``min_count`` times from the rest.
    """
    occurrences = explode_occurrences(sort_bags(examples)).withColumnRenamed(
        "occurrence", "min_count"
    )
    candidates = aggregate(
        occurrences, ["token", "min_count"], *_game_and_win_count_exprs(examples, "n")
    )
    totals = aggregate(examples, [], *_game_and_win_count_exprs(examples, "all"))

    child_weights = [
        _class_weight_exprs("n_games", "n_home_wins"),
        _class_weight_exprs("(all_games - n_games)", "(all_home_wins - n_home_wins)"),
    ]
    weighted_gini = " + ".join(
        f"2 * {vis} * {home} / ({vis} + {home})" for vis, home in child_weights
    )
    total_weight = " + ".join(_class_weight_exprs("all_games", "all_home_wins"))
    return (
        join_group_summary(candidates, totals)
        .filter(f"least(n_games, all_games - n_games) >= {max(min_games, 1):d}")
        .selectExpr(
            *candidates.columns, f"({weighted_gini}) / ({total_weight}) AS impurity"
        )
    )
