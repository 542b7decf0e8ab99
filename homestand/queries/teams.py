"""Queries on team win-loss records."""

from pyspark.sql import DataFrame, SparkSession

from homestand.operators import teams
from homestand.queries.common import LABEL_SQL
from homestand.sources.tables import read_table

_APPEARANCES_CTE = f"""
played AS (
    SELECT DISTINCT game_id, season, game_date, home_team, vis_team, {LABEL_SQL} AS label,
        try_cast(home_score AS INT) AS home_runs, try_cast(vis_score AS INT) AS vis_runs
    FROM games WHERE label IS NOT NULL AND nullif(home_team, '') <> nullif(vis_team, '')
),
appearances AS (
    SELECT season, game_date, home_team AS team, vis_team AS opponent, true AS at_home,
        home_runs > vis_runs AS won, home_runs = vis_runs AS tied
    FROM played
    UNION ALL
    SELECT season, game_date, vis_team, home_team, false, vis_runs > home_runs, home_runs = vis_runs FROM played
)"""


def team_side_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's home and away record per season."""
    return teams.team_side_records(read_table(spark, data_dir, "games"))


TEAM_SIDE_RECORDS_SQL = f"""
WITH {_APPEARANCES_CTE}
SELECT season, team, count(*) FILTER (at_home) AS home_games, count(*) FILTER (at_home AND won) AS home_wins,
    count(*) FILTER (NOT at_home) AS away_games, count(*) FILTER (NOT at_home AND won) AS away_wins,
    count(*) FILTER (tied) AS n_ties, home_wins / nullif(home_games, 0) AS home_win_rate,
    away_wins / nullif(away_games, 0) AS away_win_rate
FROM appearances GROUP BY season, team"""


def prior_record_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game from both teams' prior win rates that season, as a baseline for the models."""
    return teams.prior_record_baseline(read_table(spark, data_dir, "games"))


def _prior_win_rate_sql(team_column: str) -> str:
    return f"""(
        SELECT coalesce(count(*) FILTER (won) / nullif(count(*), 0), 0.5) FROM appearances AS earlier
        WHERE earlier.season = played.season AND earlier.team = played.{team_column}
            AND earlier.game_date < played.game_date
    )"""


PRIOR_RECORD_BASELINE_SQL = f"""
WITH {_APPEARANCES_CTE},
rated AS (
    SELECT *, {_prior_win_rate_sql("home_team")} AS home_rate, {_prior_win_rate_sql("vis_team")} AS vis_rate
    FROM played WHERE game_date IS NOT NULL
)
SELECT game_id, season, home_rate, vis_rate, (home_rate >= vis_rate)::INT AS prediction, label FROM rated"""


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's strength per season from its wins and the strength of its opponents."""
    return teams.team_strength_ratings(read_table(spark, data_dir, "games"))


TEAM_STRENGTH_RATINGS_SQL = f"""
WITH RECURSIVE {_APPEARANCES_CTE},
ratings AS (
    SELECT 0 AS step, season, team, count(*) AS n_games, sum(won::INT + tied::INT / 2) AS wins, 1::DOUBLE AS strength
    FROM appearances GROUP BY season, team
    UNION ALL
    SELECT own.step + 1, own.season, own.team, own.n_games, own.wins,
        (own.wins + 1) / (2 / (own.strength + 1) + sum(1 / (own.strength + other.strength)))
    FROM ratings AS own
    JOIN appearances AS met ON met.season = own.season AND met.team = own.team
    JOIN ratings AS other ON other.season = met.season AND other.team = met.opponent
    WHERE own.step < 20
    GROUP BY own.step, own.season, own.team, own.n_games, own.wins, own.strength
)
SELECT season, team, n_games, wins, strength FROM ratings WHERE step = 20"""
