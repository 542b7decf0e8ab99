"""Team records and ratings, used as simple baselines for what a model learns from the team tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.frames import (
    MAX_BROADCAST_BYTES,
    aggregate,
    estimate_broadcast_bytes,
    salted_join,
)
from homestand.functions.outcomes import runs
from homestand.functions.sql import over
from homestand.operators.cleaning import clean_games
from homestand.sources.storage import materialize, temporary_folder, write_table

_SALT_BUCKETS = 2**5
_BROADCAST_UPDATES_PER_TABLE = 2


def get_matchups(games: DataFrame) -> DataFrame:
    """Return the distinct scorable games between two different, named teams, with the home team's ``margin``."""
    valid_games = clean_games(games).filter(
        "home_team <> '' AND vis_team <> '' AND home_team <> vis_team"
    )
    margin_expr = f"{runs('home_score')} - {runs('vis_score')} AS margin"
    return valid_games.selectExpr(
        "game_id", "season", "game_date", "home_team", "vis_team", margin_expr
    ).distinct()


def _explode_by_team(matchups: DataFrame) -> DataFrame:
    """Explode each matchup into one row per team, where ``lead`` is that team's run differential."""
    stack_expr = "stack(2, home_team, vis_team, true, margin, vis_team, home_team, false, -margin)"
    return matchups.selectExpr("*", f"{stack_expr} AS (team, opponent, at_home, lead)")


def team_side_records(games: DataFrame) -> DataFrame:
    """Compute home and away game counts, wins and win rates per team and season."""
    records = aggregate(
        _explode_by_team(get_matchups(games)),
        ["season", "team"],
        "count_if(at_home) AS home_games",
        "count_if(at_home AND lead > 0) AS home_wins",
        "count_if(NOT at_home) AS away_games",
        "count_if(NOT at_home AND lead > 0) AS away_wins",
        "count_if(lead = 0) AS n_ties",
    )
    return records.selectExpr(
        "*",
        "try_divide(home_wins, home_games) AS home_win_rate",
        "try_divide(away_wins, away_games) AS away_win_rate",
    )


def prior_record_baseline(games: DataFrame) -> DataFrame:
    """For each dated game, predict a win for the team with the higher season win rate before that date.

    The rate defaults to 0.5 for a team with no prior games, and ties go to the home team.
    """
    dated_games = games.filter("game_date IS NOT NULL")
    # A single team and date can be a hot key. Salting spreads it over many join keys, and the range
    # frame gives all of them the same win rate. A window holds at most days x salt buckets rows.
    matchups = get_matchups(dated_games).selectExpr(
        "*", f"xxhash64(game_id) & {_SALT_BUCKETS - 1} AS salt"
    )
    keys = ["season", "game_date", "salt"]
    daily = aggregate(
        _explode_by_team(matchups),
        [*keys, "team"],
        "count(*) AS n",
        "count_if(lead > 0) AS wins",
    )
    prior_window = over(
        ["season", "team"],
        "unix_date(game_date)",
        "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING",
    )
    rates = daily.selectExpr(
        *keys,
        "team",
        f"coalesce(sum(wins) {prior_window} / sum(n) {prior_window}, 0.5D) AS rate",
    )
    for side in ("home", "vis"):
        matchups = matchups.join(
            rates.toDF(*keys, f"{side}_team", f"{side}_rate"), [*keys, f"{side}_team"]
        )
    return matchups.selectExpr(
        "game_id",
        "season",
        "home_rate",
        "vis_rate",
        "INT(home_rate >= vis_rate) AS prediction",
        "INT(margin > 0) AS label",
    )


def team_strength_ratings(games: DataFrame, n_updates: int = 20) -> DataFrame:
    """Fit Bradley-Terry strengths per season with ``n_updates`` minorization-maximization updates, starting at 1.

    A tie counts as half a win. As regularization, every team gets one win and one loss against a dummy opponent
    of strength 1, which keeps all strengths positive and finite. The games are read once; the updates use game
    counts aggregated by team and opponent.
    """
    head_to_head = aggregate(
        _explode_by_team(get_matchups(games)),
        ["season", "team", "opponent"],
        "count(*) AS n_meetings",
        "sum((sign(lead) + 1) / 2) AS meetings_won",
    )
    with temporary_folder(games.sparkSession) as temp_dir:
        schedule = write_table(head_to_head, f"{temp_dir}/schedule")
        ratings = _aggregate_by_team(schedule, "1D")
        can_broadcast = (
            aggregate(ratings, [], estimate_broadcast_bytes("team")).first()[0]
            <= MAX_BROADCAST_BYTES
        )

        # Each update reads the ratings twice and doubles the query plan, so write them out to truncate the lineage.
        checkpoint_interval = _BROADCAST_UPDATES_PER_TABLE if can_broadcast else 1
        for iteration in range(n_updates):
            if iteration and iteration % checkpoint_interval == 0:
                ratings = write_table(ratings, f"{temp_dir}/ratings-{iteration}")
            ratings = _update_strengths(
                schedule, ratings.select("season", "team", "strength"), can_broadcast
            )
        return materialize(ratings, "ratings")


def _update_strengths(
    schedule: DataFrame, strengths: DataFrame, can_broadcast: bool
) -> DataFrame:
    joined = schedule
    for join_key, salt_column, strength_column in (
        ("opponent", "team", "other"),
        ("team", "opponent", "own"),
    ):
        strength_lookup = strengths.toDF("season", join_key, strength_column)
        if can_broadcast:
            joined = joined.join(F.broadcast(strength_lookup), ["season", join_key])
        else:
            joined = salted_join(
                joined, strength_lookup, ["season", join_key], salt_column
            )
    return _aggregate_by_team(
        joined,
        "(sum(meetings_won) + 1) / (2 / (max(own) + 1) + sum(n_meetings / (own + other)))",
    )


def _aggregate_by_team(schedule: DataFrame, strength_expr: str) -> DataFrame:
    return aggregate(
        schedule,
        ["season", "team"],
        "sum(n_meetings) AS n_games",
        "sum(meetings_won) AS wins",
        f"{strength_expr} AS strength",
    )
