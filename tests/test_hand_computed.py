"""Test each report against hand-computed results on a small synthetic dataset."""

import datetime
import math

import pytest

from homestand.cli import QUERIES
from tests.made_up import (
    MODEL_VOCAB,
    START,
    TREE_NODES,
    make_minimal_game,
    make_game,
    hours_after_start,
    make_log_line,
    write_tables,
)
from tests.support import assert_rows_equal


@pytest.fixture
def query(spark, tmp_path):
    """Return a function that runs a named query on the given tables.

    The only stored model is a decision stump that predicts a home win if and only if the game is at night.
    """
    stump_tables = {
        "model_vocab": [row for row in MODEL_VOCAB if row[0] == "stump"],
        "tree_nodes": [row for row in TREE_NODES if row[0] == "stump"],
    }
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path, **stump_tables, **tables)
    )


def days_after_start(days):
    return START.date() + datetime.timedelta(days=days)


def won(game_id, **overrides):
    return make_minimal_game(game_id, **overrides)


def lost(game_id, **overrides):
    return make_minimal_game(game_id, home_score="0", **overrides)


def make_correction(
    correction_id, game_id, issued_hour, column=None, value=None, kind="set"
):
    return (
        correction_id,
        game_id,
        hours_after_start(issued_hour),
        hours_after_start(-correction_id),
        kind,
        column,
        value,
    )


def make_forecast(forecast_id, game_id, prediction=None, p_home=None, run="a"):
    return forecast_id, game_id, run, hours_after_start(0), prediction, p_home


CORRECTION_TABLES = dict(
    games=[
        won(1),
        won(1),
        won(2),
        won(3),
        make_minimal_game(4, home_score=None),
        won(5),
    ],
    game_corrections=[
        make_correction(9, 1, 0, "home_score", "9"),
        make_correction(1, 1, 5, "home_score", "8"),
        make_correction(2, 1, 5, "home_score", "1"),
        make_correction(3, 2, 0, kind="void"),
        make_correction(4, 2, 9, "home_score", "7"),
        make_correction(5, 3, 0, "park_id", "new park"),
        make_correction(6, 3, 0, "HOME_SCORE", "0"),
        make_correction(7, 4, 0, "home_score", "10"),
        make_correction(8, 5, 0, "home_score", None),
    ],
)
# A beats B at home, then ties B away. On the third day, B beats A away and C beats B at home.
SCHEDULE = [
    *[won(1, home_team="A", vis_team="B", game_date=days_after_start(0))] * 2,
    make_minimal_game(
        2, home_team="B", vis_team="A", game_date=days_after_start(1), home_score="3"
    ),
    lost(3, home_team="A", vis_team="B", game_date=days_after_start(2)),
    won(4, home_team="C", vis_team="B", game_date=days_after_start(2)),
    won(5, home_team="A", vis_team="A"),
]
# The home team wins 15 of 20 night games and 3 of 10 day games. Umpire u appears twice in every day game.
DAY_NIGHT_GAMES = [(won if n < 15 else lost)(n, day_night="N") for n in range(20)] + [
    (won if n < 23 else lost)(n, day_night="D", ump_1b="u", ump_2b="u")
    for n in range(20, 30)
]


def test_apply_corrections(query):
    corrected_df = query("apply_corrections", **CORRECTION_TABLES).select(
        "game_id", "park_id", "home_score"
    )
    assert_rows_equal(
        corrected_df,
        [(1, None, "1"), (3, "new park", "5"), (4, None, "10"), (5, None, None)],
    )


def test_correction_label_changes(query):
    expected = [
        (1, 1, 0, False),
        (2, 1, None, True),
        (4, None, 1, False),
        (5, 1, None, False),
    ]
    assert_rows_equal(
        query("correction_label_changes", **CORRECTION_TABLES).drop("season"), expected
    )


def test_team_side_records(query):
    expected = [
        ("A", 2, 1, 1, 0, 1, 0.5, 0.0),
        ("B", 1, 0, 3, 1, 1, 0.0, 1 / 3),
        ("C", 1, 1, 0, 0, 0, 1.0, None),
    ]
    assert_rows_equal(
        query("team_side_records", games=SCHEDULE).drop("season"), expected
    )


def test_prior_record_baseline(query):
    games = [
        *SCHEDULE,
        won(6, home_team="B", vis_team="A", game_date=days_after_start(3)),
    ]
    expected = [
        (1, 0.5, 0.5, 1, 1),
        (2, 0.0, 1.0, 0, 0),
        (3, 0.5, 0.0, 1, 0),
        (4, 0.5, 0.0, 1, 1),
    ]
    assert_rows_equal(
        query("prior_record_baseline", games=games).drop("season"),
        [*expected, (6, 1 / 4, 1 / 3, 0, 1)],
    )


def test_team_strength_ratings(query):
    """After one win, the strengths converge to s and 1 / s, where s^3 - s^2 - 2 = 0. A tie leaves both at 1."""
    games = [
        won(1, home_team="A", vis_team="B"),
        make_minimal_game(2, home_team="C", vis_team="D", home_score="3"),
    ]
    rows = sorted(query("team_strength_ratings", games=games).collect())
    assert [row[1:4] for row in rows] == [
        ("A", 1, 1.0),
        ("B", 1, 0.0),
        ("C", 1, 0.5),
        ("D", 1, 0.5),
    ]
    assert [row.strength for row in rows] == pytest.approx(
        [1.69562, 1 / 1.69562, 1, 1], abs=1e-3
    )


def test_attribute_drift(query):
    parks = {2019: ["a", "a", "b", None], 2021: ["a", "c", "d", "", ""]}
    games = [
        won(10 * season + n, season=season, park_id=p)
        for season in parks
        for n, p in enumerate(parks[season])
    ]
    drift_df = query("attribute_drift", games=games)
    assert drift_df.count() == 33
    assert_rows_equal(
        drift_df.filter("distance > 0"),
        [(2021, "park_id", 2019, (0.3 + 0.25 + 0.2 + 0.2 + 0.15) / 2, 2, 1)],
    )


def test_vocabulary_coverage(query):
    games = [
        won(1, day_night="N", park_id="x"),
        won(2, day_night="D", ump_1b="x", vis_team="t5"),
        won(3),
    ]
    assert_rows_equal(
        query("vocabulary_coverage", games=games), [("stump", 2021, 3, 5, 4, 3, 0.8, 2)]
    )


def test_vocabulary_index_drift(query):
    games = [
        won(1, ump_1b="b", ump_2b="b", ump_3b="a", park_id="c"),
        won(2, season=2019, ump_1b="z", ump_2b="b"),
    ]
    expected = [
        ("b", 0, 0, "b"),
        ("a", 1, None, "z"),
        ("c", 2, None, None),
        ("z", None, 1, None),
    ]
    assert_rows_equal(query("vocabulary_index_drift", games=games), expected)


def test_token_win_rates(query):
    games = [*DAY_NIGHT_GAMES, won(99, season=2020, park_id="rare")]
    expected = [
        (2021, "N", 20, 15, 0.75, 1.25),
        (2021, "D", 10, 3, 0.3, 0.5),
        (2021, "u", 10, 3, 0.3, 0.5),
    ]
    assert_rows_equal(query("token_win_rates", games=games), expected)


def test_root_split_candidates(query):
    """With class weights of 0.6 for wins and 0.4 for losses, the weighted counts are 9 vs. 2 at night and 1.8 vs. 2.8 by day."""
    impurity = (2 * 9 * 2 / 11 + 2 * 1.8 * 2.8 / 4.6) / 15.6
    expected = [("N", 1, 20, 15), ("D", 1, 10, 3), ("u", 1, 10, 3), ("u", 2, 10, 3)]
    assert_rows_equal(
        query("root_split_candidates", games=DAY_NIGHT_GAMES),
        [(*row, impurity) for row in expected],
    )


def test_field_fill_profile(query):
    lines = [
        (n, 2021, "c", START, line)
        for n, line in enumerate(['a,"é,""x"', '"a",', "", " ,,z", 'bro"ken'])
    ]
    expected = [(2021, 1, 4, 3, 2, 1), (2021, 2, 3, 1, 1, 4), (2021, 3, 1, 1, 1, 1)]
    assert_rows_equal(query("field_fill_profile", gamelog_lines=lines), expected)


def test_quoting_shift_audit(query):
    """Two quoted commas in field 152 shift the last two batters, in fields 154 and 157."""
    raw_lines = [
        make_log_line(make_game(), extra={pos: "a,b,c"}) for pos in (152, 158)
    ] + [make_log_line(make_game(), quote_all=True)]
    lines = [(n, 2021, "c", START, line) for n, line in enumerate(raw_lines)]
    assert_rows_equal(
        query("quoting_shift_audit", gamelog_lines=lines), [(0, 2021, 154, 2, 2)]
    )


def test_attribute_ablation(query):
    unused_groups = [
        "park",
        "umpires",
        "teams",
        "leagues",
        "managers",
        "pitchers",
        "batters",
    ]
    expected = [
        ("calendar", 30, 20, 22 / 30, 12 / 30),
        *((group, 30, 0, 22 / 30, 22 / 30) for group in unused_groups),
    ]
    assert_rows_equal(
        query("attribute_ablation", games=DAY_NIGHT_GAMES).drop("model_name"), expected
    )


def test_leaf_season_stability(query):
    games = [*DAY_NIGHT_GAMES, won(30, season=2020), lost(31, season=2020)]
    expected = [(1, 2021, 10, 1 / 3, 0.3, 0, True), (2, 2021, 20, 2 / 3, 0.75, 1, True)]
    expected += [(1, 2020, 2, 1.0, 0.5, 0, False)]
    assert_rows_equal(
        query("leaf_season_stability", games=games).drop("model_name"), expected
    )


def test_team_error_slices(query):
    forecasts = [
        make_forecast(0, 1, 0),
        make_forecast(1, 1, 1),
        make_forecast(2, 3, 1),
        make_forecast(3, 4, 0),
        make_forecast(4, 2, -1),
    ]
    expected = [
        ("A", "H", 2, 1, 0, 0.5),
        ("B", "V", 3, 1, 1, 1 / 3),
        ("C", "H", 1, 0, 1, 0.0),
    ]
    assert_rows_equal(
        query("team_error_slices", games=SCHEDULE, forecasts=forecasts).drop(
            "run_name"
        ),
        expected,
    )


def test_paired_run_comparison(query):
    runs = {"a": [1, 1, 1, 1, 0, 0, 1], "b": [1, 0, 0, 0, 1, 0]}
    forecasts = [
        make_forecast(ord(run) * 10 + n, n, prediction, run=run)
        for run in runs
        for n, prediction in enumerate(runs[run])
    ]
    comparison_df = query(
        "paired_run_comparison", games=DAY_NIGHT_GAMES, forecasts=forecasts
    )
    assert_rows_equal(comparison_df, [("a", "b", 6, 1, 3, 1, 1, 1.0)])


def test_rolling_accuracy(query):
    games = [
        won(0, game_date=days_after_start(0)),
        won(1, game_date=days_after_start(0)),
        lost(2, game_date=days_after_start(27)),
        lost(3, game_date=days_after_start(28)),
    ]
    forecasts = [
        make_forecast(n, n, prediction) for n, prediction in enumerate([1, 0, 1, 0])
    ]
    expected = [
        ("a", days_after_start(0), 2, 0.5, 1.0),
        ("a", days_after_start(27), 3, 1 / 3, 2 / 3),
        ("a", days_after_start(28), 2, 0.5, 0.0),
    ]
    assert_rows_equal(
        query("rolling_accuracy", games=games, forecasts=forecasts), expected
    )


def test_calibration_bins(query):
    forecasts = [
        make_forecast(n, n, p_home=p)
        for n, p in {0: 1.0, 15: 0.9, 1: 0.1, 2: 0.09, 3: 55.0, 4: math.nan}.items()
    ]
    expected = [("a", 9, 2, 0.95, 0.5), ("a", 1, 1, 0.1, 1.0), ("a", 0, 1, 0.09, 1.0)]
    assert_rows_equal(
        query("calibration_bins", games=DAY_NIGHT_GAMES, forecasts=forecasts), expected
    )


def test_probability_losses(query):
    forecasts = [
        make_forecast(n, n, p_home=p) for n, p in {0: 0.5, 1: 0.0, 15: 0.25}.items()
    ]
    expected = [
        (
            "a",
            2021,
            3,
            (0.25 + 1 + 0.0625) / 3,
            -math.log(0.5 * 1e-15 * 0.75) / 3,
            2 / 9,
        )
    ]
    assert_rows_equal(
        query("probability_losses", games=DAY_NIGHT_GAMES, forecasts=forecasts),
        expected,
    )
