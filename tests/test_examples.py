import pytest

from homestand.operators.cleaning import (
    clean_games,
    cleaning_audit,
    with_rejection_reason,
)
from homestand.operators.examples import (
    assemble_tokens,
    filter_by_label,
    label_games,
    union_seasons,
)
from homestand.operators.parsing import parse_lines, project_games
from tests.made_up import make_minimal_game, make_df, make_game, make_log_line
from tests.support import assert_rows_equal


def test_label_games_compares_scores_numerically_by_default(spark):
    scores = [
        ("3", "5"),
        ("5", "3"),
        ("4", "4"),
        ("9", "10"),
        ("11", "2"),
        ("07", "8"),
        ("1", "ppd"),
        (None, "1"),
    ]
    games_df = make_df(spark, scores, "vis_score string, home_score string")
    assert [row.label for row in label_games(games_df).collect()] == [
        1,
        0,
        0,
        1,
        0,
        1,
        None,
        None,
    ]
    assert [row.label for row in label_games(games_df, "lexical").collect()] == [
        1,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
    ]


def test_filter_by_label_splits_scorable_games_and_excludes_the_rest(spark):
    games = [
        make_game(1),
        make_game(2, home_score="3"),
        make_game(3, home_score="2"),
        make_game(4, home_score=""),
    ]
    labelled_df = label_games(make_df(spark, games, "games"))
    assert_rows_equal(filter_by_label(labelled_df, 1).select("game_id"), [(1,)])
    assert_rows_equal(filter_by_label(labelled_df, 0).select("game_id"), [(2,), (3,)])


def test_cleaning_levels_are_progressively_stricter(spark):
    reason_by_line = {
        make_log_line(make_game(park_id=" ")): None,
        make_log_line(make_game(ump_3b=""), quote_all=True): "incomplete",
        make_log_line(make_game(home_score="")): "bad_score",
        make_log_line(make_game(), n_fields=156): "too_short",
        make_log_line(make_game()) + '"': "malformed",
    }
    games_df = project_games(
        parse_lines(make_df(spark, [(line,) for line in reason_by_line], "line string"))
    )
    assert_rows_equal(
        with_rejection_reason(games_df, "strict").select("line", "reason"),
        reason_by_line.items(),
    )
    assert [
        clean_games(games_df, level).count()
        for level in ("width", "scorable", "strict")
    ] == [3, 2, 1]
    assert_rows_equal(cleaning_audit(games_df, by=[]), [(5, 3, 2, 1)])


def test_assemble_tokens_keeps_duplicates_and_drops_empty_values_by_default(spark):
    sparse_game = make_minimal_game(
        vis_team="", ump_home="u", home_pitcher="p", home_bat_9="p", vis_bat_1="p"
    )
    games_df = make_df(spark, [sparse_game], "games")
    assert assemble_tokens(games_df).first().tokens == ["u", "pH", "pV", "pH"]
    all_tokens = assemble_tokens(games_df, keep_empty=True).first().tokens
    assert len(all_tokens) == 33 and all_tokens[:8] == [
        "",
        "V",
        "V",
        "H",
        "H",
        "",
        "",
        "u",
    ]


def test_union_seasons_aligns_columns_by_name_and_counts_rows(spark):
    first_df = make_df(spark, [(1, "x")], "a int, b string")
    union_df, observation = union_seasons(
        [
            first_df,
            make_df(spark, [("y", 2, 0)], "b string, a int, extra int"),
            first_df,
        ]
    )
    assert union_df.columns == ["a", "b"]
    assert_rows_equal(union_df, [(1, "x"), (2, "y"), (1, "x")])
    assert observation.get == {"n_games": 3}


def test_union_seasons_rejects_empty_list_and_missing_columns(spark):
    df = make_df(spark, [(1, "x")], "a int, b string")
    with pytest.raises(ValueError, match="no tables"):
        union_seasons([])
    with pytest.raises(ValueError, match=r"table 2 lacks the columns \['b'\]"):
        union_seasons([df, df.select("a")])


@pytest.mark.parametrize(
    "operator, option",
    [(label_games, "roman"), (clean_games, "spotless"), (filter_by_label, 2)],
)
def test_unknown_options_raise_value_error(spark, operator, option):
    with pytest.raises(ValueError, match=str(option)):
        operator(make_df(spark, [make_game()], "games"), option)
