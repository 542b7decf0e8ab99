import pytest

from homestand.plans.ingest import (
    RAW_TEXT_RULES,
    ExampleTable,
    ReadingRules,
    SeasonArchive,
)
from homestand.plans.upsert import LatestGamesTable
from tests.made_up import make_df, make_game, hours_after_start, make_log_line
from tests.support import assert_rows_equal, session_settings, stopping_at

LINES_SCHEMA = "season int, line string"


def test_reloading_season_overwrites_its_games_and_quarantine(spark, tmp_path):
    archive = SeasonArchive(spark, str(tmp_path))
    initial_rows = [
        (season, line)
        for season in (2019, 2020, 2021)
        for line in (make_log_line(make_game(1)), "cut,off")
    ]
    archive.load(make_df(spark, initial_rows, LINES_SCHEMA))
    archive.load(
        make_df(
            spark,
            [
                (2020, '"'),
                (2021, make_log_line(make_game(2, home_score="07", park_id=""))),
            ],
            LINES_SCHEMA,
        )
    )
    games_df = archive.games().select("season", "game_id", "park_id", "home_score")
    assert_rows_equal(games_df, [(2019, "1", "park_id", 5), (2021, "2", None, 7)])
    assert_rows_equal(
        archive.quarantine(),
        [(2019, "too_short", 2, "cut,off"), (2020, "malformed", None, '"')],
    )


def test_quoted_and_unquoted_lines_produce_identical_examples(spark, tmp_path):
    lines = [
        (2021, make_log_line(make_game())),
        (2021, make_log_line(make_game(), quote_all=True)),
        (2021, ""),
        (2022, ""),
    ]
    table = ExampleTable.build(
        make_df(spark, lines, LINES_SCHEMA), str(tmp_path / "examples")
    )
    unquoted, quoted = table.examples().collect()
    assert unquoted == quoted and len(unquoted.tokens) == 33
    assert_rows_equal(table.cleaning_counts(), [(2021, 3, 2, 2), (2022, 1, 0, 0)])
    assert table.quarantine().count() == 2


def test_raw_text_rules_keep_quotes_and_empty_values_and_compare_lexically(
    spark, tmp_path
):
    lines = [
        (2019, make_log_line(make_game(vis_score="9", home_score="10", vis_team=""))),
        (
            2020,
            make_log_line(make_game(vis_score="", home_score="ppd"), quote_all=True),
        ),
    ]
    table = ExampleTable.build(
        make_df(spark, lines, LINES_SCHEMA), str(tmp_path / "examples"), RAW_TEXT_RULES
    )
    assert_rows_equal(
        table.examples().selectExpr("season", "label", "tokens[1]"),
        [(2019, 0, "V"), (2020, 1, '"vis_team"V')],
    )
    with pytest.raises(ValueError, match="lexical"):
        ReadingRules(cleaning="width")


BATCHES = [
    [
        (
            1,
            2021,
            "c",
            hours_after_start(0),
            make_log_line(make_game(1, home_score="1")),
        ),
        (2, 2020, "c", hours_after_start(0), make_log_line(make_game(1))),
    ],
    [
        (
            4,
            2021,
            "c",
            hours_after_start(5),
            make_log_line(make_game(1, home_score="4")),
        ),
        (6, 2021, "c", hours_after_start(0), make_log_line(make_game("01"))),
    ],
    [
        (
            3,
            2021,
            "c",
            hours_after_start(5),
            make_log_line(make_game(1, home_score="3")),
        ),
        (
            5,
            2021,
            "c",
            hours_after_start(9),
            make_log_line(make_game(1, home_score="ppd")),
        ),
        (7, 2021, "c", hours_after_start(9), make_log_line(make_game(""))),
    ],
]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 1, 0)])
def test_upsert_keeps_latest_version_in_any_batch_order_and_after_retry(
    spark, tmp_path, order
):
    *earlier_batches, last_batch_df = (
        make_df(spark, BATCHES[index], "gamelog_lines") for index in order
    )
    table = LatestGamesTable(spark, str(tmp_path))
    for batch_df in earlier_batches:
        table.deliver(batch_df)
    with stopping_at("versions"):
        table.deliver(last_batch_df)
    LatestGamesTable(spark, str(tmp_path)).deliver(last_batch_df)
    games_df = table.games().select("season", "game_id", "line_id", "home_score")
    assert_rows_equal(
        games_df, [(2021, "1", 4, 4), (2020, "1", 2, 5), (2021, "01", 6, 5)]
    )


def test_repeated_upserts_of_adjacent_keys_rewrite_few_files(spark, tmp_path):
    def make_batch(game_ids, hour):
        return make_df(
            spark,
            [
                (n, 2021, "c", hours_after_start(hour), make_log_line(make_game(n)))
                for n in game_ids
            ],
            "gamelog_lines",
        )

    table = LatestGamesTable(spark, str(tmp_path))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxRecordsPerFile": 20,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        table.deliver(make_batch(range(100, 500), 0))
        for hour, first_id in enumerate((215, 222), start=1):
            files_before = set(table.games().inputFiles())
            table.deliver(make_batch(range(first_id, first_id + 10), hour))
            assert (
                len(files_before) >= 16
                and 1 <= len(files_before - set(table.games().inputFiles())) <= 2
            )
    assert sorted(
        row["count"] for row in table.games().groupBy("received_at").count().collect()
    ) == [7, 10, 383]
