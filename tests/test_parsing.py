import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from homestand.functions.sql import array_literal, string_literal
from homestand.layout import GAME_LOG, Attribute, Layout
from homestand.operators.examples import to_examples
from homestand.operators.parsing import parse_lines, project_games
from tests import brute_force
from tests.made_up import make_df
from tests.support import assert_rows_equal

ONE_LINE_TEXT = st.text(st.characters(codec="utf-8", exclude_characters="\r\n"))


def parse(spark, lines, **options):
    parsed_df = parse_lines(
        make_df(spark, [(line,) for line in lines], "line string"), **options
    )
    return {row.line: row.fields for row in parsed_df.collect()}


def test_parser_matches_reference_implementation_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(7)
        for chars in itertools.product(',"\\😀', repeat=n)
    ]
    assert parse(spark, lines) == {line: brute_force.split_line(line) for line in lines}


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(ONE_LINE_TEXT, min_size=1), min_size=1))
def test_quoted_values_round_trip(spark, records):
    fields_by_line = {
        ",".join('"' + value.replace('"', '""') + '"' for value in values): values
        for values in records
    }
    assert parse(spark, fields_by_line) == fields_by_line


@settings(max_examples=10, deadline=None, database=None)
@given(st.text(st.characters(codec="utf-8")))
def test_arbitrary_text_round_trips_as_sql_literal(spark, text):
    text += "'\\n${spark.master}"
    row = spark.sql(
        f"SELECT {string_literal(text)}, {array_literal([text, None], 'string')}"
    ).first()
    assert tuple(row) == (text, [text, None])


def test_parses_very_long_lines_without_truncation(spark):
    lines = [
        '"' + '"",' * 100_000 + '"',
        '"a",' * 100_000,
        "," * 100_000,
        '"a",' * 100_000 + '"',
    ]
    assert parse(spark, lines) == {line: brute_force.split_line(line) for line in lines}


def test_splits_on_every_comma_when_quoting_is_disabled(spark):
    line = '"a,b",,c'
    assert parse(spark, [line]) == {line: ["a,b", "", "c"]}
    assert parse(spark, [line], quoted=False) == {line: ['"a', 'b"', "", "c"]}


def test_project_games_selects_fields_by_position(spark):
    line = ",".join(map(str, range(1, 162)))
    row = project_games(parse_lines(make_df(spark, [(line,)], "line string"))).first()
    positions = [
        3,
        4,
        5,
        7,
        8,
        13,
        17,
        78,
        80,
        82,
        84,
        90,
        92,
        102,
        104,
        *range(106, 158, 3),
        10,
        11,
    ]
    assert [int(row[column]) for column in GAME_LOG.positions] == positions
    assert (row.game_id, row.n_fields) == ("2", 161)


def test_supports_custom_log_layout(spark):
    layout = Layout(
        (
            Attribute("guest", 3, "@away", "teams"),
            Attribute("host", 4, "@home", "teams"),
        ),
        (1, 2),
        5,
        6,
    )
    lines_df = make_df(
        spark, [("0401,2,owls,bats,1,2",), ("0401,3,owls,bats,1",)], "line string"
    )
    examples_df = to_examples(project_games(parse_lines(lines_df), layout), layout)
    assert_rows_equal(
        examples_df.select("game_id", "label", "tokens"),
        [("0401-2", 1, ["owls@away", "bats@home"])],
    )
