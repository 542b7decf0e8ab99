"""Synthetic games, log lines, corrections, forecasts and models for tests, including malformed records."""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from homestand.layout import GAME_LOG
from homestand.sources.tables import SCHEMAS, table_path

START = datetime.datetime(2021, 3, 10, tzinfo=datetime.UTC)

EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "V",
    "H",
    "t1H",
    "a,b",
    'say "hi"',
    "it's",
    "${x}\\",
    "é",
    "é",
    "😀",
    "ｚ",
    "x" * 300,
]
EDGE_CASE_SCORES = [
    None,
    "",
    "07",
    " 7",
    "7 ",
    "3.0",
    "-1",
    "+1",
    "ppd",
    "12345678901",
    "999999999",
    "٣",
    "10",
    "0",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def hours_after_start(hours: float) -> datetime.datetime:
    return START + datetime.timedelta(hours=hours)


def _arrow_table(rows: list, schema: str) -> pa.Table:
    columns = dict(column.split() for column in SCHEMAS.get(schema, schema).split(", "))
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def make_df(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_arrow_table(rows, schema))


def write_file(path: Path | str, rows: list, schema: str) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, schema), path)


def make_game(game_id: int = 1, **overrides) -> dict:
    """Build a game that defaults to a 5-3 home win with every attribute set to its own name."""
    metadata = dict(
        game_id=game_id, season=2021, game_date=START.date(), received_at=START
    )
    return (
        metadata
        | {name: name for name in GAME_LOG.attribute_names}
        | dict(vis_score="3", home_score="5")
        | overrides
    )


def make_minimal_game(game_id: int = 1, **overrides) -> dict:
    """Build a home win whose attributes are null unless overridden."""
    return make_game(game_id, **dict.fromkeys(GAME_LOG.attribute_names) | overrides)


def make_log_line(
    game: dict,
    n_fields: int = 161,
    quote_all: bool = False,
    extra: dict[int, str] | None = None,
) -> str:
    """Serialize a game as a CSV log line. ``extra`` sets additional fields by 1-based position."""
    values_by_position = (
        {2: game["game_id"]}
        | {pos: game[name] for name, pos in GAME_LOG.positions.items()}
        | (extra or {})
    )
    fields = [
        "" if values_by_position.get(pos) is None else str(values_by_position[pos])
        for pos in range(1, n_fields + 1)
    ]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"')
            else field
        )
        for field in fields
    )


def random_games(n_games: int, seed: int, dirt: float = 0.0) -> list[dict]:
    """Generate random games among six teams, where higher-numbered teams tend to score more.

    ``dirt`` is the probability of replacing each attribute or score with an edge-case value.
    """
    rng = random.Random(seed)
    games = []
    for game_id in range(n_games):
        season = rng.choice([2017, 2019, 2019, 2020, 2021, 2021])
        day = rng.randrange(60)
        received_at = START.replace(year=season) + datetime.timedelta(
            days=day, hours=rng.randrange(24)
        )
        values = dict(
            season=season, game_date=received_at.date(), received_at=received_at
        )
        values |= dict(day_of_week=f"{received_at:%a}", day_night=rng.choice("DN"))
        values |= {
            f"ump_{base}": f"u{rng.randrange(6)}" for base in ("home", "1b", "2b", "3b")
        }
        for side, team in zip(("vis", "home"), rng.sample(range(6), 2)):
            values |= {
                f"{side}_team": f"t{team}",
                f"{side}_league": f"L{team % 2}",
                f"{side}_manager": f"m{team}",
            }
            values |= {
                f"{side}_pitcher": f"p{team}{rng.randrange(3)}",
                "park_id": f"park{team}",
            }
            values |= {
                f"{side}_bat_{i + 1}": f"p{team}{n}"
                for i, n in enumerate(rng.sample(range(14), 9))
            }
            values[f"{side}_score"] = str(2 * team + rng.randrange(7))
        for column in GAME_LOG.positions:
            if rng.random() < dirt:
                values[column] = rng.choice(
                    EDGE_CASE_SCORES if column.endswith("score") else EDGE_CASE_VALUES
                )
        games.append(make_game(game_id, **values))
    return games


def _make_edge_case_games() -> list[dict]:
    games = random_games(300, seed=1, dirt=0.06)
    games += [
        make_minimal_game(1000),
        make_minimal_game(1001, season=2023),
        make_game(1002, season=2024, vis_score=None, home_score=None),
        make_game(1003, vis_score="", home_score=None),
        make_game(1004, vis_team="t1", home_team="t1"),
        make_game(1005, game_date=None, vis_team="t1", home_team="t2"),
        make_game(1006, home_score="7\n"),
        make_game(-(2**63), season=2019, received_at=START.replace(year=1969)),
    ]
    hot_key_game = make_game(
        1007, season=2020, vis_team="t0", home_team="t5", home_league="L1"
    )
    return games + games[::9] + [hot_key_game] * 150


def _make_edge_case_lines() -> list[tuple]:
    rng = random.Random(2)
    games = random_games(260, seed=3, dirt=0.04)
    updated_games = [
        game | dict(home_score=rng.choice(EDGE_CASE_SCORES)) for game in games[:40]
    ]
    timestamped_lines = [
        (
            game["season"],
            game["received_at"] + datetime.timedelta(hours=rng.choice([0, 0, 13])),
            make_log_line(
                game | (dict(game_id="") if rng.random() < 0.1 else {}),
                n_fields=rng.choice([161] * 8 + [156, 157, 170]),
                quote_all=rng.random() < 0.5,
                extra={
                    rng.choice([1, 14, 107, 160]): rng.choice(
                        ["", "Doe, Jo", '"', ",,"]
                    )
                },
            ),
        )
        for game in games + updated_games
    ]
    valid_line = make_log_line(make_game())
    edge_case_lines = [
        "",
        " ",
        ",",
        '"',
        '""',
        valid_line + '"',
        '"' + valid_line,
        valid_line.replace("park_id", 'pa"rk'),
        ' "a",' + valid_line,
    ]
    edge_case_lines += [
        make_log_line(make_game(vis_score="vis_score")),
        make_log_line(make_minimal_game()),
        make_log_line(make_game(park_id='a,"' * 7000)),
    ]
    timestamped_lines += [(2021, START, line) for line in edge_case_lines] + [
        (2023, START.replace(year=1969), "")
    ]
    timestamped_lines += [(2021, hours_after_start(1), valid_line)] * 150
    return [
        (line_id, season, rng.choice(["t1", None]), received_at, line)
        for line_id, (season, received_at, line) in enumerate(timestamped_lines)
    ]


def _make_edge_case_corrections() -> list[tuple]:
    rng = random.Random(4)
    columns = ["vis_score", "home_score"] * 4 + [
        "park_id",
        "home_bat_9",
        "season",
        "HOME_SCORE",
        None,
    ]
    corrections = [
        (
            correction_id,
            rng.choice([rng.randrange(320), rng.randrange(20), 1002]),
            hours_after_start(rng.randrange(3)),
            hours_after_start(rng.randrange(100)),
            rng.choice(["set"] * 8 + ["SET", None]),
            rng.choice(columns),
            rng.choice(EDGE_CASE_SCORES),
        )
        for correction_id in rng.sample(range(300), 300)
    ]
    corrections += [
        (
            300 + game_id,
            game_id,
            hours_after_start(-5),
            hours_after_start(50),
            "void",
            "home_score",
            "1",
        )
        for game_id in (3, 4, 999)
    ]
    return corrections + corrections[::7]


def _make_edge_case_forecasts(games: list[dict]) -> list[tuple]:
    rng = random.Random(5)
    edge_case_probabilities = [
        None,
        float("nan"),
        0.0,
        -0.0,
        1.0,
        55.0,
        -0.1,
        0.07,
        0.29,
        0.57,
        0.5,
        0.5 + 1e-16,
        0.5 + 1e-7,
        5e-324,
    ]
    forecasts = []
    for forecast_id in range(900):
        game = rng.choice(games)
        run_name = rng.choice(["a", "a", "B", "é", "always_home"])
        forecasts.append(
            (
                forecast_id,
                rng.choice([game["game_id"]] * 9 + [5000]),
                run_name,
                game["received_at"]
                - datetime.timedelta(
                    hours=rng.choice([3, 3, 0, 168, 168.5, 167.5, -1])
                ),
                (
                    1
                    if run_name == "always_home"
                    else rng.choice([0, 0, 1, 1, 1, None, -1])
                ),
                rng.choice(edge_case_probabilities + [rng.random()] * 9),
            )
        )
    return forecasts + forecasts[::11] + [(900, 1000, "lone", START, 0, 0.2)]


MODEL_VOCAB = [
    ("deep", index, token)
    for index, token in enumerate(
        ["t5H", "u1", "${x}\\V", "it'sH", "never", "N", "😀V"]
    )
] + [
    ("leaf", 0, "nothing"),
    ("stump", 0, "N"),
    ("stump", 1, "t5H"),
    ("treeless", 0, "D"),
]

TREE_NODES = [
    ("deep", 0, 0, 0.0, 9, 2, 10.0, 12.0),
    ("deep", 9, 1, 1.5, 4, 3, 9.0, 4.0),
    ("deep", 4, 2, 0.5, 5, 6, 8.0, 2.0),
    ("deep", 5, 5, 1.0, 10, 11, 7.0, 1.0),
    ("deep", 10, -1, 0.0, -1, -1, 7.0, 0.0),
    ("deep", 11, -1, 0.0, -1, -1, 0.0, 1.0),
    ("deep", 6, -1, 0.0, -1, -1, 1.0, 1.0),
    ("deep", 3, -1, 0.0, -1, -1, 1.0, 2.0),
    ("deep", 2, 3, 0.5, 7, 8, 1.0, 8.0),
    ("deep", 7, -1, 0.0, -1, -1, 0.0, 7.5),
    ("deep", 8, -1, 0.0, -1, -1, 1.0, 0.5),
    ("leaf", 0, -1, 0.0, -1, -1, 1.0, 3.0),
    ("stump", 0, 0, 0.5, 1, 2, 5.0, 5.0),
    ("stump", 1, -1, 0.0, -1, -1, 4.0, 1.0),
    ("stump", 2, -1, 0.0, -1, -1, 1.0, 4.0),
]


def write_tables(data_dir: Path | str, **tables: list) -> str:
    """Write all input tables to ``data_dir`` and return its path.

    Model tables default to the synthetic models, and all other tables default to empty.
    """
    tables = dict(model_vocab=MODEL_VOCAB, tree_nodes=TREE_NODES) | tables
    for name in SCHEMAS:
        write_file(table_path(data_dir, name), tables.get(name, []), name)
    return str(data_dir)


def write_edge_case_tables(data_dir: Path) -> None:
    games = _make_edge_case_games()
    forecasts = _make_edge_case_forecasts(games)
    write_tables(
        data_dir,
        games=games,
        gamelog_lines=_make_edge_case_lines(),
        game_corrections=_make_edge_case_corrections(),
        forecasts=forecasts,
    )
