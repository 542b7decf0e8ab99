"""Apply corrections to games.

A ``set`` correction replaces one value and a ``void`` correction permanently removes a game. When several
corrections target the same value, the latest ``issued_at`` wins, with ties broken by the highest id. The result
does not depend on arrival order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.functions.sql import array_literal, string_literal
from homestand.layout import GAME_LOG, SCORE_COLUMNS
from homestand.operators.cleaning import deduplicate_games
from homestand.operators.examples import label_games


def resolve_corrections(corrections: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per corrected game, with ``voided`` and ``edits``, a map from column to latest correction.

    Corrections of other kinds or for other columns are ignored. A game's map has at most one entry per column,
    regardless of how many corrections reference the game.
    """
    column_literals = ", ".join(map(string_literal, columns))
    relevant = corrections.filter(
        f"kind = 'void' OR (kind = 'set' AND column_name IN ({column_literals}))"
    )
    latest_corrections = aggregate(
        relevant.selectExpr("*", "IF(kind = 'set', column_name, NULL) AS target"),
        ["game_id", "target"],
        "max(struct(issued_at, correction_id, new_value)) AS notice",
    )
    return aggregate(
        latest_corrections,
        ["game_id"],
        "bool_or(target IS NULL) AS voided",
        "map_from_entries(collect_list(IF(target IS NULL, NULL, struct(target, notice)))) AS edits",
    )


def _merge_corrections(
    games: DataFrame, corrections: DataFrame, columns: Sequence[str], how: str
) -> DataFrame:
    """Join games with their resolved corrections, replace the edited values and add ``voided``."""
    # Pack the values into one array so that uncorrected games, the common case, skip per-column processing.
    passthrough_columns = [column for column in games.columns if column not in columns]
    packed = deduplicate_games(
        games.selectExpr(*passthrough_columns, f"array({', '.join(columns)}) AS old")
    )
    corrected_expr = f"""zip_with(
        old, {array_literal(columns, "string")}, (value, name) -> IF(edits[name] IS NULL, value, edits[name].new_value)
    )"""
    output_exprs = [
        f"new[{columns.index(column)}] AS {column}" if column in columns else column
        for column in games.columns
    ]
    return (
        packed.join(resolve_corrections(corrections, columns), "game_id", how)
        .selectExpr(
            *passthrough_columns,
            "coalesce(voided, false) AS voided",
            f"IF(edits IS NULL, old, {corrected_expr}) AS new",
        )
        .selectExpr(*output_exprs, "voided")
    )


def apply_corrections(
    games: DataFrame,
    corrections: DataFrame,
    columns: Sequence[str] = tuple(GAME_LOG.positions),
) -> DataFrame:
    """Return one corrected row per game, excluding voided games. New values are applied as is, including NULL."""
    return (
        _merge_corrections(games, corrections, columns, "left")
        .filter("NOT voided")
        .drop("voided")
    )


def find_label_changes(games: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the games whose label is flipped, added or removed by the corrections."""
    before = label_games(
        games.select("game_id", "season", *SCORE_COLUMNS), column="old_label"
    )
    after = label_games(_merge_corrections(before, corrections, SCORE_COLUMNS, "inner"))
    changes = after.selectExpr(
        "game_id",
        "season",
        "old_label",
        "IF(voided, NULL, label) AS new_label",
        "voided",
    )
    return changes.filter("old_label IS DISTINCT FROM new_label")
