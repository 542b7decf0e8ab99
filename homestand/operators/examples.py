"""Examples: games with a ``label`` and a bag of ``tokens``, the input of every model.

A table of examples may have a ``copies`` column, in which case each row stands for that many equal games.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from homestand.frames import aggregate, union_tables
from homestand.functions.outcomes import home_win
from homestand.functions.tokens import attribute_token, token_bag
from homestand.layout import GAME_LOG, Layout
from homestand.operators.cleaning import clean_games


def label_games(
    games: DataFrame, compare: str = "numeric", column: str = "label"
) -> DataFrame:
    """Add the label, 1 for a home win and 0 otherwise. See ``home_win`` for the ways to compare."""
    return games.selectExpr("*", f"{home_win(compare)} AS {column}")


def get_labelled_games(games: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """The scorable games with their labels."""
    return label_games(clean_games(games, "scorable", layout))


def filter_by_label(labelled: DataFrame, label: int) -> DataFrame:
    """The games of one class. A game without a label belongs to neither."""
    if label not in (0, 1):
        raise ValueError(f"label must be 0 or 1, not {label!r}")
    return labelled.filter(f"label = {label:d}")


def tag_sides(games: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """Replace each attribute by its token, or by NULL where it is missing."""
    return games.withColumns(
        {
            attribute.name: F.expr(attribute_token(attribute))
            for attribute in layout.attributes
        }
    )


def assemble_tokens(
    games: DataFrame,
    layout: Layout = GAME_LOG,
    keep_empty: bool = False,
    column: str = "tokens",
) -> DataFrame:
    """Add the bag of a game's tokens. The scores are never part of it."""
    return games.selectExpr(
        "*", f"{token_bag(layout.attributes, keep_empty)} AS {column}"
    )


def to_examples(games: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """The scorable games with their labels and tokens."""
    return assemble_tokens(get_labelled_games(games, layout), layout)


def game_count_expr(rows: DataFrame) -> str:
    """SQL for the number of games that one of the rows stands for."""
    return "copies" if "copies" in rows.columns else "1L"


def count_games(games: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The number of games, ``n_games``, in the whole table or in each group."""
    return aggregate(
        games, by, f"coalesce(sum({game_count_expr(games)}), 0) AS n_games"
    )


def union_seasons(tables: Sequence[DataFrame]) -> tuple[DataFrame, Observation]:
    """Pool season tables by column name, as ``stack_tables`` does, and count the pool without a job of its own.

    Once the pool has been written or collected, ``get["n_games"]`` of the second result is its number of games.
    """
    pooled = union_tables(tables)
    tally = Observation()
    return (
        pooled.observe(
            tally, F.expr(f"coalesce(sum({game_count_expr(pooled)}), 0) AS n_games")
        ),
        tally,
    )
