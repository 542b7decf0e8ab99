"""Filter invalid games and count the rejected ones.

Cleaning has three levels, each stricter than the one before:

* ``"width"``: the line is well formed and long enough to contain every required field;
* ``"scorable"``: both scores are also valid, so the game can be labelled;
* ``"strict"``: all attributes are also present.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.frames import aggregate
from homestand.functions.outcomes import IS_SCORABLE, runs
from homestand.layout import GAME_LOG, SCORE_COLUMNS, Layout

# Rejection reasons for each cleaning level, in the order they are checked.
REJECTION_REASONS = {
    "width": ("malformed", "too_short"),
    "scorable": ("malformed", "too_short", "bad_score"),
    "strict": ("malformed", "too_short", "bad_score", "incomplete"),
}


def _build_rejection_conditions(
    games: DataFrame, level: str, layout: Layout
) -> dict[str, str]:
    """Map each of a level's rejection reasons to its SQL condition. Line checks are skipped without ``n_fields``."""
    if level not in REJECTION_REASONS:
        raise ValueError(
            f"level must be one of {list(REJECTION_REASONS)}, not {level!r}"
        )
    has_field_count = "n_fields" in games.columns
    lengths = ", ".join(
        f"coalesce(octet_length({name}), 0)" for name in layout.attribute_names
    )
    conditions = {
        "malformed": "n_fields IS NULL" if has_field_count else "false",
        "too_short": f"n_fields < {layout.min_fields}" if has_field_count else "false",
        "bad_score": f"NOT {IS_SCORABLE}",
        "incomplete": f"array_contains(array({lengths}), 0)",
    }
    return {reason: conditions[reason] for reason in REJECTION_REASONS[level]}


def _build_valid_condition(games: DataFrame, level: str, layout: Layout) -> str:
    return f"NOT ({' OR '.join(_build_rejection_conditions(games, level, layout).values())})"


def clean_games(
    games: DataFrame, level: str = "scorable", layout: Layout = GAME_LOG
) -> DataFrame:
    """Return the games that pass the given cleaning level."""
    return games.filter(_build_valid_condition(games, level, layout))


def with_rejection_reason(
    games: DataFrame, level: str = "scorable", layout: Layout = GAME_LOG
) -> DataFrame:
    """Add ``reason``: the first check that fails at the given cleaning level, or NULL for a valid game."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in _build_rejection_conditions(
            games, level, layout
        ).items()
    )
    return games.selectExpr("*", f"CASE {cases} END AS reason")


def with_numeric_scores(games: DataFrame) -> DataFrame:
    """Cast the scores of cleaned games from strings to numbers."""
    return games.withColumns({score: F.expr(runs(score)) for score in SCORE_COLUMNS})


def normalize_game_types(games: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """Normalize games for storage: cast scores to numbers and replace empty attributes with NULL."""
    blanks_to_null = {
        name: F.expr(f"IF(octet_length({name}) > 0, {name}, NULL)")
        for name in layout.attribute_names
    }
    return with_numeric_scores(games).withColumns(blanks_to_null)


def deduplicate_games(games: DataFrame) -> DataFrame:
    """Deduplicate on ``game_id``. Rows with the same id are exact duplicates and are combined before the shuffle."""
    return games.dropDuplicates(["game_id"])


def cleaning_audit(
    games: DataFrame, by: Sequence[str] = ("season",), layout: Layout = GAME_LOG
) -> DataFrame:
    """Count the games before cleaning and after each level, in one pass."""
    return aggregate(
        games,
        by,
        "count(*) AS n_before",
        f"count_if({_build_valid_condition(games, 'width', layout)}) AS n_wide",
        f"count_if({_build_valid_condition(games, 'scorable', layout)}) AS n_scorable",
        f"count_if({_build_valid_condition(games, 'strict', layout)}) AS n_complete",
    )


def rejection_counts(
    games: DataFrame, by: Sequence[str], layout: Layout = GAME_LOG
) -> DataFrame:
    """Count the input games, the games rejected for each reason, and the remaining scorable games."""
    return aggregate(
        with_rejection_reason(games, "scorable", layout),
        by,
        "count(*) AS n_before",
        *(
            f"count_if(reason = '{reason}') AS n_{reason}"
            for reason in REJECTION_REASONS["scorable"]
        ),
        "count_if(reason IS NULL) AS n_after",
    )
