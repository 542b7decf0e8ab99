"""Profile raw fields to help select attributes and detect layout changes or parsing errors."""

from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.functions.fields import field_at, split_fields, remove_quotes
from homestand.functions.sql import evaluate_once
from homestand.layout import GAME_LOG, SCORE_COLUMNS, Layout
from homestand.operators.cleaning import clean_games


def field_fill_profile(parsed: DataFrame) -> DataFrame:
    """Compute the present, non-empty and distinct value counts and the maximum length per season and field."""
    values = parsed.selectExpr("season", "posexplode(fields) AS (place, value)")
    # Grouping by value first spreads each field over all tasks and makes the distinct count a plain count.
    value_counts = aggregate(values, ["season", "place", "value"], "count(*) AS n")
    return aggregate(
        value_counts.selectExpr("*", "place + 1 AS field_no"),
        ["season", "field_no"],
        "sum(n) AS n_present",
        "sum(IF(value <> '', n, 0)) AS n_filled",
        "count_if(value <> '') AS n_distinct",
        "max(length(value)) AS max_length",
    )


def find_quoting_mismatches(parsed: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """Return the scorable lines where naively splitting on every comma changes a required field.

    Differences in quote characters alone are ignored. Adds ``first_position`` (the first changed field),
    ``n_changed`` (the number of changed fields) and ``n_extra`` (the number of fields the naive split adds).
    """
    score_exprs = [
        f"{field_at('fields', layout.positions[score])} AS {score}"
        for score in SCORE_COLUMNS
    ]
    n_commas = "octet_length(line) - octet_length(replace(line, ',', ''))"
    scorable = clean_games(parsed.selectExpr("*", *score_exprs), "scorable", layout)
    candidates = scorable.selectExpr(
        "*", f"{n_commas} + 1 - n_fields AS n_extra"
    ).filter("n_extra > 0")

    naive_fields = split_fields(remove_quotes("line"), quoted=False)
    positions = ", ".join(map(str, layout.positions.values()))
    changed_positions = f"filter(array({positions}), at -> {remove_quotes('fields[at - 1]')} <> naive[at - 1])"
    return (
        candidates.selectExpr("*", f"{evaluate_once(naive_fields)} AS naive")
        .selectExpr("*", f"{evaluate_once(changed_positions)} AS changed")
        .filter("size(changed) > 0")
        .selectExpr(
            *parsed.columns,
            "array_min(changed) AS first_position",
            "size(changed) AS n_changed",
            "n_extra",
        )
    )
