"""Parse raw log lines into games with named columns."""

from pyspark.sql import DataFrame

from homestand.functions.fields import field_at, split_fields
from homestand.functions.sql import evaluate_once
from homestand.layout import GAME_LOG, Layout


def parse_lines(lines: DataFrame, quoted: bool = True) -> DataFrame:
    """Split each ``line`` into ``fields`` and add their count, ``n_fields``. Both are NULL for a malformed line."""
    parsed = lines.selectExpr(
        "*", f"{evaluate_once(split_fields('line', quoted))} AS fields"
    )
    return parsed.selectExpr("*", "array_size(fields) AS n_fields")


def project_games(parsed: DataFrame, layout: Layout = GAME_LOG) -> DataFrame:
    """Replace ``fields`` with ``game_id`` (NULL if empty) and the attribute and score columns as raw strings."""
    id_parts = ", ".join(
        field_at("fields", position) for position in layout.id_positions
    )
    return parsed.selectExpr(
        "* EXCEPT (fields)",
        f"nullif(concat_ws('-', {id_parts}), '') AS game_id",
        *(
            f"{field_at('fields', position)} AS {column}"
            for column, position in layout.positions.items()
        ),
    )
