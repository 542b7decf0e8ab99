"""Input readers and DuckDB common table expressions (CTEs) shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from homestand.defaults import MAIN_SEASON, OTHER_SEASONS
from homestand.layout import GAME_LOG
from homestand.operators.examples import to_examples
from homestand.sources.tables import read_table

IN_MAIN_SEASON = f"season = {MAIN_SEASON}"
IN_POOLED_SEASONS = f"season IN {OTHER_SEASONS}"
JOINED_TOKENS = "array_join(tokens, '|') AS tokens"


def read_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scorable rows of ``games`` and add their labels and tokens."""
    return to_examples(read_table(spark, data_dir, "games", spread=True))


def _side_suffix(column: str) -> str:
    return {"vis": "V", "home": "H"}.get(column.split("_")[0], "")


ATTRIBUTES_SQL = ", ".join(GAME_LOG.attribute_names)
TAGGED_SQL = {
    name: f"nullif({name}, '') || '{_side_suffix(name)}'"
    for name in GAME_LOG.attribute_names
}
TAGGED_BLANKS_SQL = ", ".join(
    f"coalesce({name}, '') || '{_side_suffix(name)}'"
    for name in GAME_LOG.attribute_names
)
TOKENS_SQL = f"list_filter([{', '.join(TAGGED_SQL.values())}], lambda t: t IS NOT NULL)"
LABEL_SQL = """CASE WHEN regexp_full_match(vis_score, '[0-9]{1,9}') AND regexp_full_match(home_score, '[0-9]{1,9}')
    THEN (try_cast(home_score AS INT) > try_cast(vis_score AS INT))::INT END"""

CONFUSION_COUNTS_SQL = """
    count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp"""
SCORES_SQL = """
    tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, (tp + tn) / (tp + tn + fp + fn) AS accuracy"""

# bags: every row of games with its label and tokens. examples: the scorable subset.
EXAMPLES_CTE = f"""
bags AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no, {LABEL_SQL} AS label, {TOKENS_SQL} AS tokens FROM games
),
examples AS (SELECT * FROM bags WHERE label IS NOT NULL)"""

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_PROJECTION = ", ".join(
    f"nullif(fields[{position}], '') AS {name}"
    for name, position in GAME_LOG.positions.items()
)

# lines: every log line with its parsed fields, game columns and rejection reason. line_examples: the scorable subset.
LINES_CTE = f"""
cut AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(',' || line, '(?:,{_FIELD_PATTERN})*') THEN list_transform(
        regexp_extract_all(',' || line, ',{_FIELD_PATTERN}', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
    ) END AS fields
    FROM gamelog_lines
),
named AS (SELECT *, len(fields)::INT AS n_fields, nullif(fields[2], '') AS game_id, {_PROJECTION} FROM cut),
lines AS (
    SELECT *, {LABEL_SQL} AS label, {TOKENS_SQL} AS tokens,
        CASE WHEN fields IS NULL THEN 'malformed' WHEN n_fields < 157 THEN 'too_short'
            WHEN label IS NULL THEN 'bad_score' END AS reason
    FROM named
),
line_examples AS (SELECT * FROM lines WHERE reason IS NULL)"""

NODES_CTE = """
nodes AS (
    SELECT *, (home_weight > vis_weight)::INT AS prediction, home_weight / (vis_weight + home_weight) AS p_home
    FROM tree_nodes LEFT JOIN model_vocab USING (model_name, token_idx)
)"""


def tree_traversal_cte(source: str) -> str:
    """Build the CTEs ``visits`` (each ``source`` row's decision path) and ``scored`` (each row with its leaf)."""
    return f"""
visits AS (
    SELECT row_no, model_name, node_idx
    FROM (SELECT row_no, 0 AS node_idx FROM {source}) JOIN nodes USING (node_idx)
    UNION ALL
    SELECT row_no, model_name,
        CASE WHEN len(list_filter(tokens, lambda t: t = token)) <= threshold THEN left_idx ELSE right_idx END
    FROM visits JOIN nodes USING (model_name, node_idx) JOIN {source} USING (row_no)
    WHERE left_idx <> -1
),
scored AS (
    SELECT {source}.*, model_name, node_idx AS leaf_idx, prediction, p_home
    FROM visits JOIN nodes USING (model_name, node_idx) JOIN {source} USING (row_no)
    WHERE left_idx = -1
)"""
