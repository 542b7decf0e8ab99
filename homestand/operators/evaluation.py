"""Evaluate binary predictions against labels. Class weights are never applied here."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.functions.metrics import CONFUSION_CELLS, METRIC_EXPRS, cell_counts
from homestand.functions.sql import over
from homestand.layout import HOME, VISITOR
from homestand.operators.examples import game_count_expr


def prediction_pairs(scored: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Select ``label`` and ``prediction`` as doubles, as MLlib's evaluators expect."""
    return scored.selectExpr(
        *extra_columns, "DOUBLE(label) AS label", "DOUBLE(prediction) AS prediction"
    )


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return one row of ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    return aggregate(
        scored, by, *cell_counts(label, prediction, game_count_expr(scored))
    )


def confusion_matrix(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Return four ``(label, prediction, n_games)`` rows per group, including cells with a zero count."""
    cells = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    counts = confusion_counts(scored, by, label, prediction)
    return counts.selectExpr(
        *by, f"stack({len(CONFUSION_CELLS)}, {cells}) AS (label, prediction, n_games)"
    )


def classification_scores(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute ``n_games``, ``n_home_wins``, confusion counts, precision, recall, F1 and accuracy per group."""
    return confusion_counts(scored, by, label, prediction).selectExpr(
        *by,
        "tn + fp + fn + tp AS n_games",
        "fn + tp AS n_home_wins",
        *CONFUSION_CELLS,
        *METRIC_EXPRS,
    )


def team_error_slices(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count errors by team and side. The team wrongly predicted to win is overrated, its opponent underrated."""
    team_games = scored.selectExpr(
        *by,
        "label",
        "prediction",
        f"stack(2, home_team, '{HOME}', 1, vis_team, '{VISITOR}', 0) AS (team, side, own_label)",
    )
    return aggregate(
        team_games.filter("team <> ''"),
        [*by, "team", "side"],
        "count(*) AS n_games",
        "count_if(prediction <> label AND prediction = own_label) AS n_overrated",
        "count_if(prediction <> label AND label = own_label) AS n_underrated",
        "count_if(prediction = label) / count(*) AS accuracy",
    )


def rolling_accuracy(
    scored: DataFrame, by: Sequence[str] = (), days: int = 28
) -> DataFrame:
    """Compute accuracy and home win rate over a trailing window of ``days`` days ending on each game date."""
    daily = aggregate(
        scored.filter("game_date IS NOT NULL"),
        [*by, "game_date"],
        "count(*) AS n",
        "count_if(prediction = label) AS n_right",
        "sum(label) AS n_home_wins",
    )
    # Pre-aggregating limits the window to one row per calendar day, regardless of the number of games.
    window = over(by, "unix_date(game_date)", f"RANGE {days - 1:d} PRECEDING")
    return daily.selectExpr(
        *by,
        "game_date",
        f"sum(n) {window} AS n_games",
        f"sum(n_right) {window} / sum(n) {window} AS accuracy",
        f"sum(n_home_wins) {window} / sum(n) {window} AS home_baseline",
    )


def paired_run_comparison(scored: DataFrame) -> DataFrame:
    """Compute McNemar's contingency table and statistic for each pair of runs, over the games both predicted.

    ``scored`` has one row per ``run_name`` and ``game_id``. Games are first grouped by which runs predicted them
    correctly and incorrectly, so run pairs are generated for those few patterns rather than for every game.
    """
    run_results_expr = "sort_array(collect_list(struct(run_name, prediction = label AS is_right))) AS verdicts"
    patterns = aggregate(
        aggregate(scored, ["game_id"], run_results_expr), ["verdicts"], "count(*) AS n"
    )
    pairs = (
        patterns.selectExpr("*", "posexplode(verdicts) AS (place, a)")
        .selectExpr(
            "n", "a", "explode(slice(verdicts, place + 2, size(verdicts))) AS b"
        )
        .selectExpr("*", "a.run_name AS run_a", "b.run_name AS run_b")
    )
    contingency_table = aggregate(
        pairs,
        ["run_a", "run_b"],
        "sum(n) AS n_games",
        "sum(IF(a.is_right AND b.is_right, n, 0)) AS both_right",
        "sum(IF(a.is_right AND NOT b.is_right, n, 0)) AS only_a",
        "sum(IF(b.is_right AND NOT a.is_right, n, 0)) AS only_b",
        "sum(IF(a.is_right OR b.is_right, 0, n)) AS both_wrong",
    )
    return contingency_table.selectExpr(
        "*", "try_divide(pow(only_a - only_b, 2), only_a + only_b) AS chi_square"
    )
