"""Evaluate predicted probabilities. Input rows have a ``label`` and a ``p_home`` between 0 and 1."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.functions.metrics import METRIC_EXPRS
from homestand.functions.sql import over

# Nested log-scale buckets of p_home. There are under 2^20 coarse buckets, 2^21 fine buckets in each, and
# about 2^22 doubles per fine bucket. Zero has no logarithm, so it falls in the NULL bucket and sorts first.
_PROBABILITY_BUCKETS = {
    "coarse_band": f"floor(ln(p_home) * {2**10})",
    "fine_band": f"floor(ln(p_home) * {2**31})",
}
_MIN_PROBABILITY = 1e-15


def roc_auc(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC per group, counting ties as half. The AUC is NULL if only one class is present.

    To avoid sorting a group in a single task, concordant pairs are counted within each fine bucket, then across
    the fine buckets of each coarse bucket, then across coarse buckets. Each window partition has a bounded
    size, regardless of the number of games or the skew of their probabilities.
    """
    counts = aggregate(
        scored,
        [*by, "p_home"],
        "count_if(label = 1) AS wins",
        "count_if(label = 0) AS others",
    )
    counts = counts.selectExpr(
        "*",
        "0.5D * wins * others AS ordered",
        *(f"{expr} AS {name}" for name, expr in _PROBABILITY_BUCKETS.items()),
    )
    levels = [*_PROBABILITY_BUCKETS, "p_home"]
    while levels:
        order_key = levels.pop()
        partition_keys = [*by, *levels]
        counts = aggregate(
            counts.selectExpr(
                "*",
                f"sum(others) {over(partition_keys, order_key)} - others AS others_below",
            ),
            partition_keys,
            "sum(wins) AS wins",
            "sum(others) AS others",
            "sum(ordered + DOUBLE(wins) * others_below) AS ordered",
        )
    return counts.selectExpr(
        *by,
        "wins AS n_home_wins",
        "others AS n_others",
        "try_divide(ordered, DOUBLE(wins) * others) AS auc",
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute confusion counts and metrics for predicting a home win above each threshold, 0% to 100% in 1% steps."""
    # p_home * 100 has floating-point error, so use it only to find the nearest cutoff, then compare with that.
    nearest_cutoff = "rint(p_home * 100)"
    binned = scored.selectExpr(
        "*",
        f"INT({nearest_cutoff}) + INT(p_home > {nearest_cutoff} / 100) AS n_cutoffs_passed",
    )
    bin_counts = aggregate(
        binned,
        [*by, "n_cutoffs_passed"],
        "count_if(label = 1) AS wins",
        "count_if(label = 0) AS others",
    )
    predicts_home_win = "cutoff_pct < n_cutoffs_passed"
    counts = aggregate(
        bin_counts.selectExpr("*", "explode(sequence(0, 100)) AS cutoff_pct"),
        [*by, "cutoff_pct"],
        f"sum(IF({predicts_home_win}, 0, others)) AS tn",
        f"sum(IF({predicts_home_win}, others, 0)) AS fp",
        f"sum(IF({predicts_home_win}, 0, wins)) AS fn",
        f"sum(IF({predicts_home_win}, wins, 0)) AS tp",
    )
    return counts.selectExpr("*", *METRIC_EXPRS)


def calibration_bins(
    scored: DataFrame, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed home win rate in each of ``n_bins`` equal-width bins."""
    return aggregate(
        scored.selectExpr(
            "*", f"least(INT({n_bins:d} * p_home), {n_bins - 1:d}) AS bin_no"
        ),
        [*by, "bin_no"],
        "count(*) AS n_games",
        "avg(p_home) AS mean_p_home",
        "avg(label) AS win_rate",
    )


def probability_losses(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute Brier score, log loss and the baseline Brier score of always predicting the group's home win rate."""
    return aggregate(
        scored,
        by,
        "count(*) AS n_games",
        "avg((p_home - label) * (p_home - label)) AS brier",
        f"avg(-ln(greatest(IF(label = 1, p_home, 1 - p_home), {_MIN_PROBABILITY}D))) AS log_loss",
        "avg(label) * (1 - avg(label)) AS base_brier",
    )
