"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle every value."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from homestand.frames import aggregate
from homestand.functions.instants import utc_date
from homestand.operators.forecasts import HAS_PROBABILITY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14
# A frequent-items sketch that tracks m tokens overcounts by at most 3.5 / m of all occurrences.
_FREQUENT_ITEMS_ERROR = 3.5
# With a million tasks, each merge in the two-level aggregation combines about a thousand sketches.
_MERGE_GROUPS = 1024
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(examples: DataFrame) -> DataFrame:
    """Estimate the distinct token count per season and cumulatively across seasons."""
    season_sketches = aggregate(
        examples.selectExpr("season", "explode_outer(tokens) AS token"),
        ["season"],
        "count(token) AS n_occurrences",
        f"hll_sketch_agg(token, {_LOG2_REGISTERS}) AS sketch",
    )
    return season_sketches.selectExpr(
        "season",
        "n_occurrences",
        "hll_sketch_estimate(sketch) AS season_tokens",
        "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY season)) AS pooled_tokens",
    )


def approx_frequent_tokens(examples: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every token with at least ``min_share`` of all occurrences, and none with less than half that share.

    Each count is off by at most ``min_share / 4`` of all occurrences. Each task builds one sketch, and the
    sketches are merged in two levels so that no single task reads them all.
    """
    max_error = min_share / 4
    n_reported = math.ceil(2 / min_share)
    n_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / max_error)
    bags = examples.selectExpr(
        "tokens", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
    )
    partial_sketches = aggregate(
        bags.selectExpr("merge_group", "explode_outer(tokens) AS token").filter(
            "token IS NOT NULL"
        ),
        ["merge_group"],
        f"approx_top_k_accumulate(token, {n_tracked}) AS sketch",
        "count(*) AS n",
    )
    # Spark fails when combining zero sketches. Grouping by a constant makes empty input return no rows instead.
    estimates = aggregate(
        partial_sketches.repartition(1).selectExpr("*", "0 AS everything"),
        ["everything"],
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_reported}) AS head",
        "sum(n) AS n_occurrences",
    )
    top_tokens = estimates.selectExpr(
        "inline(head) AS (token, approx_count)", "n_occurrences"
    )
    return top_tokens.filter(
        f"approx_count >= {min_share - max_error}D * n_occurrences"
    )


def approx_probability_quantiles(
    forecasts: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of the published probabilities per run and UTC month, including superseded forecasts."""
    published = forecasts.filter(HAS_PROBABILITY).selectExpr(
        "forecast_id",
        "run_name",
        f"trunc({utc_date('scored_at')}, 'month') AS scored_month",
        "p_home",
    )
    quantile_levels = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    monthly_quantiles = aggregate(
        published.distinct(),
        ["run_name", "scored_month"],
        "count(*) AS n_forecasts",
        f"percentile_approx(p_home, array({quantile_levels}), {_QUANTILE_ACCURACY}) AS quantiles",
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), quantiles)"
    )
    exploded = monthly_quantiles.selectExpr(
        "*", f"explode({percentile_map}) AS (pct, p_home)"
    )
    return exploded.select("run_name", "scored_month", "pct", "n_forecasts", "p_home")
