"""Bootstrap confidence intervals for accuracy and F1."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestand.defaults import SEED
from homestand.functions.metrics import CONFUSION_CELLS
from homestand.operators.evaluation import classification_scores


def bootstrap_intervals(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    confidence: float = 0.95,
    n_resamples: int = 100_000,
    seed: int = SEED,
) -> DataFrame:
    """Return percentile bootstrap intervals per group as ``(metric, n_games, score, ci_low, ci_high)`` rows.

    Both metrics depend only on the four confusion matrix counts, which follow a multinomial distribution when
    games are sampled with replacement. The input is therefore scanned once, and resampling cost is independent
    of the number of games. Resamples in which a metric is undefined are skipped.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def bootstrap_group(counts: np.ndarray, group_seed: int) -> list[list[float]]:
        n_games = counts.sum()
        tn, fp, fn, tp = (
            np.random.default_rng(group_seed)
            .multinomial(n_games, counts / n_games, n_resamples)
            .T
        )
        has_f1 = tn < n_games
        accuracy = (tn + tp) / n_games
        f1 = 2 * tp[has_f1] / (2 * tp + fp + fn)[has_f1]
        return [
            (
                np.quantile(samples, quantiles, method="inverted_cdf").tolist()
                if samples.size
                else []
            )
            for samples in (accuracy, f1)
        ]

    @F.pandas_udf("accuracy array<double>, f1 array<double>")
    def compute_intervals(counts: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(bootstrap_group, counts, seeds), columns=["accuracy", "f1"]
        )

    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1)
    unpivot_expr = "stack(2, 'accuracy', accuracy, ends.accuracy, 'f1', f1, ends.f1) AS (metric, score, ci)"
    return (
        classification_scores(scored_df, by)
        .where("n_games > 0")
        .withColumn("ends", compute_intervals(F.array(*CONFUSION_CELLS), group_seed))
        .selectExpr(*by, "n_games", unpivot_expr)
        .selectExpr(
            *by,
            "metric",
            "n_games",
            "score",
            "get(ci, 0) AS ci_low",
            "get(ci, 1) AS ci_high",
        )
    )
