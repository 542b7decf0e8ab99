import itertools
import math
import random

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from homestand.operators.bootstrap import bootstrap_intervals
from homestand.operators.evaluation import (
    classification_scores,
    confusion_matrix,
    prediction_pairs,
)
from homestand.operators.probability import roc_auc, threshold_sweep
from homestand.queries import forecasts
from tests.made_up import make_df
from tests.support import assert_rows_equal, run_duckdb_query

PREDICTIONS_SCHEMA = "label int, prediction int"
PROBABILITIES_SCHEMA = "label int, p_home double"
LABEL_PREDICTION_PAIRS = [(1, 1)] * 4 + [(1, 0)] + [(0, 1)] * 3 + [(0, 0)] * 2


def compute_scores(predictions_df, **columns):
    return classification_scores(predictions_df, **columns).select(
        "precision", "recall", "f1", "accuracy"
    )


def test_scores_match_hand_computed_values_with_default_and_swapped_columns(spark):
    predictions_df = make_df(spark, LABEL_PREDICTION_PAIRS, PREDICTIONS_SCHEMA)
    assert_rows_equal(compute_scores(predictions_df), [(4 / 7, 4 / 5, 2 / 3, 3 / 5)])
    assert_rows_equal(
        compute_scores(predictions_df, label="prediction", prediction="label"),
        [(4 / 5, 4 / 7, 2 / 3, 3 / 5)],
    )


def test_scores_match_mllib_evaluator(spark):
    predictions_df = make_df(spark, LABEL_PREDICTION_PAIRS, PREDICTIONS_SCHEMA)
    metric_names = ["precisionByLabel", "recallByLabel", "fMeasureByLabel", "accuracy"]
    evaluators = [
        MulticlassClassificationEvaluator(metricName=name, metricLabel=1.0)
        for name in metric_names
    ]
    assert_rows_equal(
        compute_scores(predictions_df),
        [
            [
                evaluator.evaluate(prediction_pairs(predictions_df))
                for evaluator in evaluators
            ]
        ],
    )


def test_confusion_matrix_has_four_cells_for_single_class_predictions(spark):
    predictions_df = make_df(spark, [(1, 0), (0, 0)], PREDICTIONS_SCHEMA)
    assert_rows_equal(
        confusion_matrix(predictions_df), [(0, 0, 1), (0, 1, 0), (1, 0, 1), (1, 1, 0)]
    )
    assert_rows_equal(compute_scores(predictions_df), [(None, 0.0, 0.0, 0.5)])


def test_auc_is_exact_for_nearly_equal_probabilities(spark):
    rng = random.Random(1)
    spreads = [0, 1e-16, 1e-12, 1e-8, 1e-4, 0.4]
    rows = [
        (rng.randrange(2), rng.choice([0, 0.5]) + rng.choice(spreads) * rng.random())
        for _ in range(400)
    ]
    rows += [(1, 1.0), (0, 1.0), (0, 5e-324), (1, -0.0)]
    positives, negatives = (
        [p for label, p in rows if label == target_label] for target_label in (1, 0)
    )
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos, neg in itertools.product(positives, negatives)
    )
    assert_rows_equal(
        roc_auc(make_df(spark, rows, PROBABILITIES_SCHEMA)),
        [
            (
                len(positives),
                len(negatives),
                u_statistic / len(positives) / len(negatives),
            )
        ],
    )


def test_threshold_sweep_is_exact_for_adjacent_doubles(spark):
    probabilities = [
        math.nextafter(pct / 100, toward)
        for pct in range(101)
        for toward in (0, pct / 100, 1)
    ]
    sweep_df = threshold_sweep(
        make_df(spark, [(1, p) for p in probabilities], PROBABILITIES_SCHEMA)
    )
    assert_rows_equal(
        sweep_df.select("cutoff_pct", "tp"),
        [(pct, sum(p > pct / 100 for p in probabilities)) for pct in range(101)],
    )


def test_bootstrap_intervals_match_exhaustive_resampling(spark):
    pairs = [(1, 1), (1, 1), (1, 1), (0, 1), (0, 0), (1, 1)]
    scores_by_metric = {"accuracy": [], "f1": []}
    for resample in itertools.product(pairs, repeat=len(pairs)):
        tn = resample.count((0, 0))
        tp = resample.count((1, 1))
        scores_by_metric["accuracy"].append((tn + tp) / len(pairs))
        if tn < len(pairs):
            scores_by_metric["f1"].append(2 * tp / (tp + len(pairs) - tn))
    expected = [
        (
            metric,
            *(
                sorted(scores)[int(quantile * len(scores))]
                for quantile in (0.025, 0.975)
            ),
        )
        for metric, scores in scores_by_metric.items()
    ]
    assert_rows_equal(
        bootstrap_intervals(make_df(spark, pairs, PREDICTIONS_SCHEMA)).select(
            "metric", "ci_low", "ci_high"
        ),
        expected,
    )


def test_bootstrap_intervals_match_normal_approximation_for_large_samples(spark):
    weighted_df = make_df(
        spark,
        [(1, 1, 6 * 10**9), (1, 0, 4 * 10**9)],
        f"{PREDICTIONS_SCHEMA}, copies bigint",
    )
    row = bootstrap_intervals(weighted_df).filter("metric = 'accuracy'").first()
    margin = 1.96 * math.sqrt(0.6 * 0.4 / 10**10)
    assert [row.score - row.ci_low, row.ci_high - row.score] == pytest.approx(
        [margin, margin], rel=0.03
    )


def test_undefined_score_has_null_interval(spark):
    expected = [("accuracy", 2, 1.0, 1.0, 1.0), ("f1", 2, None, None, None)]
    assert_rows_equal(
        bootstrap_intervals(make_df(spark, [(0, 0), (0, 0)], PREDICTIONS_SCHEMA)),
        expected,
    )


def test_bootstrap_query_is_deterministic_and_intervals_contain_exact_scores(
    spark, odd_dir
):
    rows = forecasts.bootstrap_score_intervals(spark, odd_dir).collect()
    assert_rows_equal(forecasts.bootstrap_score_intervals(spark, odd_dir), rows)
    assert all(row.ci_low <= row.score <= row.ci_high for row in rows)
    for metric, sql in (
        ("accuracy", forecasts.ACCURACY_SCORE_SQL),
        ("f1", forecasts.F1_SCORE_SQL),
    ):
        exact_scores = [(row[0], row[-1]) for row in run_duckdb_query(sql, odd_dir)]
        assert_rows_equal(
            [(row.run_name, row.score) for row in rows if row.metric == metric],
            exact_scores,
        )
