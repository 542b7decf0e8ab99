"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from homestand.cli import QUERIES
from homestand.queries import (
    corrections,
    examples,
    forecasts,
    logs,
    stored_models,
    streams,
    teams,
    tokens,
)
from tests.made_up import write_tables
from tests.support import assert_matches_sql, assert_rows_equal, sample_dir

SQL_BY_QUERY = {
    logs.cleaning_audit: logs.CLEANING_AUDIT_SQL,
    logs.field_fill_profile: logs.FIELD_FILL_PROFILE_SQL,
    logs.parse_gamelog: logs.PARSE_GAMELOG_SQL,
    logs.project_games: logs.PROJECT_GAMES_SQL,
    logs.quoting_shift_audit: logs.QUOTING_SHIFT_AUDIT_SQL,
    logs.rejected_lines: logs.REJECTED_LINES_SQL,
    examples.assemble_tokens: examples.ASSEMBLE_TOKENS_SQL,
    examples.class_priors: examples.CLASS_PRIORS_SQL,
    examples.class_weights: examples.CLASS_WEIGHTS_SQL,
    examples.count_games: examples.COUNT_GAMES_SQL,
    examples.filter_by_label: examples.FILTER_BY_LABEL_SQL,
    examples.filter_complete: examples.FILTER_COMPLETE_SQL,
    examples.label_home_win: examples.LABEL_HOME_WIN_SQL,
    examples.tag_sides: examples.TAG_SIDES_SQL,
    tokens.attribute_drift: tokens.ATTRIBUTE_DRIFT_SQL,
    tokens.fit_vocabulary: tokens.FIT_VOCABULARY_SQL,
    tokens.preview_examples: tokens.PREVIEW_EXAMPLES_SQL,
    tokens.root_split_candidates: tokens.ROOT_SPLIT_CANDIDATES_SQL,
    tokens.token_win_rates: tokens.TOKEN_WIN_RATES_SQL,
    tokens.vectorize_other_season: tokens.VECTORIZE_OTHER_SEASON_SQL,
    tokens.vectorize_tokens: tokens.VECTORIZE_TOKENS_SQL,
    tokens.vocabulary_coverage: tokens.VOCABULARY_COVERAGE_SQL,
    tokens.vocabulary_index_drift: tokens.VOCABULARY_INDEX_DRIFT_SQL,
    stored_models.attribute_ablation: stored_models.ATTRIBUTE_ABLATION_SQL,
    stored_models.backtest_stored_models: stored_models.BACKTEST_STORED_MODELS_SQL,
    stored_models.leaf_season_stability: stored_models.LEAF_SEASON_STABILITY_SQL,
    stored_models.predict_games: stored_models.PREDICT_GAMES_SQL,
    stored_models.tree_rules: stored_models.TREE_RULES_SQL,
    forecasts.accuracy_score: forecasts.ACCURACY_SCORE_SQL,
    forecasts.calibration_bins: forecasts.CALIBRATION_BINS_SQL,
    forecasts.classification_scores: forecasts.CLASSIFICATION_SCORES_SQL,
    forecasts.confusion_matrix: forecasts.CONFUSION_MATRIX_SQL,
    forecasts.f1_score: forecasts.F1_SCORE_SQL,
    forecasts.paired_run_comparison: forecasts.PAIRED_RUN_COMPARISON_SQL,
    forecasts.precision_score: forecasts.PRECISION_SCORE_SQL,
    forecasts.prediction_pairs: forecasts.PREDICTION_PAIRS_SQL,
    forecasts.probability_losses: forecasts.PROBABILITY_LOSSES_SQL,
    forecasts.recall_score: forecasts.RECALL_SCORE_SQL,
    forecasts.roc_auc: forecasts.ROC_AUC_SQL,
    forecasts.rolling_accuracy: forecasts.ROLLING_ACCURACY_SQL,
    forecasts.team_error_slices: forecasts.TEAM_ERROR_SLICES_SQL,
    forecasts.threshold_sweep: forecasts.THRESHOLD_SWEEP_SQL,
    corrections.apply_corrections: corrections.APPLY_CORRECTIONS_SQL,
    corrections.correction_label_changes: corrections.CORRECTION_LABEL_CHANGES_SQL,
    teams.prior_record_baseline: teams.PRIOR_RECORD_BASELINE_SQL,
    teams.team_side_records: teams.TEAM_SIDE_RECORDS_SQL,
    teams.team_strength_ratings: teams.TEAM_STRENGTH_RATINGS_SQL,
    streams.stream_apply_corrections: streams.STREAM_APPLY_CORRECTIONS_SQL,
    streams.stream_cleaning_audit: streams.STREAM_CLEANING_AUDIT_SQL,
    streams.stream_ingest_gamelog: streams.STREAM_INGEST_GAMELOG_SQL,
    streams.stream_predict_games: streams.STREAM_PREDICT_GAMES_SQL,
    streams.stream_settle_forecasts: streams.STREAM_SETTLE_FORECASTS_SQL,
    streams.stream_token_counts: streams.STREAM_TOKEN_COUNTS_SQL,
}
QUERIES_WITH_SQL = [query.__name__ for query in SQL_BY_QUERY]


@pytest.fixture(scope="module")
def folders(odd_dir, tmp_path_factory):
    return {"odd": odd_dir, "empty": write_tables(tmp_path_factory.mktemp("empty"))}


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql(spark, folders, name, tables):
    query = QUERIES[name]
    data_dir = sample_dir("sf0.001") if tables == "sample" else folders[tables]
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERIES_WITH_SQL, "prune_stored_trees"})
)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, folders, name):
    assert QUERIES[name](spark, folders["empty"]).collect() == []


def test_pruning_without_games_keeps_only_root_nodes(spark, folders):
    nodes_df = stored_models.prune_stored_trees(spark, folders["empty"])
    assert_rows_equal(
        nodes_df.select("node_idx", "is_leaf", "n_games"), [(0, True, 0)] * 3
    )
