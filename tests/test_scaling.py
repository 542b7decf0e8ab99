"""Tests for the physical plan properties that determine whether queries scale on a cluster."""

import re
from collections import Counter

import pytest

from homestand.cli import QUERIES
from homestand.frames import salted_join
from homestand.operators import drift, teams
from homestand.queries.teams import TEAM_STRENGTH_RATINGS_SQL
from homestand.queries.tokens import VOCABULARY_COVERAGE_SQL
from homestand.sources import tables
from tests.support import assert_matches_sql, session_settings

LAZY_QUERIES = [
    "attribute_ablation",
    "attribute_drift",
    "class_weights",
    "paired_run_comparison",
    "preview_examples",
    "prior_record_baseline",
    "roc_auc",
    "root_split_candidates",
    "threshold_sweep",
    "token_win_rates",
    "tree_rules",
    "vocabulary_coverage",
    "vocabulary_index_drift",
]
ROW_WISE_QUERIES = [
    "assemble_tokens",
    "filter_complete",
    "parse_gamelog",
    "predict_games",
    "quoting_shift_audit",
    "rejected_lines",
    "split_train_test",
    "vectorize_tokens",
]


@pytest.fixture
def plan_of(spark, odd_dir, monkeypatch, capsys):
    """Return a function that gets a query's plan, with input repartitioning disabled as it is for large tables."""
    monkeypatch.setattr(tables, "_MIN_BYTES_PER_CORE", 0)

    def explain(name, run=False):
        result_df = QUERIES[name](spark, odd_dir)
        if run:
            result_df.collect()
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_plan_has_no_cross_joins_or_python_udfs(plan_of, name):
    assert not re.search("Cartesian|NestedLoop|Python", plan_of(name))


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_need_no_shuffle(plan_of, name):
    assert not re.search("Exchange|Join|Python", plan_of(name))


@pytest.mark.parametrize("name", ["rejected_lines", "project_games", "cleaning_audit"])
def test_each_line_is_parsed_once(plan_of, name):
    assert plan_of(name).count("regexp_replace") == 1


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("count_games")
    assert "ReadSchema: struct<season:int,vis_score:string,home_score:string>" in plan
    assert "In(season, [2019,2020])" in plan
    assert "team" not in plan_of("confusion_matrix")


def test_fit_vocabulary_reuses_token_count_exchange(plan_of):
    assert "ReusedExchange" in plan_of("fit_vocabulary", run=True)


def test_frequent_token_sketches_merge_in_two_stages(plan_of):
    exchanges = re.findall(
        r"Arguments: (hashpartitioning\(\w+|SinglePartition)",
        plan_of("approx_frequent_tokens"),
    )
    assert exchanges == ["hashpartitioning(merge_group", "SinglePartition"]


def test_salted_join_distributes_hot_key_without_aqe(spark):
    skewed_df = spark.range(9000).selectExpr("id", "IF(id < 8000, 0, id) AS key")
    lookup_df = spark.range(8500).selectExpr("id AS key", "id + 1 AS value")
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        rows = (
            salted_join(skewed_df, lookup_df, ["key"], "id", "left")
            .selectExpr("*", "spark_partition_id() task")
            .collect()
        )
    assert sorted(row.id for row in rows) == list(range(9000))
    assert all(row.value == (row.key + 1 if row.key < 8500 else None) for row in rows)
    assert max(Counter(row.task for row in rows).values()) < 2 * 9000 / 8


def test_team_ratings_match_sql_without_broadcast(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(teams, "MAX_BROADCAST_BYTES", 0)
    ratings_df = teams.team_strength_ratings(
        tables.read_table(spark, odd_dir, "games"), n_updates=3
    )
    assert_matches_sql(
        ratings_df, TEAM_STRENGTH_RATINGS_SQL.replace("step = 20", "step = 3"), odd_dir
    )


def test_vocabulary_coverage_matches_sql_when_batched_without_broadcast(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(drift, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(drift, "_MODELS_PER_SCAN", 3)
    assert_matches_sql(
        QUERIES["vocabulary_coverage"](spark, odd_dir), VOCABULARY_COVERAGE_SQL, odd_dir
    )
