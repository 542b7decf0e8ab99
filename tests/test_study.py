import math

import pytest

from homestand import cli
from homestand.models.store import load_models
from homestand.models.training import TreeSettings
from homestand.operators.vectors import Vectorizer
from homestand.plans.study import StudyDesign, run_study
from tests import brute_force
from tests.made_up import make_log_line, random_games
from tests.support import assert_rows_equal

GAMES = random_games(700, seed=31, dirt=0.02)
SEASONS = (2017, 2019, 2020, 2021)
STUMP_SETTINGS = TreeSettings(max_depth=1)


def build_log_lines(season):
    return [
        "made,up,header",
        *(make_log_line(game) for game in GAMES if game["season"] == season),
        "",
    ]


def build_examples(*seasons):
    return list(
        filter(
            None,
            (
                brute_force.to_example(game)
                for game in GAMES
                if game["season"] in seasons
            ),
        )
    )


@pytest.fixture(scope="module")
def logs(tmp_path_factory):
    logs_dir = tmp_path_factory.mktemp("logs")
    for season in SEASONS:
        (logs_dir / f"{season}_games.csv").write_text(
            "".join(f"{line}\n" for line in build_log_lines(season)), encoding="utf-8"
        )
    return str(logs_dir)


@pytest.fixture(scope="module")
def output(spark, logs, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("study"))
    cli.main(["study", logs, output_dir])
    return output_dir


@pytest.fixture(scope="module")
def report(spark, output):
    return {
        (row.experiment, row.season): row
        for row in spark.read.parquet(f"{output}/report").collect()
    }


def test_report_counts_reconcile_with_input(report):
    assert sorted(report) == [
        ("backtest", 2019),
        ("backtest", 2020),
        ("holdout", 2021),
        ("pooled", 2021),
    ]
    holdout = report["holdout", 2021]
    assert abs(holdout.n_train - 0.7 * holdout.n_games) < 2 * math.sqrt(holdout.n_games)
    for (experiment, season), row in report.items():
        labels = [label for label, _ in build_examples(season)]
        assert (row.n_lines, row.n_games, row.n_home_wins) == (
            len(build_log_lines(season)),
            len(labels),
            sum(labels),
        )
        assert row.n_train == (
            len(build_examples(2019, 2020))
            if experiment == "pooled"
            else holdout.n_train
        )
        assert row.n_test == row.n_games - (
            row.n_train if experiment == "holdout" else 0
        )
        assert row.n_test == row.tn + row.fp + row.fn + row.tp
        assert row.accuracy > 0.7


def test_stored_models_reproduce_report(spark, output, report):
    trees = load_models(spark, f"{output}/models").trees
    for model, key in [
        ("holdout", ("backtest", 2019)),
        ("holdout", ("backtest", 2020)),
        ("pooled", ("pooled", 2021)),
    ]:
        row = report[key]
        assert (row.tn, row.fp, row.fn, row.tp) == brute_force.compute_confusion_counts(
            trees[model], build_examples(row.season)
        )


def test_holdout_train_and_test_sets_cover_full_season(spark, output, report):
    rules = (
        spark.read.parquet(f"{output}/rules").filter("model_name = 'holdout'").collect()
    )
    train_fp = sum(rule.n_games - rule.n_home_wins for rule in rules if rule.prediction)
    train_tp = sum(rule.n_home_wins for rule in rules if rule.prediction)
    _, fp, _, tp = brute_force.compute_confusion_counts(
        load_models(spark, f"{output}/models").trees["holdout"], build_examples(2021)
    )
    assert (report["holdout", 2021].fp, report["holdout", 2021].tp) == (
        fp - train_fp,
        tp - train_tp,
    )


def test_previews_encode_each_season_with_each_model_vocabulary(spark, output):
    previews_df = spark.read.parquet(f"{output}/previews")
    expected_counts = [
        (model, season, 10)
        for model in ("holdout", "pooled")
        for season in (2019, 2020, 2021)
    ]
    assert_rows_equal(
        previews_df.groupBy("model_name", "season").count(), expected_counts
    )
    vocabulary = brute_force.vocabulary(build_examples(2019, 2020))
    for row in previews_df.filter("model_name = 'pooled'").collect():
        expected_features = [
            f"{i}:{row.tokens.count(token)}"
            for i, token in enumerate(vocabulary)
            if token in row.tokens
        ]
        assert row.features == " ".join(expected_features)


@pytest.mark.parametrize("experiment", ["holdout", "backtest", "pooled"])
def test_single_experiment_matches_its_rows_in_full_report(
    spark, logs, report, tmp_path, experiment
):
    result_df = run_study(
        spark, logs, str(tmp_path), experiments=[experiment], keep_models=False
    )
    assert_rows_equal(
        result_df, [row for row in report.values() if row.experiment == experiment]
    )


def test_backtest_scores_features_encoded_with_holdout_vocabulary(
    spark, logs, output, tmp_path, monkeypatch
):
    vocabulary_sizes = []
    original_transform = Vectorizer.transform

    def transform_with_unknown_tokens(vectorizer, examples):
        vocabulary_sizes.append(vectorizer.size)
        return original_transform(
            vectorizer,
            examples.selectExpr("* EXCEPT (tokens)", "array('unknown') AS tokens"),
        )

    monkeypatch.setattr(Vectorizer, "transform", transform_with_unknown_tokens)
    result_df = run_study(
        spark, logs, str(tmp_path), experiments=["backtest"], keep_models=False
    )
    model = load_models(spark, f"{output}/models", ["holdout"])
    confusion_counts = {
        season: brute_force.compute_confusion_counts(
            model.trees["holdout"], [(y, []) for y, _ in build_examples(season)]
        )
        for season in (2019, 2020)
    }
    assert_rows_equal(
        result_df.select("season", "tn", "fp", "fn", "tp"),
        [(season, *row) for season, row in confusion_counts.items()],
    )
    assert vocabulary_sizes == [model.vocabulary().count()]


@pytest.mark.parametrize("method", ["hash", "random"])
def test_study_command_applies_file_mapping_and_split_options(
    spark, logs, tmp_path, method
):
    file_args = [f"2030={logs}/{season}_games.csv" for season in (2019, 2021)]
    options = f"--season 2030 --experiments holdout --max-depth 0 --train-share 0.2 --split-method {method}"
    cli.main(["study", *file_args, str(tmp_path), *options.split()])
    [row] = spark.read.parquet(f"{tmp_path}/report").collect()
    assert row.n_games == len(build_examples(2019, 2021)) == row.n_train + row.n_test
    assert abs(row.n_train - 0.2 * row.n_games) < 2 * math.sqrt(row.n_games)


def test_holdout_vocabulary_includes_test_set_only_when_scope_is_all(
    spark, logs, output, tmp_path
):
    def load_vocabulary(output_dir):
        return [
            row.token
            for row in sorted(
                load_models(spark, f"{output_dir}/models", ["holdout"])
                .vocabulary()
                .collect()
            )
        ]

    run_study(
        spark,
        logs,
        str(tmp_path),
        StudyDesign(tree=STUMP_SETTINGS, vocabulary_scope="all"),
        ["holdout"],
    )
    assert load_vocabulary(tmp_path) == brute_force.vocabulary(build_examples(2021))
    assert set(load_vocabulary(output)) < set(load_vocabulary(tmp_path))


@pytest.mark.parametrize(
    "season, others, rows",
    [(2017, (1990,), [("holdout", 2017)]), (1990, (2019,), []), (1990, (), [])],
)
def test_skips_experiments_with_empty_train_or_test_set(
    spark, logs, tmp_path, season, others, rows
):
    result_df = run_study(
        spark, logs, str(tmp_path), StudyDesign(season, others, tree=STUMP_SETTINGS)
    )
    assert_rows_equal(result_df.select("experiment", "season"), rows)


def test_study_rejects_existing_output_and_invalid_config(spark, logs, output):
    with pytest.raises(FileExistsError, match="earlier study"):
        run_study(spark, logs, output)
    with pytest.raises(ValueError, match="experiments"):
        run_study(spark, logs, output, experiments=["guess"])
    with pytest.raises(ValueError, match="only once"):
        StudyDesign(2021, (2020, 2021))


def test_ingest_command_prints_load_summary(spark, logs, tmp_path, capsys):
    cli.main(["ingest", logs, str(tmp_path), "--seasons", "2019"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        f"|2019|accepted|{len(build_examples(2019))}|" in stdout
        and "|2021|" not in stdout
    )


def test_query_command_writes_result(spark, odd_dir, tmp_path):
    cli.main(["query", "class_priors", odd_dir, "--output", str(tmp_path / "priors")])
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "priors")),
        cli.QUERIES["class_priors"](spark, odd_dir).collect(),
    )
