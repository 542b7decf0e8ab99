from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from homestand.models.boosting import fit_boosted_trees
from homestand.models.training import fit_tree
from homestand.sources.season_files import read_season_files, write_season_files
from homestand.sources.storage import (
    HadoopFileSystem,
    new_scratch_path,
    temporary_folder,
    write_table,
)
from homestand.sources.tables import read_table
from homestand.sources.versioned import VersionedTable
from tests.made_up import make_df
from tests.support import assert_rows_equal, stopping_at

SCHEMA = "id int, value string, season int"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "a table"), SCHEMA, partition_by=["season"]
    )


def session_without_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_nested_temporary_folder_cleanup_preserves_outer_folder(spark):
    with temporary_folder(spark) as outer:
        with temporary_folder(spark) as inner:
            write_table(spark.range(1), f"{inner}/rows")
        assert Path(outer).exists() and not Path(inner).exists()


def test_scratch_path_falls_back_to_local_dir_only_in_local_mode():
    first, second = (
        Path(new_scratch_path(session_without_shared_folder("local[2]"), "x"))
        for _ in range(2)
    )
    assert first.parent == second.parent and first.parents[1].is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            new_scratch_path(session_without_shared_folder(master), "x")


@pytest.mark.parametrize("fit", [fit_tree, fit_boosted_trees])
def test_training_on_cluster_fails_fast_without_checkpoint_dir(fit):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        fit(SimpleNamespace(sparkSession=session_without_shared_folder("yarn")))


def test_writes_do_not_overwrite_existing_paths(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = str(tmp_path / "note")
    fs.publish_text(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "first"


def test_season_files_round_trip(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "gamelog_lines").select("season", "line")
    write_season_files(lines_df, str(tmp_path / "logs"))
    assert_rows_equal(
        read_season_files(spark, str(tmp_path / "logs")), lines_df.collect()
    )


def test_infers_season_from_path_and_skips_unrequested_seasons(spark, tmp_path):
    (tmp_path / "2018").mkdir()
    (tmp_path / "2021_games.csv").write_bytes(b"a\r\n\r\nb")
    season_by_file = {
        "log 2019.txt": 2019,
        "club0042_2021.csv": 2021,
        "20190401_games.csv": 2019,
        "2018/games.csv": 2018,
    }
    for name in season_by_file:
        (tmp_path / name).write_text(name)
    # This deliberately corrupt archive would fail the job if it were read.
    (tmp_path / "2020.csv.gz").write_text("not gzip")
    expected = [
        (2021, "a"),
        (2021, ""),
        (2021, "b"),
        *((season, name) for name, season in season_by_file.items()),
    ]
    assert_rows_equal(
        read_season_files(spark, str(tmp_path), [2018, 2019, 2021]), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "notes.txt",
        "part-00000-ab12cd34-2019-4821-8abc-0123456789ab.txt",
        "2019-2020.csv",
        "2020/2021.csv",
    ],
)
def test_missing_or_ambiguous_year_raises_error_with_file_name(spark, tmp_path, name):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("a\n")
    with pytest.raises(ValueError, match=name):
        read_season_files(spark, str(tmp_path), [2021])


def test_explicit_mapping_assigns_season_regardless_of_file_name(spark, tmp_path):
    path_a, path_b, path_c, corrupt_path = (
        str(tmp_path / name) for name in ("1999.csv", "b.csv", "c.csv", "d.csv.gz")
    )
    for path in (path_a, path_b, path_c, corrupt_path):
        Path(path).write_text(path)
    lines_df = read_season_files(
        spark, {2021: path_a, 2020: [path_b, path_c], 2019: corrupt_path}, [2020, 2021]
    )
    assert_rows_equal(lines_df, [(2021, path_a), (2020, path_b), (2020, path_c)])
    with pytest.raises(ValueError, match="1999.csv is listed for both 2021 and 2020"):
        read_season_files(spark, {2021: path_a, 2020: str(tmp_path)})
    with pytest.raises(AnalysisException, match="absent.csv"):
        read_season_files(spark, {2021: str(tmp_path / "absent.csv")})


def test_append_is_idempotent_per_step(spark, table):
    assert not table.exists() and table.read().collect() == []
    for step in (0, 0, 1, 0):
        table.append(make_df(spark, [(step, "x", 2021)], SCHEMA), [step])
    unchanged_df = table.read_unchanged()
    added_df = table.read_last_change()
    assert_rows_equal(unchanged_df, [(0, "x", 2021)])
    assert_rows_equal(added_df, [(1, "x", 2021)])


def test_compaction_preserves_rows_last_change_and_step(spark, table):
    for step in range(4):
        table.append(make_df(spark, [(step, "x", 2021)], SCHEMA), [step])
    table.compact("id")
    unchanged_df = table.read_unchanged()
    added_df = table.read_last_change()
    assert_rows_equal(unchanged_df.select("id"), [(0,), (1,), (2,)])
    assert_rows_equal(added_df.select("id"), [(3,)])
    assert (
        len(unchanged_df.inputFiles()) == 1
        and table.has_reached([3])
        and not table.has_reached([4])
    )


def test_periodic_compaction_skips_compacted_files_until_new_data_matches_their_size(
    spark, table
):
    files_by_step = []
    for step in range(10):
        table.append(make_df(spark, [(step, "x", 2021)], SCHEMA), [step])
        table.compact("id", min_writes=3)
        files_by_step.append(set(table.read_unchanged().inputFiles()))
    assert list(map(len, files_by_step)) == [0, 1, 2, 1, 2, 3, 2, 3, 4, 1]
    assert files_by_step[3] < files_by_step[8] and table.read().count() == 10


def test_read_includes_commits_from_another_writer(spark, table, tmp_path):
    table.append(make_df(spark, [(1, "a", 2021)], SCHEMA))
    VersionedTable(spark, str(tmp_path / "a table"), SCHEMA, ["season"]).append(
        make_df(spark, [(2, "b", -1)], SCHEMA)
    )
    assert_rows_equal(table.read().select("id"), [(1,), (2,)])
    assert_rows_equal(table.read(partitions=[-1, 5]).select("id"), [(2,)])


def test_merge_rewrites_only_files_with_matching_keys(spark, table):
    table.append(
        make_df(
            spark, [(1, "a", 2021), (2, "b", 2021), (3, "c", 2020)], SCHEMA
        ).coalesce(1)
    )
    table.append(make_df(spark, [(4, "d", 2021)], SCHEMA))
    snapshot_df = table.read()
    table.merge(
        make_df(spark, [(1,)], "id int"),
        lambda df: df.selectExpr("id", "upper(value) AS value", "season"),
    )
    assert_rows_equal(table.read().select("value"), ["A", "B", "c", "d"])
    assert_rows_equal(snapshot_df.select("value"), ["a", "b", "c", "d"])


def test_interrupted_write_leaves_table_unchanged_and_orphan_files_deletable(
    spark, table
):
    table.append(make_df(spark, [(1, "a", 2021)], SCHEMA))
    with stopping_at("versions"):
        table.replace(make_df(spark, [(2, "b", 2021)], SCHEMA))
    [orphan_file] = table.unused_files()
    Path(orphan_file).unlink()
    assert_rows_equal(table.read(), [(1, "a", 2021)])
