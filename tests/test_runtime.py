"""Tests for checkpoint directories, bounded collects and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from cohortline import cli
from cohortline.errors import StudyError, UnusableInputError
from cohortline.runtime import (
    collect_summary,
    map_concurrently,
    materialize,
    materialize_result,
    get_checkpoint_dir,
)
from cohortline.sources import filesystem


def make_fake_cluster_session(conf):
    """Return a stub cluster session whose SparkContext has no checkpoint directory set."""
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda _: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(StudyError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_cluster_session({}))


def test_collect_summary_raises_instead_of_truncating(spark):
    assert len(collect_summary(spark.range(3), "rows", limit=3)) == 3
    with pytest.raises(UnusableInputError, match="at most 3 rows"):
        collect_summary(spark.range(4), "rows", limit=3)


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "test")
    assert map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("owner")), range(20)
    ) == [(n, "test") for n in range(20)]


def test_materialize_result_removes_intermediates_and_keeps_final_result(spark):
    def build_result():
        first_df, second_df = map_concurrently(
            spark, lambda n: materialize(spark.range(n)), [2, 3]
        )
        return first_df.union(second_df)

    existing_paths = set(Path(get_checkpoint_dir(spark)).iterdir())
    assert materialize_result(spark, build_result).count() == 5
    assert len(set(Path(get_checkpoint_dir(spark)).iterdir()) - existing_paths) == 1


def test_remove_created_dir_rejects_dir_not_created_by_this_run(spark, tmp_path):
    with pytest.raises(KeyError):
        filesystem.remove_created_dir(spark, str(tmp_path))
    assert tmp_path.is_dir()


def test_cli_runs_named_query_and_exports_result(spark, odd_dir, tmp_path):
    assert (
        cli.main(
            ["query", odd_dir, "class_distribution", "--output", f"{tmp_path}/result"]
        )
        == 0
    )
    assert cli.main(["export", f"{tmp_path}/result", f"{tmp_path}/csv"]) == 0
    assert cli.main(["export", f"{tmp_path}/csv", f"{tmp_path}/csv"]) == 1
    assert (
        spark.read.csv(f"{tmp_path}/csv", header=True)
        .filter("survey_year = 'all'")
        .first()
        .n_rows
        == "200"
    )


def test_failed_job_prints_error_and_returns_exit_code_one(spark, tmp_path, capsys):
    assert cli.main(["select", f"{tmp_path}/absent", f"{tmp_path}/out"]) == 1
    assert "no data set at" in capsys.readouterr().err
