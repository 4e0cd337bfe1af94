"""Tests for jobs that maintain persisted tables: write behavior, partition isolation, and failure recovery."""

from datetime import datetime

import pytest

from cohortline.errors import UnusableInputError
from cohortline.jobs.cohort_table import CohortTable, filter_received_before
from cohortline.jobs.corrections import CurrentHistories
from cohortline.jobs.enrichment import build_wide_file
from cohortline.jobs.unique_cohort import build_unique_cohort
from cohortline.jobs.yearly_cohort import (
    build_cohorts_from_tables,
    get_quarantine_path,
    read_cohorts,
)
from cohortline.operators.attrition import join_attrition
from cohortline.operators.cohort import deduplicate_women, link_cohort
from cohortline.sources import filesystem
from cohortline.sources.datasets import read_csv
from cohortline.sources.snapshots import SnapshotTable
from tests.comparison import assert_rows_equal
from tests.samples import get_file_mtimes, make_module_dfs, make_eligible_woman


def fail_before_commit_marker(monkeypatch, step):
    """Run a step, simulating a crash after it writes its data but before it writes the commit marker."""

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(filesystem, "write_json", raise_connection_error)
        step()


def test_resume_processes_only_uncommitted_years(spark, tmp_path, monkeypatch):
    modules = make_module_dfs(
        spark,
        [
            make_eligible_woman(1, 2021),
            make_eligible_woman(1, 2022, v012=14.0),
            make_eligible_woman(1, 2023),
            make_eligible_woman(2, 2023),
        ],
    )
    table = CohortTable(spark, str(tmp_path))
    assert table.resume(modules, max_years=2) == [2021, 2022]
    fail_before_commit_marker(monkeypatch, lambda: table.resume(modules))
    assert (tmp_path / "anio=2023").is_dir() and table.read().count() == 1

    committed_mtimes = get_file_mtimes(tmp_path / "anio=2021")
    assert (
        table.resume(modules) == [2023]
        and get_file_mtimes(tmp_path / "anio=2021") == committed_mtimes
    )
    all_mtimes = get_file_mtimes(tmp_path)
    assert table.resume(modules) == [] and get_file_mtimes(tmp_path) == all_mtimes
    assert_rows_equal(
        table.status(), [(2021, 1, 1, 0, 1), (2022, 0, 0, 0, 1), (2023, 2, 2, 0, 2)]
    )


def test_refresh_overwrites_one_partition_unless_result_is_empty(spark, tmp_path):
    late_arrival = {"received_at": datetime(2025, 3, 1)}
    modules = make_module_dfs(
        spark,
        [
            make_eligible_woman(1, 2023),
            make_eligible_woman(2, 2023, **late_arrival),
            make_eligible_woman(1, 2024),
            make_eligible_woman(2, 2024, **late_arrival),
        ],
    )
    table = CohortTable(spark, str(tmp_path))
    table.build(filter_received_before(modules, "2025-03-01 00:00"))
    other_partition_mtimes = get_file_mtimes(tmp_path / "anio=2023")
    assert table.refresh(modules, 2024)["rows"] == {
        "anio": 2024,
        "rows_before": 1,
        "rows_after": 2,
    }
    assert table.refresh(modules, 2024)["rows"] == {
        "anio": 2024,
        "rows_before": 2,
        "rows_after": 2,
    }
    assert table.refresh(
        filter_received_before(modules, "2000-01-01 00:00"), 2024
    ).warnings
    assert_rows_equal(
        table.read().select("anio", "caseid"),
        [(2023, " 1 1"), (2024, " 1 1"), (2024, " 2 1")],
    )
    assert get_file_mtimes(tmp_path / "anio=2023") == other_partition_mtimes


def test_women_with_conflicting_rows_are_quarantined(spark, tmp_path):
    duplicates = {
        "health": [make_eligible_woman(1, qs26=2), make_eligible_woman(2, qs109=1)],
        "marital": [make_eligible_woman(1)],
        "women": [make_eligible_woman(3, v190=5, hhid="unexamined")],
    }
    cohort_df, report = build_unique_cohort(
        make_module_dfs(
            spark,
            [make_eligible_woman(1), make_eligible_woman(2), make_eligible_woman(3)],
            **duplicates,
        ),
        str(tmp_path),
    )
    assert_rows_equal(
        cohort_df.select("caseid", "n_copies"), [(" 1 1", 4), (" 3 1", 1)]
    )
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/quarantine"), [(2024, " 2 1", 2)])
    assert report["set_aside"] == 1


def test_join_fanout_is_counted_without_materializing_rows(spark):
    modules = make_module_dfs(spark, [make_eligible_woman(1)] * 1000)
    assert_rows_equal(
        join_attrition(modules).select("rows_after"),
        [(10**6,), (10**9,), (10**12,), (10**15,)],
    )
    assert_rows_equal(
        deduplicate_women(modules).select("n_copies", "agree"), [(10**15, True)]
    )


def test_wide_file_warns_about_module_causing_join_fanout(spark, tmp_path):
    modules = make_module_dfs(
        spark,
        [make_eligible_woman(1)],
        women=[make_eligible_woman(2)],
        histories=[make_eligible_woman(2)],
        siblings=[make_eligible_woman(1), make_eligible_woman(9)],
    )
    _, report = build_wide_file(
        modules, f"{tmp_path}/wide", attach=["marital", "siblings"]
    )
    written_df = read_csv(spark, f"{tmp_path}/wide")
    assert (
        written_df.columns[-5:] == ["v501", "mmidx", "mm1", "mm2", "target"]
        and written_df.count() == 3
    )
    join_steps = [
        (step["found_rows"], step["n_rows"], step["dropped_columns"])
        for step in report["modules"]
    ]
    assert join_steps == [
        (1, 2, ["id1", "received_at"]),
        (2, 3, ["id1", "received_at"]),
    ]
    assert report.warnings == ["siblings multiplies rows: 2 become 3"]


def test_wide_file_includes_undeclared_columns_and_tables_without_recomputing_joins(
    spark, tmp_path, capsys
):
    modules = make_module_dfs(spark, [make_eligible_woman(1), make_eligible_woman(2)])
    modules["marital"] = modules["marital"].selectExpr("*", "7 AS v502")
    modules["women"] = modules["women"].selectExpr("*", "'x' AS `v.999`")
    modules["visits"] = spark.sql(
        "SELECT '2024' AS anio, ' 1 1' AS caseid, 3 AS n_visits"
    )
    wide_df, _ = build_wide_file(
        modules, f"{tmp_path}/wide", attach=["marital", "visits"]
    )
    assert_rows_equal(
        wide_df.select("v502", "`v.999`", "n_visits"), [(7, "x", 3), (7, "x", None)]
    )
    assert read_csv(spark, f"{tmp_path}/wide").columns == wide_df.columns
    wide_df.explain()
    assert "Join" not in capsys.readouterr().out


def test_strict_cohort_rejects_only_years_with_join_fanout(spark, tmp_path):
    women = [
        make_eligible_woman(1, 2022),
        make_eligible_woman(1, 2023),
        make_eligible_woman(1, 2024),
        make_eligible_woman(2, 2024, v012=14.0),
    ]
    non_cohort_duplicates = [
        make_eligible_woman(2, 2024),
        make_eligible_woman(9, 2024),
        make_eligible_woman(9, 2024),
    ]
    modules = make_module_dfs(
        spark,
        women,
        marital=[make_eligible_woman(1, 2022), *non_cohort_duplicates],
        health=[make_eligible_woman(1, 2023, hhid="001")],
    )
    report = build_cohorts_from_tables(spark, modules, str(tmp_path), strict=True)
    checks = [
        (check["anio"], check["passed"], check["failed_joins"])
        for check in report["checks"]
    ]
    assert checks == [
        (2022, False, ["marital", "pregnancies", "health"]),
        (2023, False, ["health"]),
        (2024, True, []),
    ]
    assert_rows_equal(
        read_cohorts(spark, str(tmp_path)),
        link_cohort(modules).filter("anio = 2024").collect(),
    )
    quarantined_keys_df = spark.read.parquet(get_quarantine_path(str(tmp_path)))
    assert_rows_equal(
        quarantined_keys_df.filter("anio = 2023"), [(2023, 4, "health", "1:1", 1, 2, 2)]
    )


@pytest.mark.parametrize("by_year, left", [(False, [1, 5, 6]), (True, [1, 2, 5, 6])])
def test_writer_expires_only_its_own_superseded_snapshots(
    spark, tmp_path, by_year, left
):
    version_dfs = [
        spark.sql(f"SELECT {year} AS anio, {n} AS n")
        for n, year in enumerate([2024, 2023] + [2024] * 4, 1)
    ]
    SnapshotTable(spark, str(tmp_path), version_dfs[0].schema, by_year).publish(
        version_dfs[0]
    )
    table = SnapshotTable(spark, str(tmp_path), version_dfs[0].schema, by_year, keep=2)
    for df in version_dfs[1:]:
        table.publish(df)
    assert sorted(int(path.name[-9:]) for path in tmp_path.iterdir()) == left
    assert_rows_equal(table.read(), [(2024, 6), (2023, 2)][: 1 + by_year])


def test_strict_wide_file_rejects_module_causing_join_fanout(spark, tmp_path):
    modules = make_module_dfs(
        spark,
        [make_eligible_woman(1)],
        marital=[make_eligible_woman(2, caseid=None)] * 2,
        siblings=[make_eligible_woman(1)],
    )
    with pytest.raises(UnusableInputError, match="siblings has a repeated key"):
        build_wide_file(modules, f"{tmp_path}/wide", strict=True)
    assert not (tmp_path / "wide").exists()


def test_merge_is_order_independent_idempotent_and_atomic(spark, tmp_path, monkeypatch):
    late_arrival = {"received_at": datetime(2025, 1, 1)}
    first_batch_df = make_module_dfs(
        spark,
        [
            make_eligible_woman(1, v222=5),
            make_eligible_woman(2, v222=5),
            make_eligible_woman(3, 2023),
            make_eligible_woman(4, caseid=None),
        ],
    )["histories"]
    second_batch_df = make_module_dfs(
        spark,
        [
            make_eligible_woman(1, **late_arrival),
            make_eligible_woman(2, v222=4),
            make_eligible_woman(5, v222=1, **late_arrival),
        ],
    )["histories"]
    expected = [
        (2024, " 1 1", None),
        (2024, " 2 1", 5),
        (2023, " 3 1", None),
        (2024, " 5 1", 1),
    ]

    in_order_table = CurrentHistories(
        spark, f"{tmp_path}/forwards", first_batch_df.schema
    )
    assert in_order_table.merge(first_batch_df, 1) == {"inserted": 3, "updated": 0}
    rows_before_failure = in_order_table.read().collect()
    fail_before_commit_marker(
        monkeypatch, lambda: in_order_table.merge(second_batch_df, 2)
    )
    assert_rows_equal(in_order_table.read(), rows_before_failure)
    assert in_order_table.merge(second_batch_df, 2) == {"inserted": 1, "updated": 1}
    assert in_order_table.merge(first_batch_df, 1) == {"inserted": 0, "updated": 0}
    assert_rows_equal(in_order_table.read().select("anio", "caseid", "v222"), expected)
    assert spark.read.parquet(f"{tmp_path}/forwards/quarantine").count() == 1

    out_of_order_table = CurrentHistories(
        spark, f"{tmp_path}/backwards", first_batch_df.schema
    )
    out_of_order_table.merge(second_batch_df, 2)
    out_of_order_table.merge(first_batch_df, 1)
    assert_rows_equal(out_of_order_table.read(), in_order_table.read().collect())
