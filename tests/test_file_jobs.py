"""Tests for jobs that read and write files, using small synthetic survey deliveries."""

from functools import partial
from pathlib import Path

import pandas as pd
import pytest

from cohortline import cli
from cohortline.errors import MissingInputError, OutputConflictError, UnusableInputError
from cohortline.jobs.consolidation import consolidate_years
from cohortline.jobs.ingest import load_members
from cohortline.jobs.yearly_cohort import build_cohort, build_cohorts, read_cohorts
from cohortline.operators.frames import create_local_frame
from cohortline.runtime import get_checkpoint_dir
from cohortline.sources import datasets
from cohortline.sources.datasets import (
    read_csv,
    read_dataset,
    store,
    write_csv,
    write_parquet_years,
)
from cohortline.sources.deliveries import find_files, write_delivery_files, read_lines
from cohortline.sources.layouts import DeliveredFile
from tests.comparison import assert_rows_equal
from tests.samples import get_file_mtimes, make_eligible_woman, write_delivery

WRITERS = {
    "csv": write_csv,
    "csv_years": partial(write_csv, only_its_years=True),
    "parquet": store,
    "parquet_years": write_parquet_years,
}


def test_infers_layout_from_header():
    file = DeliveredFile(1, 2024, "marital", "any", 'ï»¿año;"a,b";V501; CASEID')
    assert (file.separator, file.has_bom, file.columns) == (
        ";",
        True,
        ["ID1", "a,b", "V501", " CASEID"],
    )
    assert (file.positions, file.missing_columns) == ([0, None, 2], ["CASEID"])
    assert DeliveredFile(1, 2024, "marital", "any", "a;b,c").separator == ","


def test_delivery_files_round_trip_as_latin_1(spark, tmp_path):
    files = [
        DeliveredFile(7, 2024, "marital", "any", "ï»¿ID1;CASEID"),
        DeliveredFile(8, 2024, "women", "any", "ID1"),
    ]
    texts = ["2024; ñ ", '#2024;"open', "ï»¿ID1;CASEID", "2024;\\", "2024; ñ "]
    rows = [(i, 7, text) for i, text in enumerate(texts)]
    lines_df = create_local_frame(
        spark, rows, "line_id long, file_id long, line_text string"
    )
    write_delivery_files(files, lines_df.coalesce(1), str(tmp_path))
    (part_file,) = (tmp_path / "2024" / "marital_7.csv").rglob("part-*")
    assert part_file.read_bytes() == "".join(
        f"{line}\n" for line in [files[0].header, *texts]
    ).encode("latin-1")
    found_files = find_files(spark, str(tmp_path), [2024], ["marital", "women"])
    assert [file.header for file in found_files] == [file.header for file in files]
    assert_rows_equal(read_lines(spark, found_files), [(1, text) for text in texts])


def test_find_files_accepts_custom_file_names(spark, tmp_path):
    (tmp_path / "2024").mkdir()
    (tmp_path / "2024" / "Unions-v2.CSV").write_text("ID1,CASEID,V501\n")
    assert find_files(spark, str(tmp_path), [2024], ["marital"]) == []
    assert (
        len(
            find_files(spark, str(tmp_path), [2024], ["marital"], {"marital": "UNIONS"})
        )
        == 1
    )


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        "  padded ",
        "61,5",
        'a "quote"',
        "back\\slash\\",
        "two\nlines",
        "cr\rlf\r\n",
        "#",
        "１ñ",
        " ",
        None,
    ]
    write_csv(
        create_local_frame(spark, enumerate(texts), "n int, text string"),
        f"{tmp_path}/out",
    )
    assert_rows_equal(
        read_csv(spark, f"{tmp_path}/out", {"n": "int", "text": "string"}),
        list(enumerate(texts)),
    )


def test_bom_is_prepended_on_write_and_stripped_on_read(spark, tmp_path):
    write_csv(spark.range(2, numPartitions=1), f"{tmp_path}/out", byte_order_mark=True)
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_bytes() == b"\xef\xbb\xbfid\n0\n1\n" and read_csv(
        spark, f"{tmp_path}/out"
    ).columns == ["id"]


def test_files_with_different_headers_are_unioned_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("v012,target\n23,0\n")
    (tmp_path / "b.csv").write_text("target,V012,m14\n1,41,3\n", encoding="utf-8-sig")
    df = read_dataset(spark, str(tmp_path)).select("v012", "target", "m14")
    assert_rows_equal(df, [("23", "0", None), ("41", "1", "3")])


@pytest.mark.parametrize("text, divided", [('a ""b""', True), ("two\nlines", False)])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, monkeypatch, text, divided
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    monkeypatch.setattr(datasets, "MAX_UNSPLIT_BYTES", 1024)
    (tmp_path / "large.csv").write_text(
        "n,text\n" + "".join(f'{n},"{text}"\n' for n in range(300))
    )
    df = read_csv(session, str(tmp_path))
    assert_rows_equal(df, [(str(n), text.replace('""', '"')) for n in range(300)])
    assert (df.rdd.getNumPartitions() > 1) == divided


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_writers_only_overwrite_previous_output(spark, tmp_path, write):
    df = spark.range(2).selectExpr("id", "2024 AS anio")
    for _ in range(2):
        write(df, f"{tmp_path}/out")
    (tmp_path / "notes.txt").write_text("keep")
    (tmp_path / "alias").symlink_to(tmp_path / "out")
    df.write.parquet(f"{tmp_path}/foreign")
    df.write.partitionBy("anio").parquet(f"{tmp_path}/foreign_years")
    written_df = read_dataset(spark, f"{tmp_path}/out")
    mtimes_before = get_file_mtimes(tmp_path)
    for existing_path in ("", "notes.txt", "foreign", "foreign_years"):
        with pytest.raises(OutputConflictError, match="not earlier output"):
            write(df, f"{tmp_path}/{existing_path}")
    for overlapping_path in (
        f"{tmp_path}/out",
        f"file:{tmp_path}/./out/",
        f"{tmp_path}/alias",
        f"{tmp_path}/out/inside",
    ):
        with pytest.raises(OutputConflictError, match="overlaps the input"):
            write(written_df, overlapping_path)
    assert get_file_mtimes(tmp_path) == mtimes_before and written_df.count() == 2


def test_failed_write_can_be_retried(spark, tmp_path):
    with pytest.raises(Exception, match="broken"):
        store(
            spark.range(1).selectExpr(
                "string(raise_error(concat('broken', id))) AS id"
            ),
            f"{tmp_path}/out",
        )
    assert store(spark.range(2), f"{tmp_path}/out").count() == 2


def test_years_are_built_and_reported_independently(spark, tmp_path):
    delivery_dir = tmp_path / "delivery"
    output_dir = f"{tmp_path}/cohorts"
    loss_record = make_eligible_woman(2, 2022, v228=1, v233=3, qs900="61,5", id1=2021)
    write_delivery(
        delivery_dir,
        [
            make_eligible_woman(1, 2022),
            loss_record,
            make_eligible_woman(3, 2022, v012=14),
            make_eligible_woman(4, 2022, v501="1;surplus"),
        ],
    )
    write_delivery(delivery_dir, [make_eligible_woman(1, 2023, v213=1)])
    write_delivery(
        delivery_dir,
        [make_eligible_woman(1, 2024)],
        modules=("women", "histories", "marital", "pregnancies"),
    )

    report = build_cohorts(spark, [2022, 2023, 2024], str(delivery_dir), output_dir)
    cohorts_df = read_cohorts(spark, output_dir).select(
        "caseid", "anio", "qs900", "target"
    )
    assert_rows_equal(cohorts_df, [(" 1 1", 2022, None, 0), (" 2 1", 2022, 61.5, 1)])
    assert (
        report["failed_years"] == [2023, 2024]
        and "2024 failed: no file of health" in report.warnings
    )
    assert sum("ID1 is not 2022" in warning for warning in report.warnings) == 5
    files_with_rejects = [
        (file["anio"], file["module_name"])
        for file in report["files"]
        if file["n_rejected"]
    ]
    assert files_with_rejects == [(2022, "marital")]
    filters_with_exclusions = {
        (step["anio"], step["step_name"])
        for step in report["filters"]
        if step["n_excluded"]
    }
    assert filters_with_exclusions == {(2022, "age"), (2023, "pregnant_now")}
    joins_dropping_cases = [
        step["module_name"]
        for step in report["joins"]
        if step["cases_after"] < step["cases_before"]
    ]
    assert joins_dropping_cases == ["marital"]
    assert [year["pct_loss"] for year in report["classes"] if year["n_rows"]] == [50.0]

    write_delivery(delivery_dir, [make_eligible_woman(9, 2022)])
    build_cohort(spark, 2022, str(delivery_dir), output_dir)
    with pytest.raises(UnusableInputError, match="no file of health"):
        build_cohort(spark, 2024, str(delivery_dir), output_dir)
    assert_rows_equal(read_cohorts(spark, output_dir).select("caseid"), [(" 9 1",)])


def test_failed_rerun_excludes_year_from_reads(spark, tmp_path):
    delivery_dir = tmp_path / "delivery"
    output_dir = f"{tmp_path}/cohorts"
    for year in (2022, 2023):
        write_delivery(delivery_dir, [make_eligible_woman(1, year)])
    build_cohorts(spark, [2022, 2023], str(delivery_dir), output_dir)
    temp_paths_before = set(Path(get_checkpoint_dir(spark)).glob("temporary-*"))

    write_delivery(delivery_dir, [make_eligible_woman(1, 2022, v012=14)])
    assert (
        "2022 failed: the filter age leaves no woman"
        in build_cohorts(spark, [2022], str(delivery_dir), output_dir).warnings
    )
    assert_rows_equal(read_cohorts(spark, output_dir).select("anio"), [(2023,)])
    assert cli.main(["consolidate", output_dir, f"{tmp_path}/all"]) == 0
    assert_rows_equal(
        read_dataset(spark, f"{tmp_path}/all").select("anio"), [("2023",)]
    )

    write_delivery(delivery_dir, [make_eligible_woman(2, 2022)])
    build_cohort(
        spark, 2022, str(delivery_dir), output_dir, strict=True, spreadsheet=True
    )
    assert_rows_equal(
        read_cohorts(spark, output_dir).select("anio", "caseid"),
        [(2022, " 2 1"), (2023, " 1 1")],
    )
    assert set(Path(get_checkpoint_dir(spark)).glob("temporary-*")) == temp_paths_before


def test_consolidation_matches_columns_by_name_and_skips_missing_years(spark, tmp_path):
    pdf_2022 = pd.DataFrame(
        {"CASEID": [" a", " a"], "QS900": ["61,5", ""], "target": ["1", ""]}
    )
    pdf_2022.to_csv(
        tmp_path / "2022.csv", index=False, encoding="utf-8-sig", lineterminator="\r\n"
    )
    pd.DataFrame({"target": [0], "m14": [4], "caseid": ["b "]}).to_csv(
        tmp_path / "2025.csv", index=False
    )
    report = consolidate_years(
        spark, {y: f"{tmp_path}/{y}.csv" for y in (2022, 2024, 2025)}, f"{tmp_path}/all"
    )
    consolidated_df = read_csv(spark, f"{tmp_path}/all")
    assert consolidated_df.columns == ["caseid", "anio", "qs900", "target", "m14"]
    expected = [
        (" a", "2022", "61,5", "1", None),
        (" a", "2022", None, None, None),
        ("b ", "2025", None, "0", "4"),
    ]
    assert_rows_equal(consolidated_df, expected)
    assert report["years"] == [
        {"anio": 2022, "n_rows": 2, "n_columns": 3},
        {"anio": 2025, "n_rows": 1, "n_columns": 3},
    ]
    assert report["classes"]["pct_loss"] == 33.33 and report.warnings[0].startswith(
        "2024 is skipped"
    )
    with pytest.raises(MissingInputError):
        consolidate_years(spark, {2024: f"{tmp_path}/2024.csv"}, f"{tmp_path}/all")


def test_reports_duplicate_members_and_missing_programmes(spark, tmp_path):
    (tmp_path / "in" / "2025").mkdir(parents=True)
    (tmp_path / "in" / "2025" / "work.csv").write_text(
        "ID1,HVIDX,HHID,PS2\n2025,1,  007,3\n2025,1,7,3\n2025,2,7,1\n"
    )
    members_df, report = load_members(spark, f"{tmp_path}/in", f"{tmp_path}/members")
    assert_rows_equal(
        members_df.select("household", "member_code"), [(7, 3), (7, 3), (7, 1)]
    )
    assert [
        (file["n_persons"], file["n_records"]) for file in report["listed_twice"]
    ] == [(1, 2)]
    assert "2025 has no file of scholarship, childcare" in report.warnings
