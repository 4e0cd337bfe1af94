"""End-to-end tests for the feature selection job and the study pipeline, using small models for speed."""

import math
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from cohortline.errors import MissingInputError, OutputConflictError
from cohortline.jobs.feature_selection import SelectionSettings, select_features
from cohortline.jobs.study import STAGES, Study
from cohortline.models.neighbour_vote import KnnClassifier
from cohortline.models.selection import ShadowTest
from cohortline.models.trees import Forest
from cohortline.sources.datasets import store
from tests.comparison import assert_rows_equal
from tests.samples import (
    get_file_mtimes,
    make_toy_rows,
    make_eligible_woman,
    write_delivery,
)

SMALL_FOREST = Forest(trees=15, depth=4, balance_classes=True)
SETTINGS = SelectionSettings(
    2, ShadowTest(max_rounds=8, depth=3), SMALL_FOREST, SMALL_FOREST
)


def make_survey_answers(n_rows):
    """Generate synthetic survey answers where weight and age determine the label and ``v234`` leaks it."""
    toy_pdf = make_toy_rows(n_rows)
    return pd.DataFrame(
        {
            "anio": toy_pdf.anio,
            "v012": (32 + 4 * toy_pdf.ring).round(),
            "v190": toy_pdf.group.astype(int),
            "v234": toy_pdf.target.map({1: "1", 0: ""}),
            "qs900": [
                f"{weight:.1f}".replace(".", ",") for weight in 70 + 10 * toy_pdf.signal
            ],
            "qs901": ["0", *["160"] * (n_rows - 1)],
            "target": toy_pdf.target,
        }
    )


def test_selection_skips_missing_columns_and_excludes_leaky_feature(spark, tmp_path):
    with pytest.raises(MissingInputError):
        select_features(spark, f"{tmp_path}/cohort.csv", f"{tmp_path}/out", SETTINGS)
    make_survey_answers(700).assign(qs205c="").rename(columns=str.upper).to_csv(
        tmp_path / "cohort.csv", index=False
    )
    settings = replace(SETTINGS, fill_from_train=True)
    report = select_features(
        spark, f"{tmp_path}/cohort.csv", f"{tmp_path}/out", settings
    )

    ranking = pd.read_parquet(tmp_path / "out" / "ranking").sort_values("place")
    assert list(ranking.feature) == report["confirmed"] + report["unconfirmed"]
    assert sorted(report["confirmed"]) == ["imc", "v012"] and report["unconfirmed"] == [
        "v190",
        "qs205c",
    ]
    assert list(ranking.ranking) == [1, 1, 2, 3]
    assert list(ranking.cumulative_pct)[1:] == [report["cumulative_pct"], 100, 100]
    assert set(ranking.train_rows) == {490} and "m14" in report.warnings[0]
    assert report["body_mass_index"] == {"valid": 699, "out_of_range": 1, "missing": 0}
    assert {
        entry["variable_name"]: entry["n_missing"] for entry in report["nulls"]
    } == {"qs205c": 700, "imc": 1}
    assert {
        entry["feature_set"]: entry["test_rows"] for entry in report["validation"]
    } == {"all": 210, "confirmed": 210}
    top_features_pdf = pd.read_parquet(tmp_path / "out" / "top_features")
    assert (
        list(top_features_pdf.columns) == ["row_id", *report["confirmed"], "target"]
        and len(top_features_pdf.dropna()) == 700
    )
    assert list(
        pd.read_parquet(tmp_path / "out" / "confirmed_features").columns
    ) == list(top_features_pdf.columns)
    with pytest.raises(OutputConflictError, match="overlaps the input"):
        select_features(
            spark, f"{tmp_path}/out/top_features", f"{tmp_path}/out", settings
        )


def test_study_resumed_after_each_stage_with_csv_output_matches_uninterrupted_run(
    spark, tmp_path
):
    answers_pdf = make_survey_answers(400)
    for _, year_pdf in answers_pdf.groupby("anio"):
        women = [
            make_eligible_woman(n, v228=record["target"], v233=2, **record)
            for n, record in year_pdf.to_dict("index").items()
        ]
        write_delivery(tmp_path / "delivery", women)
    learners = {"forest": Forest(trees=15, depth=4), "knn": KnnClassifier()}
    baseline_study = Study(
        spark,
        f"{tmp_path}/delivery",
        f"{tmp_path}/unbroken",
        selection=SETTINGS,
        learners=learners,
    )
    assert baseline_study.run() == list(STAGES)
    results = baseline_study.results().collect()
    for row in results:
        assert (row.cohort_size, row.cohort_positives, row.test_rows) == (
            400,
            answers_pdf.target.sum(),
            math.ceil(0.3 * 400),
        )
        assert sorted(row.features) == ["imc", "v012"] and row.auc > 0.85

    resumed_study = replace(
        baseline_study,
        output_folder=f"{tmp_path}/stopped",
        strict=True,
        spreadsheet=True,
    )
    with pytest.raises(MissingInputError, match="needs the stage cohorts"):
        resumed_study.run(start_at="balancing")
    store(spark.range(3), resumed_study.path("balancing", "train"))
    for stage in STAGES:
        assert resumed_study.run(stop_after=stage) == [stage]
    assert_rows_equal(resumed_study.results(), results)
    for stage in STAGES:
        assert {
            part.read_bytes()[:3]
            for part in Path(resumed_study.path(stage)).rglob("*.csv")
        } == {b"\xef\xbb\xbf"}

    mtimes_before = get_file_mtimes(tmp_path / "stopped")
    assert (
        resumed_study.run() == []
        and get_file_mtimes(tmp_path / "stopped") == mtimes_before
    )
    assert replace(resumed_study, learners={"forest": learners["forest"]}).run() == [
        "comparison"
    ]
    assert resumed_study.run(start_at="consolidation", stop_after="consolidation") == [
        "consolidation"
    ]
    with pytest.raises(MissingInputError, match="selection has not finished"):
        resumed_study.results()
