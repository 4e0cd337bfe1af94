"""Check model metrics and adjusted odds ratios against reference values and NumPy calculations."""

import numpy as np
import pandas as pd
import pytest

from cohortline.catalog import MODEL_FEATURES, Features
from cohortline.operators.evaluation import (
    CONFUSION_METRICS,
    confusion_metrics,
    with_rank,
)
from cohortline.operators.frames import create_local_frame
from cohortline.operators.logistic import adjusted_odds_ratios
from cohortline.plans import features
from tests.samples import make_df

# Per model, by descending F1: tp, fp, fn and tn, then accuracy, balanced accuracy, precision, recall and F1.
KNOWN_RESULTS = {
    "forest": (
        (375, 2960, 416, 5084),
        (0.617883, 0.553054, 0.112444, 0.474083, 0.181774),
    ),
    "svm": ((368, 2915, 423, 5129), (0.622184, 0.551426, 0.112093, 0.465234, 0.180658)),
    "boosting": (
        (336, 2598, 455, 5446),
        (0.654443, 0.550903, 0.114519, 0.424779, 0.180403),
    ),
    "knn": ((320, 2592, 471, 5452), (0.653311, 0.541162, 0.109890, 0.404551, 0.172833)),
    "deep": (
        (205, 1520, 586, 6524),
        (0.761630, 0.535102, 0.118841, 0.259166, 0.162957),
    ),
}


def test_confusion_metrics_and_ranks_match_reference_values(spark):
    cells = [(1, 1), (0, 1), (1, 0), (0, 0)]
    cell_counts = [
        (name, *cell, n)
        for name, (counts, _) in KNOWN_RESULTS.items()
        for cell, n in zip(cells, counts)
    ]
    predictions_df = create_local_frame(
        spark, cell_counts, "model string, target int, pred int, n int"
    )
    predictions_df = predictions_df.selectExpr("*", "explode(sequence(1, n))")
    ranked = (
        with_rank(confusion_metrics(predictions_df, ["model"]), "f1_1", "model")
        .orderBy("place")
        .collect()
    )
    assert [row.model for row in ranked] == list(KNOWN_RESULTS)
    for row in ranked:
        assert [row[name] for name in CONFUSION_METRICS] == pytest.approx(
            KNOWN_RESULTS[row.model][1], abs=1e-6
        )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_adjusted_odds_ratios_minimise_penalised_loss(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pdf, terms = pd.read_parquet(f"{data_dir}/feature_rows.parquet"), {
        ("intercept", None): 1.0
    }
    for name in MODEL_FEATURES.continuous:
        values = pdf[name]
        terms[name, None] = (values - values.mean()) / (
            values.std(ddof=0) if values.nunique() > 1 else 1
        )
    for name in MODEL_FEATURES.categorical:
        terms |= {
            (name, code): pdf[name] == code
            for code in set(pdf[name]) - {pdf[name].mode().min()}
        }
    design = np.column_stack(
        [np.broadcast_to(terms[term], len(pdf)) for term in sorted(terms)]
    )
    penalties = np.array([name != "intercept" for name, _ in sorted(terms)], float)

    actual = features.adjusted_odds_ratios(spark, data_dir).orderBy("term_no").collect()
    assert [row[:3] for row in actual] == [
        (term_no, *term) for term_no, term in enumerate(sorted(terms), start=1)
    ]
    coefficients = np.log([row.odds_ratio for row in actual])
    probs = 1 / (1 + np.exp(-design @ coefficients))
    assert np.abs((probs - pdf.target) @ design + penalties * coefficients).max() < 1e-8
    std_errors = np.sqrt(
        np.linalg.inv(
            design.T * probs * (1 - probs) @ design + np.diag(penalties)
        ).diagonal()
    )
    expected = np.column_stack(
        [
            std_errors,
            np.exp(coefficients - 1.96 * std_errors),
            np.exp(coefficients + 1.96 * std_errors),
        ]
    )
    assert np.array([row[4:] for row in actual]) == pytest.approx(expected)


def test_odds_ratios_are_finite_under_perfect_separation_and_require_both_classes(
    spark,
):
    df = make_df(
        spark, {"code": [1.0] * 500 + [2.0] * 3, "target": [0] * 500 + [1] * 3}
    )
    feature_spec = Features(("code",), categorical=("code",))
    assert (
        1
        < adjusted_odds_ratios(df, feature_spec).where("answer = 2").first().odds_ratio
        < 100
    )
    assert adjusted_odds_ratios(df.where("target = 0"), feature_spec).collect() == []
