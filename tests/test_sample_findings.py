"""Check that models with full-size settings recover the known signal in the sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest

from cohortline.plans import models, selection
from tests.samples import pairwise_auc

SCORING_QUERIES = [
    models.deep_boosting_scores,
    models.gradient_boosting_scores,
    models.random_forest_scores,
    models.rbf_svm_scores,
]
QUERIES = [
    selection.confirmed_features_table,
    *SCORING_QUERIES,
    selection.shadow_test_rounds,
    selection.forest_importance_ranking,
    selection.top_features_table,
    models.forest_tuning_job,
    models.balancing_strategy_comparison,
    models.leave_one_year_out_validation,
    models.score_new_round,
]


@pytest.fixture(scope="module")
def result_of(spark, medium_dir):
    """Return a function that gets a query's result. Queries run concurrently because each mostly waits."""
    with ThreadPoolExecutor(5) as pool:
        futures = {
            query: pool.submit(lambda query: query(spark, medium_dir).toPandas(), query)
            for query in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.mark.parametrize("query", SCORING_QUERIES, ids=lambda query: query.__name__)
def test_positives_score_higher_in_holdout_year(result_of, query):
    assert len(result_of(query)) >= 500 and pairwise_auc(result_of(query)) > 0.6


def test_saved_forest_generalises_to_new_sample(result_of, medium_dir):
    labels = pd.read_parquet(
        f"{medium_dir}/cohort_rows.parquet", columns=["row_id", "target"]
    )
    assert pairwise_auc(result_of(models.score_new_round).merge(labels)) > 0.6


@pytest.mark.parametrize(
    "query", [models.forest_tuning_job, models.leave_one_year_out_validation]
)
def test_forest_auc_exceeds_chance_on_every_fold(result_of, query):
    assert len(result_of(query)) >= 4 and (result_of(query).auc > 0.55).all()


def test_both_balancing_strategies_improve_recall(result_of):
    results = result_of(models.balancing_strategy_comparison).set_index("strategy")
    assert (results.auc > 0.6).all() and (
        results.recall_1.drop("none") > results.recall_1["none"]
    ).all()


def test_bmi_age_and_altitude_are_top_features(result_of):
    ranks = result_of(selection.forest_importance_ranking).set_index("feature").place
    assert ranks[["imc", "v012", "v040"]].max() < ranks[["v501", "v106"]].min()
    assert set(result_of(selection.top_features_table).feature_names[0]) > {
        "imc",
        "v012",
        "v040",
        "v222",
        "m14",
    }


def test_shadow_test_confirms_bmi_and_age_but_not_noise(result_of):
    verdicts = (
        result_of(selection.shadow_test_rounds)
        .sort_values("round_no")
        .groupby("feature")
        .verdict.last()
    )
    assert verdicts["imc"] == "confirmed" != verdicts["v501"]
    confirmed = set(result_of(selection.confirmed_features_table).feature_names[0])
    assert confirmed >= {"imc", "v012"} and "qs202" not in confirmed
