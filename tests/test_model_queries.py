"""Tests for the predefined model-fitting queries, on synthetic tables in which BMI and age determine the label."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier

from cohortline.catalog import ANSWER_SCHEMA, CANDIDATE_FEATURES, MODEL_FEATURES
from cohortline.models import trees
from cohortline.models.experiments import STUDY_LEARNERS
from cohortline.plans import models, selection
from cohortline.plans.deliveries_sql import YEARLY_COHORTS_SQL
from tests.comparison import run_sql
from tests.odd_tables import write_edge_case_tables
from tests.samples import pairwise_auc, make_toy_rows

RELEVANT_FEATURES = {"imc", "v012"}
SCORING_QUERIES = [
    models.random_forest_scores,
    models.gradient_boosting_scores,
    models.deep_boosting_scores,
    models.rbf_svm_scores,
]
QUERIES = [
    models.full_study_run,
    selection.selection_by_year,
    selection.feature_selection_job,
    selection.all_versus_confirmed_validation,
    selection.shadow_test_rounds,
    selection.forest_importance_ranking,
    selection.top_features_table,
    selection.confirmed_features_table,
    models.model_comparison_job,
    models.balancing_strategy_comparison,
    models.leave_one_year_out_validation,
    models.score_new_round,
    *SCORING_QUERIES,
]


def feature_rows(seed=0):
    """Return two years of model input with constant features, duplicate rows and a category unique to 2025."""
    toy = make_toy_rows(900, seed)
    pdf = toy[["row_id", "target"]].assign(**dict.fromkeys(MODEL_FEATURES.names, 1.0))
    pdf = pdf.assign(
        imc=30 + 4 * toy.signal, v012=(32 + 4 * toy.ring).round(), v501=toy.group
    )
    pdf.iloc[:20, 1:] = pdf.iloc[20:40, 1:].to_numpy()
    pdf.loc[1, "v501"] = 9.0
    return pdf.assign(anio=toy.anio + 2)


def cohort_rows():
    """Return an independent raw cohort with decimal commas, invalid values, an unlabelled row and target leakage."""
    pdf = feature_rows(seed=1)
    cohort = pdf.reindex(columns=["anio", *ANSWER_SCHEMA, "target"]).astype("Int32")
    weights = [f"{4 * bmi:.1f}".replace(".", ",") for bmi in pdf.imc]
    cohort = cohort.assign(row_id=pdf.row_id, caseid="a", qs900=weights, qs901=" 200 ")
    cohort["v234"] = cohort.target.where(cohort.target == 1)
    cohort.loc[0, "qs900"], cohort.loc[1, "v012"], cohort.loc[2, "target"] = (
        "x",
        None,
        None,
    )
    return cohort


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("model_tables")
    write_edge_case_tables(data_dir)
    feature_rows().to_parquet(data_dir / "feature_rows.parquet")
    cohort_rows().to_parquet(data_dir / "cohort_rows.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def result_of(spark, tables):
    """Return a query result lookup. For speed, all queries run concurrently with shallow forests and few GBT rounds."""

    def run_query(query):
        return query(spark, tables).toPandas()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(
            trees,
            "RandomForestClassifier",
            lambda **kwargs: RandomForestClassifier(**kwargs).setMaxDepth(4),
        )
        patch.setattr(
            trees,
            "GBTClassifier",
            lambda **kwargs: GBTClassifier(**kwargs).setMaxIter(5),
        )
        patch.setattr(trees, "MAX_GROVES", 1)
        futures = {query: pool.submit(run_query, query) for query in QUERIES}
    return lambda query: futures[query].result()


def assert_metrics_follow_from_counts(results):
    tp = results.tp
    fp = results.fp
    fn = results.fn
    tn = results.tn
    assert list(tp + fp + fn + tn) == list(results.test_rows)
    assert list(results.f1_1) == pytest.approx(
        list((2 * tp / (2 * tp + fp + fn)).fillna(0))
    )


@pytest.mark.parametrize("query", SCORING_QUERIES, ids=lambda query: query.__name__)
def test_scores_all_held_out_rows_and_ranks_positives_higher(result_of, query):
    scores = result_of(query).sort_values("row_id")
    held_out = feature_rows().query("anio == 2025")
    assert (
        scores[["row_id", "target"]].values.tolist()
        == held_out[["row_id", "target"]].values.tolist()
    )
    assert scores.proba.between(0, 1).all() and pairwise_auc(scores) > 0.9


def test_scores_unseen_raw_cohort(result_of):
    scores = result_of(models.score_new_round).merge(
        cohort_rows()[["row_id", "target"]], validate="1:1"
    )
    assert (len(scores), scores.n_filled.sum()) == (900, 2) and pairwise_auc(
        scores.dropna()
    ) > 0.9


def test_balancing_strategies_and_yearly_folds_are_evaluated_on_held_out_rows(
    result_of,
):
    for query, n_rows in (
        (models.balancing_strategy_comparison, 3),
        (models.leave_one_year_out_validation, 2),
    ):
        results = result_of(query)
        assert list(results.test_rows) == [450] * n_rows and (results.auc > 0.85).all()
        assert_metrics_follow_from_counts(results)


def test_all_five_models_are_ranked_by_f1(result_of):
    results = result_of(models.model_comparison_job).sort_values("place")
    assert (
        set(results.model_name) == set(STUDY_LEARNERS)
        and results.f1_1.is_monotonic_decreasing
    )
    assert set(results.test_rows) == {270} and (results.auc > 0.9).all()
    assert_metrics_follow_from_counts(results)


def test_full_study_run_handles_edge_case_tables(result_of, tables):
    results = result_of(models.full_study_run)
    targets = [row[-1] for row in run_sql(YEARLY_COHORTS_SQL, tables)[1]]
    expected_counts = [len(targets), sum(targets), math.ceil(3 * len(targets) / 10)]
    assert (
        results[["cohort_size", "cohort_positives", "test_rows"]].values.tolist()
        == [expected_counts] * 5
    )
    assert all(
        len(set(names).intersection(CANDIDATE_FEATURES)) == 10
        for names in results.features
    )
    assert_metrics_follow_from_counts(results)


@pytest.mark.parametrize(
    "query", [selection.forest_importance_ranking, selection.feature_selection_job]
)
def test_relevant_features_rank_first_and_constant_features_have_zero_importance(
    result_of, query
):
    ranking = result_of(query).sort_values("place")
    assert (
        set(ranking.feature[:2]) == RELEVANT_FEATURES
        and ranking.feature.iloc[2] == "v501"
    )
    assert set(ranking.importance[3:]) == {0} and set(ranking.cumulative_pct[2:]) == {
        100
    }


def test_only_relevant_features_are_confirmed(result_of):
    assert (
        set(result_of(selection.feature_selection_job).query("selected").feature)
        == RELEVANT_FEATURES
    )
    assert (
        set(
            result_of(selection.selection_by_year).query("years_confirmed == 2").feature
        )
        == RELEVANT_FEATURES
    )
    validation = result_of(selection.all_versus_confirmed_validation).set_index(
        "feature_set"
    )
    assert validation.features.map(set).to_dict() == {
        "all": set(CANDIDATE_FEATURES),
        "confirmed": RELEVANT_FEATURES,
    }
    assert validation.balanced_accuracy["confirmed"] > 0.85


def test_shadow_test_cumulative_hits_are_consistent_with_verdicts(result_of):
    for feature, rounds in (
        result_of(selection.shadow_test_rounds)
        .sort_values("round_no")
        .groupby("feature")
    ):
        assert list(rounds.hits) == list(
            np.cumsum(rounds.importance > rounds.best_shadow)
        )
        assert list(rounds.verdict) == ["tentative"] * 7 + [
            "confirmed" if feature in RELEVANT_FEATURES else "rejected"
        ]


def test_top_features_table_aligns_values_with_feature_names(result_of):
    reduced = result_of(selection.top_features_table).set_index("row_id")
    (names,) = set(reduced.feature_names.map(tuple))
    cohort = cohort_rows().set_index("row_id")
    ages = cohort.v012.astype(float).fillna(cohort.v012.median())[cohort.target.notna()]
    assert (
        set(names[:2]) == RELEVANT_FEATURES
        and reduced.feature_values.str[names.index("v012")].to_dict() == ages.to_dict()
    )


def test_confirmed_features_table_lists_selected_features_in_rank_order(result_of):
    confirmed = (
        result_of(selection.confirmed_features_table).set_index("row_id").sort_index()
    )
    selected = (
        result_of(selection.feature_selection_job)
        .query("selected")
        .sort_values("place")
        .feature
    )
    assert set(confirmed.feature_names.map(tuple)) == {tuple(selected)}
    top_features = (
        result_of(selection.top_features_table).set_index("row_id").sort_index()
    )
    assert confirmed.feature_values.map(list).equals(
        top_features.feature_values.map(lambda values: list(values[:2]))
    )
