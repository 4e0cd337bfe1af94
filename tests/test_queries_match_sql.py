"""Check every query expressible in SQL against DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from cohortline.operators import linkage, neighbours, ordering
from cohortline.plans import (
    balancing,
    balancing_sql,
    cohorts,
    cohorts_sql,
    deliveries,
    deliveries_sql,
    features,
    features_sql,
    models,
    models_sql,
    predictions,
    predictions_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

QUERIES = {
    deliveries.yearly_cohort_job: deliveries_sql.YEARLY_COHORTS_SQL,
    deliveries.load_module_files: deliveries_sql.HEALTH_RECORDS_SQL,
    deliveries.file_layout_inventory: deliveries_sql.FILE_LAYOUTS_SQL,
    deliveries.infer_column_types: deliveries_sql.COLUMN_TYPES_SQL,
    deliveries.malformed_line_report: deliveries_sql.MALFORMED_LINES_SQL,
    deliveries.programme_members_load: deliveries_sql.PROGRAMME_MEMBERS_SQL,
    deliveries.programme_duration_summary: deliveries_sql.PROGRAMME_DURATIONS_SQL,
    deliveries.programme_loss_rates: deliveries_sql.PROGRAMME_LOSS_RATES_SQL,
    cohorts.eligibility_outcomes: cohorts_sql.ELIGIBILITY_OUTCOMES_SQL,
    cohorts.filter_attrition_report: cohorts_sql.FILTER_ATTRITION_SQL,
    cohorts.linked_cohort: cohorts_sql.LINKED_COHORT_SQL,
    cohorts.join_attrition_report: cohorts_sql.JOIN_ATTRITION_SQL,
    cohorts.strict_cohort_job: cohorts_sql.JOIN_VIOLATIONS_SQL,
    cohorts.one_row_per_woman_cohort: cohorts_sql.UNIQUE_COHORT_SQL,
    cohorts.cohort_pregnancies: cohorts_sql.COHORT_PREGNANCIES_SQL,
    cohorts.household_person_link: cohorts_sql.PERSON_LINK_SQL,
    cohorts.null_key_link_report: cohorts_sql.NULL_KEY_LINKS_SQL,
    cohorts.enrichment_fanout_audit: cohorts_sql.LEFT_JOIN_FANOUT_SQL,
    cohorts.candidate_variable_vetting: cohorts_sql.PROFILED_QUESTIONS_SQL,
    cohorts.subsample_bias_report: cohorts_sql.SUBSAMPLE_BIAS_SQL,
    cohorts.wide_enrichment_job: cohorts_sql.WIDE_FILE_SQL,
    cohorts.refresh_cohort_year: cohorts_sql.REFRESHED_COHORT_SQL,
    features.class_distribution: features_sql.CLASS_DISTRIBUTION_SQL,
    features.answer_frequencies: features_sql.ANSWER_FREQUENCIES_SQL,
    features.answer_odds_ratios: features_sql.ODDS_RATIOS_SQL,
    features.missing_answer_profile: features_sql.MISSING_ANSWERS_SQL,
    features.label_leakage_scan: features_sql.LABEL_LEAKAGE_SQL,
    features.feature_summary_by_class: features_sql.CLASS_SUMMARY_SQL,
    features.single_feature_auc: features_sql.FEATURE_AUC_SQL,
    features.feature_drift_report: features_sql.FEATURE_DRIFT_SQL,
    features.body_mass_index: features_sql.BODY_MASS_INDEX_SQL,
    features.imputation_statistics: features_sql.CENTRAL_VALUES_SQL,
    features.prepare_feature_table: features_sql.PREPARED_FEATURES_SQL,
    features.feature_redundancy_scan: features_sql.RANK_CORRELATIONS_SQL,
    features.spreadsheet_export_job: features_sql.SPREADSHEET_RECORDS_SQL,
    features.impute_from_training_years: features_sql.FILLED_FROM_TRAINING_SQL,
    features.scale_and_encode: features_sql.ENCODED_FEATURES_SQL,
    predictions.confusion_metrics: predictions_sql.CONFUSION_METRICS_SQL,
    predictions.exact_roc_auc: predictions_sql.ROC_AUC_SQL,
    predictions.paired_auc_comparison: predictions_sql.PAIRED_AUC_TESTS_SQL,
    predictions.yearly_leaderboard: predictions_sql.YEARLY_LEADERBOARD_SQL,
    predictions.threshold_curve: predictions_sql.THRESHOLD_CURVE_SQL,
    predictions.probability_reliability: predictions_sql.RELIABILITY_SQL,
    streams.stream_file_ingest: deliveries_sql.LOAD_COUNTS_SQL,
    streams.stream_eligible_women: cohorts_sql.ELIGIBLE_PAIRS_SQL,
    streams.stream_monthly_quality: streams_sql.MONTHLY_QUALITY_SQL,
    streams.stream_model_metrics: streams_sql.QUARTERLY_METRICS_SQL,
    balancing.minority_neighbours: balancing_sql.MINORITY_NEIGHBOURS_SQL,
    balancing.neighbour_category_vote: balancing_sql.CATEGORY_VOTES_SQL,
    balancing.balance_report: balancing_sql.CLASS_BALANCE_SQL,
    models.knn_scores: models_sql.NEIGHBOUR_VOTES_SQL,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def comparisons(spark, request):
    """Return a completed comparison future per query for one dataset. Comparisons run concurrently to save time.

    For ``odd_dir``, per-task row limits are lowered to trigger the salting, bucketing and cell
    partitioning used for large tables.
    """
    data_dir = request.getfixturevalue(request.param)

    def compare(query):
        assert_matches_sql(query(spark, data_dir), QUERIES[query], data_dir)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(4) as pool:
        if request.param == "odd_dir":
            monkeypatch.setattr(linkage, "MIN_SLICE_ROWS", 2)
            monkeypatch.setattr(linkage, "SLICES_PER_PARTITION", 100)
            monkeypatch.setattr(ordering, "BUCKET_ROWS", 5)
            monkeypatch.setattr(neighbours, "MIN_CELL_ROWS", 30)
        return {query: pool.submit(compare, query) for query in QUERIES}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize(
    "query, table, n_rows",
    [
        (features.single_feature_auc, "feature_rows", 10),
        (features.feature_redundancy_scan, "cohort_rows", 190),
        (features.spreadsheet_export_job, "cohort_rows", 0),
        (predictions.paired_auc_comparison, "holdout_scores", 0),
    ],
)
def test_empty_input_matches_sql_and_expected_row_count(
    spark, odd_dir, tmp_path, query, table, n_rows
):
    pq.write_table(
        pq.read_schema(f"{odd_dir}/{table}.parquet").empty_table(),
        tmp_path / f"{table}.parquet",
    )
    result = query(spark, str(tmp_path))
    assert_matches_sql(result, QUERIES[query], str(tmp_path))
    assert result.count() == n_rows
