"""Tests for physical plans: column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from cohortline.catalog import COHORT_MODULES
from cohortline.jobs.ingest import load_modules
from cohortline.plans import cohorts, deliveries, features, predictions, selection
from cohortline.sources.deliveries import prepend_split_headers, read_delivery_tables


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Return a function that gets a query's physical plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(query):
        query(session, small_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_linked_cohort_scans_each_module_once_and_prunes_columns(plan_of):
    plan = plan_of(cohorts.linked_cohort)
    assert (
        not extract_scanned_columns(plan) & {"remark", "received_at", "id1", "qs26"}
        and "EqualTo(midx,1)" in plan
    )
    assert (
        extract_operators(plan).count("Scan"),
        extract_operators(plan).count("Exchange"),
    ) == (5, 6) and "Python" not in plan


def test_cohort_filters_are_pushed_down_to_typed_tables(
    spark, small_dir, plan_of, tmp_path
):
    load_modules(
        spark,
        deliveries.unpack_delivery(spark, small_dir, *COHORT_MODULES),
        str(tmp_path),
    )
    plan = plan_of(lambda session, _: cohorts.linked_cohort(session, str(tmp_path)))
    pushed_filters = "".join(re.findall("PushedFilters: .*", plan))
    assert (
        "GreaterThanOrEqual(v012,15.0)" in pushed_filters
        and "EqualNullSafe(v213,1.0)" in pushed_filters
    )
    assert "Generate" not in extract_operators(plan)


def test_prepend_split_headers_does_not_shuffle(plan_of):
    assert "Exchange" not in extract_operators(
        plan_of(lambda *args: prepend_split_headers(*read_delivery_tables(*args)))
    )


def test_file_id_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*In\(file_id", plan_of(deliveries.programme_duration_summary)
    )


@pytest.mark.parametrize(
    "query",
    [
        cohorts.filter_attrition_report,
        cohorts.enrichment_fanout_audit,
        cohorts.null_key_link_report,
    ],
)
def test_join_reports_have_no_join_operators(plan_of, query):
    assert not [
        operator
        for operator in extract_operators(plan_of(query))
        if "Join" in operator or "Cartesian" in operator
    ]


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (features.prepare_feature_table, 0),
        (features.stratified_split, 0),
        (features.scale_and_encode, 0),
        (predictions.confusion_metrics, 1),
        (selection.shadow_features, 1),
    ],
)
def test_query_has_single_scan_and_expected_shuffle_count(plan_of, query, n_shuffles):
    operators = extract_operators(plan_of(query))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, n_shuffles)
