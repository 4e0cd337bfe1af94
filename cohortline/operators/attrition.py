"""Row attrition and fan-out reports for the cohort's filters and joins.

A join's cardinality is the sum over keys of the product of both sides' row counts. All reports are
computed from those per-key counts, so the joined rows are never materialised.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import PERSON_KEY, WOMAN_KEY
from cohortline.functions.arithmetic import percent, total
from cohortline.operators import eligibility
from cohortline.operators.cohort import (
    Modules,
    normalise_person_key,
    select_cohort_inputs,
    examination_weights,
    person_keys,
)
from cohortline.operators.frames import (
    alias_columns,
    explode_records,
    sum_counters_by_key,
)
from cohortline.operators.linkage import look_up

RURAL = 2
YES = 1


def _aggregate_steps_by_year(
    per_key: DataFrame, base_size: Column, steps: Sequence[dict[str, object]]
) -> DataFrame:
    """Aggregate to one row per year and numbered step, skipping years with no base rows."""
    step_structs = [
        F.struct(*alias_columns({"step_no": step_no, **step}))
        for step_no, step in enumerate(steps, start=1)
    ]
    per_year = per_key.groupBy("anio").agg(
        total(base_size).alias("size"), F.array(*step_structs).alias("steps")
    )
    return per_year.filter(F.col("size") > 0).select("anio", F.inline("steps"))


def _history_counters(
    histories: DataFrame,
) -> tuple[DataFrame, dict[str, Column | int]]:
    """Add ``outcome`` and build counters for all histories, labelled ones, and exclusions by first failed filter."""
    outcome = F.col("outcome")
    excluded = {reason: outcome == reason for reason in eligibility.history_filters()}
    counters = {"histories": 1, "labelled": outcome == eligibility.KEPT, **excluded}
    return histories.withColumn("outcome", eligibility.history_outcome()), counters


def filter_attrition(histories: DataFrame, women: DataFrame) -> DataFrame:
    """Count the input, excluded and remaining history-interview pairs per year for each filter, in order."""
    interviews = women.dropna(subset="caseid"), {
        "women": 1,
        "of_age": eligibility.is_childbearing_age(),
    }
    return filter_steps(
        sum_counters_by_key(
            WOMAN_KEY, _history_counters(histories.dropna(subset="caseid")), interviews
        )
    )


def filter_steps(per_woman: DataFrame) -> DataFrame:
    """Compute :func:`filter_attrition` from the output of :func:`count_rows_per_woman`."""
    reasons = list(eligibility.history_filters())
    remaining = F.col("histories")
    row_counts = [remaining * F.col("women"), remaining * F.col("of_age")]
    for reason in reasons:
        remaining = remaining - F.col(reason)
        row_counts.append(remaining * F.col("of_age"))
    steps = [
        {
            "step_name": name,
            "rows_before": total(before),
            "n_excluded": total(before) - total(after),
            "rows_after": total(after),
        }
        for name, (before, after) in zip(
            [eligibility.AGE_FILTER, *reasons], pairwise(row_counts), strict=True
        )
    ]
    return _aggregate_steps_by_year(per_woman, row_counts[0], steps)


def _with_examinations(
    interviews: DataFrame, women: DataFrame, health: DataFrame
) -> DataFrame:
    """Add an ``examinations`` count to ``interviews``, which must come from the women module."""
    per_person = sum_counters_by_key(
        PERSON_KEY, (normalise_person_key(health), {"examinations": 1})
    )
    return look_up(
        interviews, per_person, PERSON_KEY, "left", person_keys(women)
    ).fillna({"examinations": 0})


def _count_module_rows(
    modules: Modules, women: DataFrame, **extra_counters: Column
) -> DataFrame:
    inputs = select_cohort_inputs(modules)
    return sum_counters_by_key(
        WOMAN_KEY,
        _history_counters(modules["histories"]),
        (
            women.dropna(subset="caseid"),
            {"women": 1, "of_age": eligibility.is_childbearing_age(), **extra_counters},
        ),
        (inputs["marital"], {"marital": 1}),
        (inputs["pregnancies"], {"pregnancies": 1}),
    )


def count_rows_per_woman(modules: Modules) -> DataFrame:
    """Count each woman's rows by module and filter outcome, so both attrition reports share one shuffle."""
    women = normalise_person_key(modules["women"]).select("caseid", *PERSON_KEY, "v012")
    women = _with_examinations(women, modules["women"], modules["health"])
    return _count_module_rows(
        modules,
        women,
        examined=F.when(eligibility.is_childbearing_age(), F.col("examinations")),
    )


def _join_side_counts() -> dict[str, tuple[Column, Column]]:
    """Return the per-woman left and right row counts for each join on the woman key."""
    eligible = F.col("labelled") * F.col("of_age")
    return {
        "women": (F.col("histories"), F.col("women")),
        "marital": (eligible, F.col("marital")),
        "pregnancies": (eligible * F.col("marital"), F.col("pregnancies")),
    }


def join_violations(modules: Modules) -> DataFrame:
    """Find matched join keys that are duplicated on either side, per year and cohort module join.

    The left side is the unvalidated result of the previous joins, so duplicates also appear in later joins.
    """
    steps = [
        {
            "step_no": step_no,
            "module_name": name,
            "join_key": F.col("caseid"),
            "left_rows": left,
            "right_rows": right,
        }
        for step_no, (name, (left, right)) in enumerate(
            _join_side_counts().items(), start=1
        )
    ]
    per_woman = _count_module_rows(modules, modules["women"]).select(
        "anio", explode_records(steps)
    )
    per_person = sum_counters_by_key(
        PERSON_KEY,
        (
            examination_weights(modules),
            {"left_rows": F.col("n_no_loss") + F.col("n_loss")},
        ),
        (normalise_person_key(modules["health"]), {"right_rows": 1}),
    )
    health_step = {
        "step_no": 4,
        "module_name": "health",
        "join_key": F.concat_ws(":", "household", "line_no"),
    }
    left = F.col("left_rows")
    right = F.col("right_rows")
    key_counts = per_woman.unionByName(
        per_person.select("anio", *alias_columns(health_step), left, right)
    )
    return key_counts.withColumn("joined_rows", left * right).filter(
        F.col("joined_rows") > 1
    )


def join_attrition(modules: Modules) -> DataFrame:
    """Count rows and distinct women before and after each cohort module join, per year."""
    return join_steps(count_rows_per_woman(modules))


def join_steps(per_woman: DataFrame) -> DataFrame:
    """Compute :func:`join_attrition` from the output of :func:`count_rows_per_woman`."""
    joins = {
        name: (left, left * right)
        for name, (left, right) in _join_side_counts().items()
    }
    examined = (
        F.col("labelled") * F.col("marital") * F.col("pregnancies") * F.col("examined")
    )
    joins["health"] = (joins["pregnancies"][1], examined)
    has_caseid = F.col("caseid").isNotNull()
    steps = [
        {
            "module_name": name,
            "rows_before": total(before),
            "rows_after": total(after),
            "cases_before": F.count_if(has_caseid & (before > 0)),
            "cases_after": F.count_if(has_caseid & (after > 0)),
        }
        for name, (before, after) in joins.items()
    ]
    return _aggregate_steps_by_year(per_woman, F.col("histories"), steps)


def left_join_fanout(base: DataFrame, modules: Modules) -> DataFrame:
    """Compute the fan-out per year from left-joining each module to ``base`` in sequence."""
    module_counters = [
        (module.dropna(subset="caseid"), {name: 1}) for name, module in modules.items()
    ]
    base_rows = F.col("base_rows")
    per_woman = sum_counters_by_key(
        WOMAN_KEY, (base, {"base_rows": 1}), *module_counters
    ).filter(base_rows > 0)
    rows_before, steps = base_rows, []
    for name in modules:
        matches = F.col(name)
        rows_after = rows_before * F.greatest(matches, F.lit(1))
        steps.append(
            {
                "module_name": name,
                "found_rows": total(matches),
                "unmatched_base_rows": total(F.when(matches == 0, base_rows)),
                "rows_before": total(rows_before),
                "rows_after": total(rows_after),
                "max_matches": F.max(matches),
                "fans_out": F.max(matches) > 1,
            }
        )
        rows_before = rows_after
    return _aggregate_steps_by_year(per_woman, base_rows, steps)


def null_key_links(women: DataFrame, health: DataFrame) -> DataFrame:
    """Count the false interview-examination matches that a null-safe join would produce, per year."""
    per_person = sum_counters_by_key(
        PERSON_KEY,
        (normalise_person_key(women), {"women": 1}),
        (normalise_person_key(health), {"health": 1}),
    )
    has_null_key = F.col("household").isNull() | F.col("line_no").isNull()
    pairs = F.col("women") * F.col("health")
    return per_person.groupBy("anio").agg(
        total(F.when(has_null_key, F.col("women"))).alias("women_null_keys"),
        total(F.when(has_null_key, F.col("health"))).alias("health_null_keys"),
        total(F.when(~has_null_key, pairs)).alias("strict_pairs"),
        total(pairs).alias("null_safe_pairs"),
        total(F.when(has_null_key, pairs)).alias("false_pairs"),
    )


def subsample_bias(
    histories: DataFrame, women: DataFrame, health: DataFrame
) -> DataFrame:
    """Compare eligible rows with and without an examination on loss rate, age, wealth and area, per year."""
    interviews = normalise_person_key(eligibility.eligible_women(women)).select(
        "caseid", *PERSON_KEY, "v012", "v190", "v025"
    )
    per_woman = (
        _with_examinations(interviews, women, health)
        .groupBy(*WOMAN_KEY, (F.col("examinations") > 0).alias("examined"))
        .agg(
            F.count("*").alias("interviews"),
            F.sum("v012").alias("age"),
            F.sum("v190").alias("wealth"),
            F.count("v190").alias("wealth_known"),
            F.count_if(F.col("v025") == RURAL).alias("rural"),
            F.count("v025").alias("area_known"),
        )
    )
    history_counts = sum_counters_by_key(
        WOMAN_KEY,
        (
            eligibility.labelled_histories(histories),
            {"n": 1, "losses": F.col("target")},
        ),
    )

    def sum_over_pairs(name: str) -> Column:
        return F.sum(F.col(name) * F.col("n"))

    return (
        per_woman.join(history_counts, list(WOMAN_KEY))
        .groupBy("anio", "examined")
        .agg(
            sum_over_pairs("interviews").alias("n_rows"),
            (
                F.sum(F.col("interviews") * F.col("losses"))
                / sum_over_pairs("interviews")
            ).alias("loss_rate"),
            (sum_over_pairs("age") / sum_over_pairs("interviews")).alias("mean_age"),
            F.try_divide(
                sum_over_pairs("wealth"), sum_over_pairs("wealth_known")
            ).alias("mean_wealth"),
            F.try_divide(sum_over_pairs("rural"), sum_over_pairs("area_known")).alias(
                "rural_share"
            ),
        )
    )


def profile_health_questions(modules: Modules, questions: Sequence[str]) -> DataFrame:
    """Compute each health question's coverage and yes rate by target class, to assess it as a predictor."""
    answer_counters: dict[str, Column | int] = {"examinations": 1}
    for question in questions:
        answer_counters[f"{question}_answered"] = F.col(question).isNotNull()
        answer_counters[f"{question}_yes"] = F.col(question) == YES
    n_loss = F.col("n_loss")
    n_no_loss = F.col("n_no_loss")
    per_person = sum_counters_by_key(
        PERSON_KEY,
        (examination_weights(modules), {"n_loss": n_loss, "n_no_loss": n_no_loss}),
        (normalise_person_key(modules["health"]), answer_counters),
    )

    def weighted_percent(numerator: str, denominator: str, weight: Column) -> Column:
        return percent(
            total(F.col(numerator) * weight), total(F.col(denominator) * weight)
        )

    def build_metrics(question: str) -> dict[str, object]:
        answered_col = f"{question}_answered"
        yes_col = f"{question}_yes"
        return {
            "variable_name": question,
            "n_rows": total(F.col("examinations") * (n_loss + n_no_loss)),
            "coverage_pct": weighted_percent(
                answered_col, "examinations", n_loss + n_no_loss
            ),
            "coverage_loss_pct": weighted_percent(answered_col, "examinations", n_loss),
            "coverage_no_loss_pct": weighted_percent(
                answered_col, "examinations", n_no_loss
            ),
            "yes_loss_pct": weighted_percent(yes_col, answered_col, n_loss),
            "yes_no_loss_pct": weighted_percent(yes_col, answered_col, n_no_loss),
        }

    profile = per_person.select(
        explode_records(build_metrics(question) for question in questions)
    )
    return profile.withColumn(
        "difference_pct", F.col("yes_loss_pct") - F.col("yes_no_loss_pct")
    )
