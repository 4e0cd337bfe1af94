"""Join the typed questionnaire modules to build the labelled cohort.

Four modules identify a woman by year and ``caseid``. The health module is keyed only by household
and line number, so it is joined on the household and line number from her interview.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import (
    COHORT_ANSWER_COLUMNS,
    COHORT_SCHEMA,
    PERSON_KEY,
    WOMAN_KEY,
)
from cohortline.operators.eligibility import eligible_women, labelled_histories
from cohortline.operators.frames import with_pushdown_barrier, sum_counters_by_key
from cohortline.operators.linkage import HotKeys, find_hot_keys, join_tables, look_up
from cohortline.runtime import collect_summary, materialize, run_concurrently

Modules = Mapping[str, DataFrame]

_LINE_COLUMNS = {"v003": "line_no", "qsnumero": "line_no"}


def get_cohort_years(modules: Modules) -> list[int]:
    """Return the sorted years in the histories module; only these years can have a cohort."""
    return sorted(
        year
        for (year,) in collect_summary(
            modules["histories"].select("anio").distinct(), "years"
        )
    )


def normalise_person_key(module_df: DataFrame) -> DataFrame:
    """Rename the household line column of the women or health module to ``line_no``."""
    return with_pushdown_barrier(module_df, "household").withColumnsRenamed(
        _LINE_COLUMNS
    )


def person_keys(module_df: DataFrame) -> DataFrame:
    """Select the person key columns of the women or health module for hot key detection."""
    return module_df.withColumnsRenamed(_LINE_COLUMNS).select(*PERSON_KEY)


def _find_hot_person_keys(women: DataFrame, health: DataFrame) -> list[HotKeys]:
    return find_hot_keys([person_keys(women), person_keys(health)], PERSON_KEY)


def select_cohort_inputs(modules: Modules) -> dict[str, DataFrame]:
    """Select the rows, join keys and answer columns that the cohort needs from each module."""
    sources = {
        "histories": (labelled_histories(modules["histories"]), (*WOMAN_KEY, "target")),
        "women": (
            normalise_person_key(eligible_women(modules["women"])),
            ("caseid", *PERSON_KEY),
        ),
        "marital": (modules["marital"], WOMAN_KEY),
        "pregnancies": (modules["pregnancies"].filter(F.col("midx") == 1), WOMAN_KEY),
        "health": (normalise_person_key(modules["health"]), PERSON_KEY),
    }
    return {
        name: df.select(*base_cols, *COHORT_ANSWER_COLUMNS[name])
        for name, (df, base_cols) in sources.items()
    }


def link_cohort(modules: Modules) -> DataFrame:
    """Return one row per combination of an eligible woman's module rows, without deduplicating."""
    inputs = select_cohort_inputs(modules)
    woman_modules = ("histories", "women", "marital", "pregnancies")
    base_df, *other_dfs = (inputs[name] for name in woman_modules)
    hot_woman_keys, hot_person_keys = run_concurrently(
        base_df.sparkSession,
        lambda: find_hot_keys([modules[name] for name in woman_modules], WOMAN_KEY),
        lambda: _find_hot_person_keys(modules["women"], modules["health"]),
    )
    interviews = join_tables(base_df, other_dfs, WOMAN_KEY, hot_keys=hot_woman_keys)
    if any(hot_woman_keys):
        # A hot woman key also skews the matching person key, which is only detectable after the join.
        interviews = materialize(interviews)
        hot_person_keys = [*find_hot_keys([interviews], PERSON_KEY), hot_person_keys[1]]
    return join_tables(
        interviews, [inputs["health"]], PERSON_KEY, hot_keys=hot_person_keys
    ).select(*COHORT_SCHEMA)


def examination_weights(modules: Modules) -> DataFrame:
    """For each eligible interview, count the cohort rows per class that one matching examination would produce.

    Returns the non-null person key, ``n_no_loss`` and ``n_loss``. Multiplying these weights by counts
    from the health module gives cohort counts without materializing the cohort.
    """
    inputs = select_cohort_inputs(modules)
    woman_counts = sum_counters_by_key(
        WOMAN_KEY,
        (
            inputs["histories"],
            {"n_no_loss": F.col("target") == 0, "n_loss": F.col("target") == 1},
        ),
        (inputs["marital"], {"marital": 1}),
        (inputs["pregnancies"], {"pregnancies": 1}),
    )
    fan_out = F.col("marital") * F.col("pregnancies")
    weights = woman_counts.select(
        *WOMAN_KEY, *[(F.col(c) * fan_out).alias(c) for c in ("n_no_loss", "n_loss")]
    )
    weights = weights.filter(F.col("n_no_loss") + F.col("n_loss") > 0)
    interviews = inputs["women"].select("caseid", *PERSON_KEY).dropna()
    return look_up(interviews, weights, WOMAN_KEY, source=modules["women"]).drop(
        "caseid"
    )


def _aggregate_answer_range(
    df: DataFrame, keys: Sequence[str], answers: Sequence[str], output_col: str
) -> DataFrame:
    """Return a struct of min answers, max answers and row count per key; the rows agree if min equals max."""
    record = F.struct(*answers)
    answer_range = F.struct(
        F.min(record).alias("low"),
        F.max(record).alias("high"),
        F.count("*").alias("n_rows"),
    )
    return (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(answer_range.alias(output_col))
    )


def deduplicate_women(modules: Modules) -> DataFrame:
    """Return one row per woman in the cohort, with her row count ``n_copies`` and whether the rows ``agree``.

    A woman's cohort rows are the Cartesian product of her module rows, so they are identical exactly
    when the rows within each module are. Checking each module separately avoids the join fan-out.
    The returned answers are not meaningful when ``agree`` is false.
    """
    inputs = select_cohort_inputs(modules)
    examinations = _aggregate_answer_range(
        inputs["health"], PERSON_KEY, COHORT_ANSWER_COLUMNS["health"], "health"
    )
    interview_range = F.struct(
        F.min(F.struct(*COHORT_ANSWER_COLUMNS["women"], "health.low.*")).alias("low"),
        F.max(F.struct(*COHORT_ANSWER_COLUMNS["women"], "health.high.*")).alias("high"),
        F.sum("health.n_rows").alias("n_rows"),
    )
    women = look_up(
        inputs["women"], examinations, PERSON_KEY, source=person_keys(modules["women"])
    )
    women = women.groupBy(*WOMAN_KEY).agg(interview_range.alias("women"))
    other_modules = ("histories", "marital", "pregnancies")
    for name in other_modules:
        answers = [column for column in inputs[name].columns if column not in WOMAN_KEY]
        women = women.join(
            _aggregate_answer_range(inputs[name], WOMAN_KEY, answers, name),
            list(WOMAN_KEY),
        )

    range_cols = ("women", *other_modules)
    return women.select(
        *WOMAN_KEY,
        *[f"{name}.low.*" for name in range_cols],
        reduce(operator.mul, [F.col(f"{name}.n_rows") for name in range_cols]).alias(
            "n_copies"
        ),
        reduce(
            operator.and_,
            [F.col(f"{name}.low") == F.col(f"{name}.high") for name in range_cols],
        ).alias("agree"),
    ).select(*COHORT_SCHEMA, "n_copies", "agree")


def link_examinations(
    women: DataFrame, health: DataFrame, answers: Sequence[str]
) -> DataFrame:
    """Join each interview to all examinations of the same person, selecting the given answer columns."""
    examinations = normalise_person_key(health).select(*PERSON_KEY, *answers)
    interviews = normalise_person_key(women).select("caseid", *PERSON_KEY)
    joined = join_tables(
        interviews,
        [examinations],
        PERSON_KEY,
        hot_keys=_find_hot_person_keys(women, health),
    )
    return joined.select(*WOMAN_KEY, "household", "line_no", *answers)


def filter_to_eligible_women(
    df: DataFrame, histories: DataFrame, women: DataFrame
) -> DataFrame:
    """Filter a module to the rows of eligible women, preserving duplicates."""
    counts = sum_counters_by_key(
        WOMAN_KEY,
        (labelled_histories(histories), {"histories": 1}),
        (eligible_women(women), {"women": 1}),
    )
    eligible_keys = counts.filter(
        (F.col("histories") > 0) & (F.col("women") > 0)
    ).select(*WOMAN_KEY)
    return look_up(df, eligible_keys, WOMAN_KEY, "left_semi")


def latest_pregnancies(pregnancies: DataFrame) -> DataFrame:
    """Return each woman's lowest-``midx`` pregnancy, breaking ties by latest ``received_at``, then most visits."""
    per_pregnancy = (
        pregnancies.dropna(subset=["caseid", "midx"])
        .groupBy(*WOMAN_KEY, "midx")
        .agg(
            F.max(F.struct("received_at", "m14"))["m14"].alias("m14"),
            F.count("*").alias("n_tied"),
        )
    )
    per_woman = per_pregnancy.groupBy(*WOMAN_KEY).agg(
        F.min("midx").alias("latest"),
        F.min_by("m14", "midx").alias("m14"),
        F.count("*").alias("n_pregnancies"),
        F.min_by("n_tied", "midx").alias("n_tied"),
    )
    return per_woman.withColumnRenamed("latest", "midx")
