"""Cohort eligibility filters and label assignment.

The label ``target`` is 1 for a pregnancy lost before month six and 0 for a mother without any loss.
All functions take typed modules.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import WOMAN_KEY
from cohortline.operators.frames import with_pushdown_barrier
from cohortline.operators.linkage import find_hot_keys, join_tables

# Childbearing age range, months that count as an early loss, and codes for an unknown month.
AGE_RANGE = (15, 49)
EARLY_LOSS_MONTHS = (1, 2, 3, 4, 5)
UNKNOWN_MONTH_CODES = (97, 98)

# Columns of the histories module used by the filters and the label.
HISTORY_ANSWERS = ("v201", "v213", "v228", "v233")

AGE_FILTER = "age"
KEPT = "kept"


def is_childbearing_age() -> Column:
    """Check that age is within ``AGE_RANGE``. This is the first filter and the only one on the women module."""
    return F.col("v012").between(*AGE_RANGE)


def label() -> Column:
    """Return the class label of a history, or null for a late loss or a missing answer."""
    had_loss = F.col("v228")
    return F.when(had_loss == 0, 0).when(
        (had_loss == 1) & F.col("v233").isin(*EARLY_LOSS_MONTHS), 1
    )


def history_filters() -> dict[str, Column]:
    """Return the history filters in order, mapping each exclusion reason to the predicate a row must pass."""
    had_loss = F.col("v228").eqNullSafe(1)
    return {
        "never_pregnant": had_loss | (F.col("v201") > 0),
        "pregnant_now": ~F.col("v213").eqNullSafe(1),
        "unknown_duration": ~had_loss | ~F.col("v233").isin(*UNKNOWN_MONTH_CODES),
        "no_label": label().isNotNull(),
    }


def history_outcome() -> Column:
    """Return the exclusion reason of the first history filter that a row fails, or ``kept``."""
    failures = [
        F.when(~predicate.eqNullSafe(True), reason)
        for reason, predicate in history_filters().items()
    ]
    return F.coalesce(*failures, F.lit(KEPT))


def eligible_women(women: DataFrame) -> DataFrame:
    return with_pushdown_barrier(women, "v012").filter(
        F.col("caseid").isNotNull() & is_childbearing_age()
    )


def labelled_histories(histories: DataFrame) -> DataFrame:
    """Return the histories that pass every filter, with their ``target`` label."""
    passes_filters = reduce(operator.and_, history_filters().values())
    parsed = with_pushdown_barrier(histories, *HISTORY_ANSWERS)
    return parsed.filter(F.col("caseid").isNotNull() & passes_filters).withColumn(
        "target", label()
    )


def eligible_rows(histories: DataFrame, women: DataFrame) -> DataFrame:
    """Join each labelled history to every eligible interview of the same woman."""
    hot_keys = find_hot_keys([histories, women], WOMAN_KEY)
    return join_tables(
        labelled_histories(histories),
        [eligible_women(women)],
        WOMAN_KEY,
        hot_keys=hot_keys,
    )


def outcomes(histories: DataFrame, women: DataFrame) -> DataFrame:
    """Join histories to interviews and add the first failed filter, or the label if all filters pass."""
    joined = join_tables(
        histories.select(*WOMAN_KEY, *HISTORY_ANSWERS),
        [women.select(*WOMAN_KEY, "v012")],
        WOMAN_KEY,
    )
    outcome = F.when(is_childbearing_age(), history_outcome()).otherwise(AGE_FILTER)
    classified = joined.select(
        *WOMAN_KEY, "v012", *HISTORY_ANSWERS, outcome.alias("outcome")
    )
    return classified.withColumn("target", F.when(F.col("outcome") == KEPT, label()))
