"""Social programme membership: enrolment duration and loss rates for women in enrolled households."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import HOUSEHOLD_KEY, MEMBER_SCHEMA, PERSON_KEY, PROGRAMMES
from cohortline.operators.cohort import (
    Modules,
    normalise_person_key,
    examination_weights,
)
from cohortline.operators.frames import create_local_frame, sum_counters_by_key
from cohortline.operators.ordering import median, cumulative_value_counts
from cohortline.sources.layouts import DeliveredFile, filter_files_by_module

UNKNOWN_DURATION = 98


def as_members(records_df: DataFrame) -> DataFrame:
    """Project programme file records onto the member schema shared by all programmes."""
    detail_cols = [name for name in MEMBER_SCHEMA if name not in ("id1", "hhid")]
    return records_df.select(
        "anio", F.col("module_name").alias("programme"), "household", *detail_cols
    )


def duration_summary(members_df: DataFrame) -> DataFrame:
    """Return record and household counts and the mean and median months enrolled, per year and programme."""
    group_cols = ["anio", "programme"]
    years = F.col("n_years").cast("bigint")
    months = F.col("n_months")
    is_known = (years != UNKNOWN_DURATION) & (months != UNKNOWN_DURATION)
    durations_df = members_df.select(
        *group_cols,
        "household",
        F.when(is_known, 12 * years + months).cast("double").alias("value"),
    )
    summary_df = durations_df.groupBy(group_cols).agg(
        F.count("*").alias("n_records"),
        F.count_distinct("household").alias("n_households"),
        F.count_if(F.col("value").isNull()).alias("n_unknown"),
        F.avg("value").alias("mean_months"),
    )
    medians_df = (
        cumulative_value_counts(durations_df, group_cols)
        .groupBy(group_cols)
        .agg(median().alias("median_months"))
    )
    return summary_df.join(medians_df, group_cols, "left")


def repeated_members(records_df: DataFrame) -> DataFrame:
    """Count the duplicated persons and their records in each programme file."""
    file_key = ["anio", "module_name", "file_id"]
    person_key = ["household", "hvidx"]
    duplicates_df = (
        records_df.dropna(subset=person_key)
        .groupBy(*file_key, *person_key)
        .count()
        .filter(F.col("count") > 1)
    )
    return duplicates_df.groupBy(file_key).agg(
        F.count("*").alias("n_persons"), F.sum("count").alias("n_records")
    )


def loss_rates(
    modules: Modules, members_df: DataFrame, files: Sequence[DeliveredFile]
) -> DataFrame:
    """Compute cohort loss rates for enrolled and non-enrolled households, per year and delivered programme."""
    n_loss = F.col("n_loss")
    per_person_df = sum_counters_by_key(
        PERSON_KEY,
        (
            examination_weights(modules),
            {"n_rows": n_loss + F.col("n_no_loss"), "n_loss": n_loss},
        ),
        (normalise_person_key(modules["health"]), {"examinations": 1}),
    )
    per_household_df = sum_counters_by_key(
        HOUSEHOLD_KEY,
        (
            per_person_df,
            {
                name: F.col(name) * F.col("examinations")
                for name in ("n_rows", "n_loss")
            },
        ),
        (
            members_df,
            {programme: F.col("programme") == programme for programme in PROGRAMMES},
        ),
    )
    rates_df = (
        per_household_df.filter(F.col("n_rows") > 0)
        .unpivot(["anio", "n_rows", "n_loss"], list(PROGRAMMES), "programme", "members")
        .groupBy("anio", "programme", (F.col("members") > 0).alias("enrolled"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum(n_loss).alias("n_loss"))
        .withColumn("loss_rate", n_loss / F.col("n_rows"))
    )
    delivered_keys = [
        (file.year, file.module) for file in filter_files_by_module(files, *PROGRAMMES)
    ]
    delivered_keys = create_local_frame(
        members_df.sparkSession, delivered_keys, "anio int, programme string"
    )
    return rates_df.join(delivered_keys, ["anio", "programme"], "left_semi")
