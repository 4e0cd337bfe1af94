"""Convert cohort records to a numeric feature table and impute missing values."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.catalog import BODY_MEASURES, RAW_CANDIDATE_FEATURES
from cohortline.functions.arithmetic import total
from cohortline.functions.body import body_mass_index, bmi_status
from cohortline.operators.columns import conform_schema, missing_columns
from cohortline.operators.frames import create_local_frame, union_by_name
from cohortline.operators.ordering import median, mode, cumulative_value_counts


def with_body_mass_index(df: DataFrame) -> DataFrame:
    """Cast weight and height to double and add the BMI columns ``imc`` and ``imc_status``."""
    weight, height = (F.col(name) for name in BODY_MEASURES)
    numeric_df = conform_schema(df, dict.fromkeys(BODY_MEASURES, "double"))
    return numeric_df.withColumns(
        {
            "imc": body_mass_index(weight, height),
            "imc_status": bmi_status(weight, height),
        }
    )


def candidate_table(cohort_df: DataFrame) -> DataFrame:
    """Cast the available candidate features to double, and derive BMI if weight and height are present."""
    feature_cols = [
        name for name in RAW_CANDIDATE_FEATURES if name in cohort_df.columns
    ]
    numeric_df = conform_schema(
        cohort_df, dict.fromkeys(feature_cols, "double"), decimal_commas=feature_cols
    )
    return (
        numeric_df
        if missing_columns(cohort_df, BODY_MEASURES)
        else with_body_mass_index(numeric_df)
    )


def compute_medians_and_modes(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's non-null count, exact median and mode (the smallest value on ties)."""
    counts_df = cumulative_value_counts(
        df.unpivot([], list(features), "feature", "value"), ["feature"]
    )
    all_features_df = create_local_frame(
        df.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        union_by_name([counts_df, all_features_df])
        .groupBy("feature")
        .agg(
            total("n").alias("n_values"),
            median().alias("median_value"),
            mode().alias("mode_value"),
        )
    )


def learn_fill_values(
    df: DataFrame, features: Sequence[str], by_mode: Collection[str] = ()
) -> dict[str, float]:
    """Return each feature's median, or its mode if listed in ``by_mode``. All-null features are omitted."""
    fill_values = {
        row.feature: row.mode_value if row.feature in by_mode else row.median_value
        for row in compute_medians_and_modes(df, features).collect()
    }
    return {
        name: fill_values[name] for name in features if fill_values[name] is not None
    }


def impute_nulls(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace nulls with the fill values and count each row's imputed values in ``n_filled``."""
    n_filled = sum((F.col(name).isNull().cast("int") for name in fill_values), F.lit(0))
    imputed_cols = {
        name: F.coalesce(name, F.lit(value)) for name, value in fill_values.items()
    }
    return df.withColumns({**imputed_cols, "n_filled": n_filled})
