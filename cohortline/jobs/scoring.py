"""Train and save the risk model, and use it to score new cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.errors import OutputConflictError
from cohortline.jobs.balancing import read_model_input
from cohortline.models.risk import RiskModel
from cohortline.models.trees import Forest
from cohortline.report import Report, add_class_percentages, class_count_array
from cohortline.runtime import observe_metrics, releases_intermediates
from cohortline.sources import filesystem
from cohortline.sources.datasets import read_dataset, store

SCORE_COLUMNS = ("row_id", "caseid", "anio", "n_filled", "imc", "pred", "proba")


@releases_intermediates
def train_risk_model(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    forest: Forest = Forest(),
) -> Report:
    """Fit the forest on the full feature table and save it with its feature list and imputation values."""
    if filesystem.list_dir(spark, model_folder):
        raise OutputConflictError(
            f"{model_folder} is not empty; a saved model is never replaced"
        )
    report = Report("training")
    model = RiskModel.fit(*read_model_input(spark, features_path, report), forest)
    model.save(spark, model_folder)
    report.add("fill_values", model.fill_values)
    return report.save(spark, model_folder)


def score_cohort(
    spark: SparkSession, model_folder: str, cohort_path: str, output: str
) -> tuple[DataFrame, Report]:
    """Score every record of a raw cohort with a saved model and write the scores, partitioned by year if present."""
    report = Report("scoring")
    scored_df = RiskModel.load(spark, model_folder).score(
        read_dataset(spark, cohort_path)
    )
    scored_df, observation = observe_metrics(
        scored_df.select([name for name in SCORE_COLUMNS if name in scored_df.columns]),
        {
            "predicted": class_count_array(F.col("pred")),
            "rows_with_gaps": F.count_if(F.col("n_filled") > 0),
        },
    )
    output_df = store(scored_df, output, by_year="anio" in scored_df.columns)
    report.add("predicted", add_class_percentages(observation.get["predicted"]))
    report.add("rows_with_gaps", observation.get["rows_with_gaps"])
    return output_df, report.save(spark, output)
