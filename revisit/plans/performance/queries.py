"""Queries that evaluate and explain the saved models' predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revisit.operators import eligibility
from revisit.operators.cohorts import get_labelled_rows
from revisit.plans.common import RUN_DATE
from revisit.reports import performance
from revisit.reports.explanation import compute_ablation, top_contributions
from revisit.sources.local import create_local_df
from revisit.sources.warehouse import Warehouse

_SWAP_MATRIX_SCHEMA = {
    "old_decile": "bigint",
    "new_decile": "bigint",
    "n_rows": "bigint",
    "n_prediction_changed": "bigint",
    "mean_old_probability": "double",
    "mean_new_probability": "double",
}


def saved_model_auc(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the exact ROC and precision-recall AUC of every saved model."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = get_labelled_rows(warehouse.features(), run_date)
    return performance.compute_auc_by_model(labelled_df, warehouse.saved_models())


def auc_by_day_and_segment(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the live model's AUC by day and segment."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = get_labelled_rows(warehouse.features(), run_date)
    return performance.compute_auc_by_day_and_segment(
        labelled_df, warehouse.live_model()
    )


def roc_pr_curve(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the live model's ROC and precision-recall curves for choosing a mailing threshold."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = get_labelled_rows(warehouse.features(), run_date)
    return performance.threshold_curve(labelled_df, warehouse.live_model())


def confusion_by_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each saved model's daily confusion matrix and loss to track model decay."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = get_labelled_rows(warehouse.features(), run_date)
    return performance.daily_confusion(labelled_df, warehouse.saved_models())


def calibration_table(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare the live model's predicted probabilities with observed return rates."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = get_labelled_rows(warehouse.features(), run_date)
    return performance.compute_calibration(labelled_df, warehouse.live_model())


def model_swap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deciles and predictions between the live model and its predecessor, if any."""
    warehouse = Warehouse(spark, data_dir)
    models = warehouse.saved_models()
    if len(models) < 2:
        return create_local_df(spark, [], _SWAP_MATRIX_SCHEMA)
    audience = eligibility.audience(warehouse.dimensions())
    return performance.swap_matrix(warehouse.features(), audience, *models[-2:])


def input_ablation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the live model's performance drop without each feature to see which feeds matter."""
    warehouse = Warehouse(spark, data_dir)
    return compute_ablation(
        get_labelled_rows(warehouse.features(), run_date), warehouse.live_model()
    )


def score_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three feature contributions to each user's daily score."""
    warehouse = Warehouse(spark, data_dir)
    audience = eligibility.audience(warehouse.dimensions())
    return top_contributions(warehouse.features(), audience, warehouse.live_model())
