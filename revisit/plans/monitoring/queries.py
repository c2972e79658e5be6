"""Queries that monitor feature data and scores."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revisit.operators.cleaning import clean
from revisit.operators.cohorts import filter_valid_days, get_training_rows
from revisit.plans.common import RUN_DATE, live_scores
from revisit.reports import data_quality, drift, inputs
from revisit.sources.warehouse import Warehouse


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column by day, before cleaning fills in missing values."""
    return data_quality.profile_columns(Warehouse(spark, data_dir).features())


def repeated_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (user, day) keys and count the distinct row versions of each."""
    return data_quality.find_duplicate_keys(Warehouse(spark, data_dir).features())


def outcome_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the seven-day outcome with the page views recorded on the following days."""
    return data_quality.reconcile_outcomes(Warehouse(spark, data_dir).features())


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four funnel ratios per day and segment."""
    return inputs.funnel_by_segment(
        clean(filter_valid_days(Warehouse(spark, data_dir).features()))
    )


def out_of_bounds_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise values outside the live model's training ranges. Scoring does not clip them."""
    warehouse = Warehouse(spark, data_dir)
    cleaned_df = clean(filter_valid_days(warehouse.features()))
    return inputs.summarize_out_of_bounds(cleaned_df, warehouse.live_model().bounds)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's percentiles to show where outliers inflate its range."""
    return inputs.estimate_percentiles(clean(Warehouse(spark, data_dir).features()))


def feature_correlations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute feature-feature and feature-label correlations in the training data."""
    return inputs.compute_correlations(
        get_training_rows(Warehouse(spark, data_dir).features(), run_date)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each feature's daily population stability index (PSI) against the training data."""
    return drift.compute_input_psi(Warehouse(spark, data_dir).features(), run_date)


def score_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Bin each day's scores into fixed bands to reveal drift that daily deciles hide."""
    return drift.score_bands(live_scores(Warehouse(spark, data_dir)), run_date)
