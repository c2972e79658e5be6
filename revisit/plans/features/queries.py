"""Feature preparation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revisit.columns import AMOUNTS, DAY, MODEL_INPUTS, USER
from revisit.jobs.feature_load import load_features, summarize_load
from revisit.models.scaling import scale
from revisit.models.training import TrainingSet
from revisit.operators import cleaning, cohorts, sampling
from revisit.plans.common import RUN_DATE, create_temp_outputs
from revisit.sources.local import create_local_df
from revisit.sources.warehouse import Warehouse


def feature_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features as ORC partitioned by day, quarantine invalid rows, and return row counts."""
    outputs = create_temp_outputs(spark)
    load_features(Warehouse(spark, data_dir), outputs)
    return summarize_load(outputs)


def clean_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values and add the four funnel ratios to every feature row."""
    return cleaning.clean(Warehouse(spark, data_dir).features())


def replace_infinities(
    spark: SparkSession, data_dir: str, replacement: float = 0.0
) -> DataFrame:
    """Return the raw amount columns with infinite values replaced."""
    amounts_df = Warehouse(spark, data_dir).features().select(USER, DAY, *AMOUNTS)
    return cleaning.replace_infinite(amounts_df, AMOUNTS, replacement)


def training_cohort(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the labelled rows in the 31-day training window."""
    return cohorts.get_training_rows(Warehouse(spark, data_dir).features(), run_date)


def training_sample(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 1% sample of training rows used for retraining, numbered in random order."""
    sampled_df = sampling.sample(training_cohort(spark, data_dir, run_date))
    return sampling.with_shuffle_position(sampled_df)


def train_holdout_split(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Split the training rows 70/30 into 'train' and 'holdout' subsets."""
    return sampling.with_subset(training_cohort(spark, data_dir, run_date))


def minmax_scale(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Min-max scale all rows' inputs using training bounds; return no rows without training data."""
    features_df = Warehouse(spark, data_dir).features()
    training_set = TrainingSet.of(cohorts.get_training_rows(features_df, run_date))
    if not training_set.n_rows:
        schema = {USER: "string", DAY: "string"} | dict.fromkeys(MODEL_INPUTS, "double")
        return create_local_df(spark, [], schema)
    return scale(cleaning.clean(features_df), training_set.bounds, USER, DAY)
