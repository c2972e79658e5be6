"""Select feature rows for training, evaluation and scoring."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY, LABEL, OUTCOME
from revisit.functions.days import is_valid_day
from revisit.operators.cleaning import clean

# Users with at least this many page views in a week are treated as bots.
BOT_PAGE_VIEW_THRESHOLD = 1000


def is_training_day(run_date: date) -> Column:
    """Check whether ``ds``, compared as a string, is in the run date's training window."""
    return F.col(DAY).between(*schedule.training_window(run_date))


def filter_training_window(df: DataFrame, run_date: date) -> DataFrame:
    return df.filter(is_training_day(run_date))


def filter_days(df: DataFrame, days: Collection[str]) -> DataFrame:
    """Keep only rows whose ``ds`` is in ``days``."""
    return df.filter(F.col(DAY).isin(list(days)))


def filter_valid_days(df: DataFrame) -> DataFrame:
    return df.filter(is_valid_day())


def count_rows_per_day(df: DataFrame) -> dict[str, int]:
    """Return row counts for valid days, sorted by day. Only one row per day is collected."""
    counts = filter_valid_days(df).groupBy(DAY).count().collect()
    return dict(sorted(counts))


def was_mailed(min_sends: int = 0) -> Column:
    """Check whether the user was sent over ``min_sends`` emails in 30 days. Nulls never match."""
    return F.col("sends_30d") > min_sends


def has_plausible_outcome() -> Column:
    """Return a predicate that excludes negative page view counts and bots."""
    return (F.col(OUTCOME) >= 0) & (F.col(OUTCOME) < BOT_PAGE_VIEW_THRESHOLD)


def with_label(cleaned_df: DataFrame) -> DataFrame:
    """Keep plausible outcomes and binarise them into ``label``: 1 if the user viewed any page."""
    return (
        cleaned_df.filter(has_plausible_outcome())
        .withColumn(OUTCOME, F.expr(f"if({OUTCOME} > 0, 1, 0)"))
        .withColumnRenamed(OUTCOME, LABEL)
    )


def get_training_rows(features_df: DataFrame, run_date: date) -> DataFrame:
    """Return cleaned, labelled rows in the training window. A missing outcome counts as no visit."""
    return with_label(clean(filter_training_window(features_df, run_date)))


def get_labelled_rows(features_df: DataFrame, run_date: date) -> DataFrame:
    """Return cleaned, labelled rows for all valid days with complete outcomes as of ``run_date``."""
    complete_df = features_df.filter(F.col(DAY) <= schedule.last_labelled_day(run_date))
    return with_label(clean(filter_valid_days(complete_df)))
