"""Decile queries over the live model's scores for all valid days."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY, OUTCOME, SEGMENT, USER
from revisit.operators.ranking import rank_by_day
from revisit.plans.common import RUN_DATE, live_scores
from revisit.reports import deciles
from revisit.sources.warehouse import Warehouse

_VALUE_COLUMNS = ("total_purchases_30d", "total_gp_30d")


def segment_decile_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audience size, purchases and gross profit by day, segment and decile."""
    return deciles.summarize_segment_value(
        _get_ranked_scores(spark, data_dir, SEGMENT, *_VALUE_COLUMNS)
    )


def gross_profit_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience size and recent gross profit retained at each decile cutoff."""
    return deciles.profit_by_cutoff(
        _get_ranked_scores(spark, data_dir, *_VALUE_COLUMNS)
    )


def decile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count day-over-day user transitions between deciles, including entries and exits."""
    return deciles.count_decile_transitions(_get_ranked_scores(spark, data_dir, USER))


def decile_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each user's history into consecutive runs in the same decile."""
    return deciles.find_decile_spells(_get_ranked_scores(spark, data_dir, USER))


def decile_gains(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute response, lift and cumulative gain by decile over days with complete outcomes."""
    is_labelled = F.col(DAY) <= schedule.last_labelled_day(run_date)
    return deciles.compute_gains(
        rank_by_day(live_scores(Warehouse(spark, data_dir), is_labelled), OUTCOME)
    )


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct users a week of email would reach at each decile cutoff."""
    return deciles.estimate_weekly_reach(_get_ranked_scores(spark, data_dir, USER))


def _get_ranked_scores(
    spark: SparkSession, data_dir: str, *keep_cols: str
) -> DataFrame:
    return rank_by_day(live_scores(Warehouse(spark, data_dir)), *keep_cols)
