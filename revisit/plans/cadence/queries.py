"""Queries that map score deciles to email frequencies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY
from revisit.operators import eligibility, scoring
from revisit.operators.cohorts import filter_days
from revisit.operators.ranking import rank_by_day
from revisit.plans.common import RUN_DATE
from revisit.reports import cadence
from revisit.reports.lift import control_lift
from revisit.sources.warehouse import Warehouse

# Lookback window for a cadence plan, in nightly scoring runs.
PLAN_DAYS = 7


def mail_fatigue(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarize return visits, opens and opt-outs by email volume within each decile."""
    warehouse = Warehouse(spark, data_dir)
    labelled_df = warehouse.features().filter(
        F.col(DAY) <= schedule.last_labelled_day(run_date)
    )
    audience = eligibility.audience(warehouse.dimensions())
    scores_df = scoring.score(
        labelled_df, audience, warehouse.live_model(), cadence.FATIGUE_COLUMNS
    )
    return cadence.summarize_fatigue(rank_by_day(scores_df, *cadence.FATIGUE_COLUMNS))


def mail_control_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate incremental visits, profit and opt-outs per extra email, by decile and frequency."""
    warehouse = Warehouse(spark, data_dir)
    features_df = warehouse.features()
    audience = eligibility.audience(warehouse.dimensions())
    scores_df = scoring.score_latest_per_user_day(
        features_df, audience, warehouse.live_model(), ["sends_30d"]
    )
    return control_lift(
        warehouse.read("mail_log"),
        scores_df,
        features_df,
        warehouse.read("user_orders"),
    )


def mail_cadence_plan(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: cadence.CadencePolicy = cadence.CadencePolicy(),
) -> DataFrame:
    """Plan next week's email count for each eligible user scored in the past week."""
    warehouse = Warehouse(spark, data_dir)
    scoring_days = [
        schedule.scoring_day(run_date - timedelta(days=days_ago))
        for days_ago in range(PLAN_DAYS)
    ]
    recent_df = filter_days(warehouse.features(), scoring_days)
    audience = eligibility.audience(warehouse.dimensions())
    scores_df = scoring.score_latest_per_user_day(
        recent_df, audience, warehouse.live_model(), ["sends_30d"]
    )
    return cadence.build_cadence_plan(scores_df, policy)


def rested_user_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: cadence.CadencePolicy = cadence.CadencePolicy(),
) -> DataFrame:
    """Rank paused subscribers on the scoring day and identify those who could be unpaused."""
    warehouse = Warehouse(spark, data_dir)
    features_df = filter_days(warehouse.features(), [schedule.scoring_day(run_date)])
    return cadence.score_paused_subscribers(
        features_df, warehouse.dimensions(), warehouse.live_model(), policy
    )
