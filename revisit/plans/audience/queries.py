"""Email eligibility queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revisit import schedule
from revisit.columns import USER
from revisit.operators import eligibility
from revisit.operators.repeats import repeat_rows
from revisit.plans.common import RUN_DATE
from revisit.reports import audience
from revisit.reports.past_eligibility import eligibility_by_day
from revisit.sources.warehouse import Warehouse


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active, unpaused accounts, with one row per open subscription."""
    accounts_df = eligibility.eligible_accounts(Warehouse(spark, data_dir).dimensions())
    return repeat_rows(accounts_df).selectExpr(
        f"{USER} AS consumer_id", eligibility.PERSON_KEY
    )


def suppression_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account that must not be emailed, with its suppression reason."""
    return audience.suppressed_accounts(Warehouse(spark, data_dir).dimensions())


def eligibility_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feature rows remaining after each pre-scoring filter, per day."""
    warehouse = Warehouse(spark, data_dir)
    return audience.build_eligibility_waterfall(
        warehouse.features(), warehouse.dimensions()
    )


def open_record_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and people with multiple open records, which duplicate scores or conflict."""
    return audience.conflicting_open_records(Warehouse(spark, data_dir).dimensions())


def eligibility_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's point-in-time eligibility per day alongside their current eligibility."""
    warehouse = Warehouse(spark, data_dir)
    return eligibility_by_day(warehouse.features(), warehouse.dimensions())


def unscored_eligible_users(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return eligible users not scored by the daily run, and when they were last scored."""
    warehouse = Warehouse(spark, data_dir)
    audience_lookup = eligibility.audience(warehouse.dimensions())
    return audience.unscored_users(
        warehouse.features(), audience_lookup, schedule.scoring_day(run_date)
    )
