"""Reports on mailing eligibility and suppression reasons."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, UNKNOWN, USER
from revisit.operators import eligibility
from revisit.operators.cohorts import filter_valid_days, was_mailed
from revisit.operators.eligibility import EligibilityStatus
from revisit.operators.lookup import Lookup
from revisit.sources.warehouse import Dimensions


def suppressed_accounts(dimensions: Dimensions) -> DataFrame:
    """Return each suppressed account and the rule that its most eligible record fails."""
    reasons = F.lit([status.name.lower() for status in EligibilityStatus])
    return (
        eligibility.get_eligibility_status(dimensions)
        .filter(F.col("standing") != EligibilityStatus.ELIGIBLE.value)
        .select(
            F.col(USER).alias("consumer_id"), reasons[F.col("standing")].alias("reason")
        )
    )


def build_eligibility_waterfall(
    features_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Count the feature rows remaining after each rule, and the resulting score rows, per day."""
    valid_df = filter_valid_days(features_df).select(
        _cleaned_user_id(), DAY, was_mailed().alias("mailed")
    )

    def count_mailed_rows(min_status: EligibilityStatus) -> Column:
        return F.count_if(F.col("mailed") & (F.col("standing") >= min_status.value))

    return (
        Lookup.of(eligibility.get_eligibility_status(dimensions), [USER])
        .attach(valid_df, "left")
        .groupBy(DAY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("mailed").alias("n_mailed"),
            count_mailed_rows(EligibilityStatus.NOT_SUBSCRIBED).alias("n_active"),
            count_mailed_rows(EligibilityStatus.RESTED).alias("n_subscribed"),
            count_mailed_rows(EligibilityStatus.ELIGIBLE).alias("n_eligible"),
            F.expr(f"coalesce(sum({COPIES}) FILTER (WHERE mailed), 0) AS n_scored"),
        )
    )


def unscored_users(features_df: DataFrame, audience: Lookup, day: str) -> DataFrame:
    """Return eligible users not scored for ``day``, with the reason and their last scored day."""
    history_df = (
        filter_valid_days(features_df.filter(F.col(DAY) <= day))
        .groupBy(_cleaned_user_id())
        .agg(
            F.bool_or(F.col(DAY) == day).alias("has_row"),
            F.max(F.when(was_mailed(), F.col(DAY).try_cast("date")))
            .cast("string")
            .alias("last"),
        )
    )
    # Both sides have one row per user, so the join key is not skewed.
    return (
        audience.table.join(history_df, USER, "left")
        .filter(~F.col("last").eqNullSafe(day))
        .select(
            F.col(USER).alias("consumer_id"),
            F.when(F.col("has_row"), "not_mailed")
            .otherwise("no_features")
            .alias("reason"),
            F.col("last").alias("last_scored_ds"),
        )
    )


def conflicting_open_records(dimensions: Dimensions) -> DataFrame:
    """Find IDs with multiple open records in a dimension table and count their distinct states."""

    def select_open_records(
        table_name: str, df: DataFrame, is_open: Column, key_col: str, state_col: str
    ) -> DataFrame:
        return df.filter(is_open & F.col(key_col).isNotNull()).select(
            F.lit(table_name).alias("source_table"),
            F.col(key_col).cast("string").alias("record_id"),
            F.col(state_col).cast("string").alias("state"),
        )

    open_record_dfs = [
        select_open_records(
            "dim_user",
            dimensions.users,
            eligibility.is_current_account(),
            "uuid",
            "status",
        ),
        select_open_records(
            "dim_subscriber_history",
            dimensions.subscriptions,
            eligibility.is_open_subscription(),
            "user_key",
            "status",
        ),
        select_open_records(
            "dim_rested_sub_history",
            dimensions.rests,
            eligibility.is_open_rest(),
            "user_key",
            "rested_ind",
        ),
    ]
    return (
        reduce(DataFrame.union, open_record_dfs)
        .groupBy("source_table", "record_id", "state")
        .count()
        .groupBy("source_table", "record_id")
        .agg(F.sum("count").alias("n_open"), F.count("*").alias("n_states"))
        .filter("n_open > 1")
    )


def _cleaned_user_id() -> Column:
    return F.coalesce(USER, F.lit(UNKNOWN)).alias(USER)
