"""Incremental lift of one extra email, measured against a randomized holdout."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DECILE, UNIDENTIFIED_USER, USER
from revisit.functions import sql
from revisit.functions.days import day_as_date
from revisit.operators.cohorts import filter_valid_days
from revisit.operators.lookup import Lookup
from revisit.reports.cadence import weekly_sends

# Sentinel decile and send frequency for users who had no score when the email was planned.
UNSCORED = -1

_ARMS = ("mailed", "control")
_SLICE_COLUMNS = (DECILE, "weekly_sends")


def control_lift(
    mails: DataFrame, scores: DataFrame, features: DataFrame, orders: DataFrame
) -> DataFrame:
    """Compute each arm's mean, the lift and its standard error per outcome and slice.

    Outcomes are a page view and gross profit on the day of the email, and an opt-out through the
    email. Slices use the decile and weekly send frequency known at planning time, taken from
    ``scores``, which must have one row per user and day. Emails that cannot be attributed to a
    single person are excluded.
    """
    valid_mails = mails.filter(
        F.col("arm").isin(*_ARMS) & ~F.col(USER).isin("", UNIDENTIFIED_USER)
    )
    dated_mails = valid_mails.withColumn("day", F.to_date("planned_at")).dropna(
        subset="day"
    )
    user_days = Lookup.of(_user_day_outcomes(scores, features, orders), [USER, "day"])
    slices = (
        F.struct(
            F.lit(kind).alias("slice_kind"),
            F.nvl(kind, F.lit(UNSCORED)).alias("slice_value"),
        )
        for kind in _SLICE_COLUMNS
    )
    outcomes = {
        "visit": F.col("visited").isNotNull(),
        "profit": F.zeroifnull("profit"),
        "opt_out": F.col("opted_out_at").isNotNull(),
    }
    return (
        user_days.attach(dated_mails.distinct(), "left", keys_from=dated_mails)
        .select("*", F.inline(F.array(*slices)))
        .groupBy("slice_kind", "slice_value")
        .agg(
            *(
                _compare_arms(value.cast("double")).alias(name)
                for name, value in outcomes.items()
            )
        )
        .unpivot(["slice_kind", "slice_value"], list(outcomes), "outcome", "arms")
        .select("outcome", "slice_kind", "slice_value", "arms.*")
    )


def _user_day_outcomes(
    scores: DataFrame, features: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate the effective score, visit flag and profit per user and ``day`` in one shuffle."""
    effective_day = F.date_add(day_as_date(), schedule.SCORING_LAG_DAYS).alias("day")
    visits = filter_valid_days(features).filter("page_views_1d > 0")
    valid_orders = orders.filter(sql.is_finite("gross_profit"))
    facts = (
        scores.select(
            USER, effective_day, DECILE, weekly_sends("sends_30d").alias("weekly_sends")
        ),
        visits.select(USER, day_as_date().alias("day"), F.lit(True).alias("visited")),
        valid_orders.select(USER, F.to_date("ordered_at").alias("day"), "gross_profit"),
    )
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), facts
    )
    max_aggs = (F.max(name).alias(name) for name in (*_SLICE_COLUMNS, "visited"))
    return unioned_df.groupBy(USER, "day").agg(
        *max_aggs, F.sum("gross_profit").alias("profit")
    )


def _compare_arms(outcome: Column) -> Column:
    mailed, control = (F.when(F.col("arm") == arm, outcome) for arm in _ARMS)
    variance = sum(
        F.try_divide(F.var_samp(arm), F.count(arm)) for arm in (mailed, control)
    )
    return F.struct(
        F.count(mailed).alias("n_mailed"),
        F.count(control).alias("n_control"),
        F.avg(mailed).alias("mailed_mean"),
        F.avg(control).alias("control_mean"),
        (F.avg(mailed) - F.avg(control)).alias("lift"),
        F.sqrt(variance).alias("std_error"),
    )
