"""Current email eligibility rules.

An account is eligible if it is active and belongs to a person with an open subscription and no
open pause. It counts once per matching (account record, subscription) pair. That multiplicity is
stored in ``copies`` to avoid join fan-out, so a key with many records on both sides stays a
single row until the output is published.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, USER
from revisit.operators.lookup import Lookup
from revisit.sources.warehouse import Dimensions

# Only accounts of this brand receive email.
BRAND = "test"

# Sentinel end dates that mark open records in the two history tables.
OPEN_END_KEY = 99991231
OPEN_END_DATE = "9999-12-31"

PERSON_KEY = "true_user_key"


class EligibilityStatus(IntEnum):
    """Eligibility rules in evaluation order; an account's status is the first rule it fails."""

    NO_CURRENT_RECORD = 0
    NOT_ACTIVE = 1
    OTHER_BRAND = 2
    NOT_SUBSCRIBED = 3
    RESTED = 4
    ELIGIBLE = 5


def is_active() -> Column:
    return F.col("status") == "active"


def is_current_account() -> Column:
    return F.col("current_ind") == 1


def is_open_subscription() -> Column:
    return F.col("valid_date_end_key") == OPEN_END_KEY


def is_open_rest() -> Column:
    return F.col("valid_date_end") == OPEN_END_DATE


def is_paused() -> Column:
    return F.col("rested_ind") == 1


def _is_target_brand() -> Column:
    return F.col("user_brand_affiliation") == BRAND


def active_accounts(users_df: DataFrame) -> DataFrame:
    """Return ``user_uuid`` and the person key for current, active accounts of the target brand."""
    active_filter = (
        is_current_account()
        & is_active()
        & _is_target_brand()
        & F.col("uuid").isNotNull()
    )
    return users_df.filter(active_filter).select(F.col("uuid").alias(USER), PERSON_KEY)


def open_subscriptions(subscriptions_df: DataFrame) -> DataFrame:
    """Return the person key of each active, open subscription."""
    return subscriptions_df.filter(is_active() & is_open_subscription()).select(
        "user_key"
    )


def open_pauses(pauses_df: DataFrame) -> DataFrame:
    """Return the person key of each open pause."""
    return pauses_df.filter(is_paused() & is_open_rest()).select("user_key")


def subscriber_status(dimensions: Dimensions) -> DataFrame:
    """Return each subscriber's open subscription count (``copies``) and pause flag (``rested``).

    Both history tables are aggregated together to avoid a separate shuffle for an anti-join.
    """
    history_df = open_subscriptions(dimensions.subscriptions).withColumn(
        "rest", F.lit(False)
    )
    history_df = history_df.unionByName(
        open_pauses(dimensions.rests).withColumn("rest", F.lit(True))
    )
    return (
        history_df.filter("user_key IS NOT NULL")
        .groupBy(F.col("user_key").alias(PERSON_KEY))
        .agg(
            F.expr(f"count_if(NOT rest) AS {COPIES}"), F.expr("bool_or(rest) AS rested")
        )
        .filter(f"{COPIES} > 0")
    )


def eligible_accounts(dimensions: Dimensions) -> DataFrame:
    """Return eligible account records with each person's open subscription count."""
    unpaused_df = subscriber_status(dimensions).filter("NOT rested").drop("rested")
    return Lookup.of(unpaused_df, [PERSON_KEY]).attach(
        active_accounts(dimensions.users)
    )


def audience(dimensions: Dimensions) -> Lookup:
    """Build a lookup with one row per eligible ``user_uuid`` and its total ``copies``."""
    users_df = (
        eligible_accounts(dimensions).groupBy(USER).agg(F.sum(COPIES).alias(COPIES))
    )
    return Lookup.of(users_df, [USER])


def get_eligibility_status(dimensions: Dimensions) -> DataFrame:
    """Return the highest status (``standing``) per ``user_uuid``, with ``copies`` if eligible."""
    pass_conditions = {
        EligibilityStatus.NO_CURRENT_RECORD: is_current_account(),
        EligibilityStatus.NOT_ACTIVE: is_active(),
        EligibilityStatus.OTHER_BRAND: _is_target_brand(),
        EligibilityStatus.NOT_SUBSCRIBED: F.col(COPIES).isNotNull(),
        EligibilityStatus.RESTED: ~F.col("rested"),
    }
    status = F.lit(EligibilityStatus.ELIGIBLE.value)
    for failure_status, condition in reversed(pass_conditions.items()):
        status = F.when(condition, status).otherwise(failure_status.value)
    accounts_df = dimensions.users.filter("uuid IS NOT NULL")
    return (
        Lookup.of(subscriber_status(dimensions), [PERSON_KEY])
        .attach(accounts_df, "left")
        .withColumn("standing", status)
        .groupBy(F.col("uuid").alias(USER))
        .agg(
            F.max("standing").alias("standing"),
            F.expr(
                f"sum({COPIES}) FILTER (WHERE standing = {EligibilityStatus.ELIGIBLE}) AS {COPIES}"
            ),
        )
    )
