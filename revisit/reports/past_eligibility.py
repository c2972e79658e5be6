"""Point-in-time email eligibility for each past day.

Joining user days to the periods that cover them would pair every day of a user with every period
of the linked person. Instead, both sides are aggregated to one row per month with a bitmask of
days. Overlapping and duplicate periods merge with a bitwise OR before any shuffle, and the range
join becomes an equi-join on about a thirtieth of the rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, USER
from revisit.functions.days import day_as_date
from revisit.operators import eligibility
from revisit.operators.cohorts import filter_valid_days, count_rows_per_day
from revisit.operators.eligibility import PERSON_KEY
from revisit.operators.lookup import Lookup
from revisit.sources.warehouse import Dimensions

_LAST_DAY = 31
_FULL_MONTH_MASK = sum(1 << day for day in range(1, _LAST_DAY + 1))

# Converts a month (yyyy-MM) and a day of the month to a history table's date format.
_DateFormatter = Callable[[Column, Column], Column]


def eligibility_by_day(features: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return eligibility flags for each user and valid day with features.

    The flags show whether the user was subscribed, paused (``was_rested``) and eligible on that
    day, and whether they are eligible now.
    """
    months = sorted({day[:7] for day in count_rows_per_day(features)})
    feature_masks = (
        filter_valid_days(features.filter(F.col(USER).isNotNull()))
        .groupBy(USER, F.substring(DAY, 1, 7).alias("month"))
        .agg(F.bit_or(_day_bit(F.dayofmonth(day_as_date()))).alias("seen"))
    )
    joined_df = feature_masks.join(
        _user_month_masks(dimensions, months), [USER, "month"], "left"
    )
    joined_df = eligibility.audience(dimensions).attach(joined_df, "left", skewed=False)

    def is_day_set(mask_col: str) -> Column:
        return F.expr(f"coalesce(bit_get({mask_col}, day) = 1, false)")

    return (
        joined_df.selectExpr("*", f"explode(sequence(1, {_LAST_DAY})) AS day")
        .filter(is_day_set("seen"))
        .select(
            USER,
            _to_date_string(F.col("month"), F.col("day")).alias(DAY),
            is_day_set("subscribed").alias("was_subscribed"),
            is_day_set("rested").alias("was_rested"),
            is_day_set("eligible").alias("was_eligible"),
            F.col(COPIES).isNotNull().alias("eligible_now"),
        )
    )


def _user_month_masks(dimensions: Dimensions, months: Sequence[str]) -> DataFrame:
    """Build a day bitmask for each state per active account and month, ORed across its persons."""
    subscriptions = dimensions.subscriptions.filter(eligibility.is_active()).selectExpr(
        "user_key",
        "valid_date_start_key AS first",
        "valid_date_end_key AS last",
        "false AS rest",
    )
    pauses = dimensions.rests.filter(eligibility.is_paused()).selectExpr(
        "user_key",
        "valid_date_start AS first",
        "valid_date_end AS last",
        "true AS rest",
    )
    person_masks = (
        _covered_day_masks(subscriptions, months, _to_date_key)
        .union(_covered_day_masks(pauses, months, _to_date_string))
        .groupBy(PERSON_KEY, "month")
        .agg(
            F.expr("bit_or(if(rest, 0, days)) AS subscribed"),
            F.expr("bit_or(if(rest, days, 0)) AS rested"),
        )
        .groupBy(PERSON_KEY)
        .agg(F.collect_list(F.struct("month", "subscribed", "rested")).alias("months"))
    )
    return (
        Lookup.of(person_masks, [PERSON_KEY])
        .attach(eligibility.active_accounts(dimensions.users))
        .select(USER, F.inline("months"))
        .groupBy(USER, "month")
        .agg(
            F.expr("bit_or(subscribed) AS subscribed"),
            F.expr("bit_or(rested) AS rested"),
            F.expr("bit_or(subscribed & ~rested) AS eligible"),
        )
    )


def _covered_day_masks(
    periods: DataFrame, months: Sequence[str], format_date: _DateFormatter
) -> DataFrame:
    """Build a bitmask of the days that each period covers in each of ``months``.

    Period bounds are often not valid dates, so they are compared without parsing.
    """
    start = F.col("first")
    end = F.col("last")
    month = F.col("month")

    def overlaps(candidate: Column) -> Column:
        return (start <= format_date(candidate, F.lit(_LAST_DAY))) & (
            end >= format_date(candidate, F.lit(1))
        )

    def covers(day: Column) -> Column:
        return format_date(month, day).between(start, end)

    partial_mask = F.aggregate(
        F.expr(f"sequence(1, {_LAST_DAY})"),
        F.expr("0L"),
        lambda acc, day: acc + F.when(covers(day), _day_bit(day)).otherwise(0),
    )
    mask = F.when(
        covers(F.lit(1)) & covers(F.lit(_LAST_DAY)), _FULL_MONTH_MASK
    ).otherwise(partial_mask)
    all_months = F.lit(list(months)).cast("array<string>")
    return (
        periods.filter("user_key IS NOT NULL")
        .withColumn("month", F.explode(F.filter(all_months, overlaps)))
        .select(
            F.col("user_key").alias(PERSON_KEY), "month", "rest", mask.alias("days")
        )
    )


def _day_bit(day: Column) -> Column:
    return F.call_function("shiftleft", F.expr("1L"), day)


def _to_date_string(month: Column, day: Column) -> Column:
    return F.concat(month, F.lit("-"), F.lpad(day.cast("string"), 2, "0"))


def _to_date_key(month: Column, day: Column) -> Column:
    return F.replace(month, F.lit("-")).cast("int") * 100 + day
