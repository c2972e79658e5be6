"""Expressions on the string column ``ds``, which may be null or malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY

_DAY_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def day_as_date() -> Column:
    """Cast ``ds`` to a date. Spark's cast is lenient, so check ``is_valid_day`` first."""
    return F.col(DAY).try_cast("date")


def is_valid_day() -> Column:
    """Check whether ``ds`` is a valid date in strict yyyy-MM-dd format. Never returns null."""
    return day_as_date().isNotNull() & F.col(DAY).rlike(_DAY_PATTERN)


def is_late() -> Column:
    """Check whether a row with a valid ``ds`` arrived after that day's scheduled scoring run."""
    scoring_lag = F.expr(
        f"INTERVAL {schedule.SCORING_LAG_DAYS} DAYS {schedule.SCORING_HOUR} HOURS"
    )
    return F.col("loaded_at") > day_as_date().cast("timestamp_ntz") + scoring_lag
