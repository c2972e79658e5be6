"""Scoring and training days, derived from the run date and never from the system clock."""

from datetime import date, timedelta

# Each day is scored two days later, at 02:00 UTC.
SCORING_LAG_DAYS = 2
SCORING_HOUR = 2

# The training window spans 31 days and ends on the last day with complete seven-day outcomes.
TRAINING_START_LAG_DAYS = 39
TRAINING_END_LAG_DAYS = 9


def scoring_day(run_date: date) -> str:
    """Return the day scored by a run on ``run_date``."""
    return _days_before(run_date, SCORING_LAG_DAYS)


def last_labelled_day(run_date: date) -> str:
    """Return the latest day with complete outcomes as of ``run_date``."""
    return _days_before(run_date, TRAINING_END_LAG_DAYS)


def training_window(run_date: date) -> tuple[str, str]:
    """Return the first and last training day, inclusive, for a retrain on ``run_date``."""
    return _days_before(run_date, TRAINING_START_LAG_DAYS), last_labelled_day(run_date)


def _days_before(run_date: date, days: int) -> str:
    return (run_date - timedelta(days=days)).isoformat()
