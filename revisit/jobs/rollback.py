"""Roll back a faulty model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY
from revisit.jobs.backfill import BATCH_ROWS, batch_days, publish_history
from revisit.jobs.daily_scoring import Scorer
from revisit.jobs.steps import log, step
from revisit.operators.cohorts import count_rows_per_day
from revisit.sources import scratch
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse


def roll_back(
    warehouse: Warehouse,
    outputs: Outputs,
    retrain_date: date,
    batch_rows: int = BATCH_ROWS,
) -> list[str]:
    """Roll back the ``retrain_date`` model to the previous version and rescore the affected days.

    Returns the days rewritten in the score table or the score history. Pending work is derived
    from the outputs themselves, so a rerun resumes an interrupted rollback and is otherwise a
    no-op. The score table is rewritten first because email targeting reads it.
    """
    with step("read the warehouse tables"):
        features = warehouse.features()
        warehouse.dimensions()
    with step("restore the previous model"):
        restored = outputs.models.withdraw(retrain_date)
    if restored is None:
        log.warning("the model of %s has no predecessor and stays live", retrain_date)
        return []

    with step("find the days to score"):
        score_days = _find_affected_score_days(outputs, retrain_date)
        history_days = _find_affected_history_days(features, outputs, retrain_date)
    if score_days or history_days:
        with scratch.scope(warehouse.spark):
            scorer = Scorer.load(warehouse, outputs)
            models = outputs.models.history()
            for days in batch_days(score_days, batch_rows):
                scorer.publish(days, outputs)
            for days in batch_days(history_days, batch_rows):
                publish_history(
                    warehouse, scorer.audience, models, days, outputs.score_history
                )
    return sorted(score_days | history_days)


def _find_affected_score_days(outputs: Outputs, retrain_date: date) -> dict[str, int]:
    """Return row counts for days with this model's receipt, or in its period with no receipt."""
    receipts = outputs.receipts.read()
    model_date = retrain_date.isoformat()
    scored_days = {
        day: receipt.n_rows
        for day, receipt in receipts.items()
        if receipt.retrain_date == model_date
    }
    is_missing_receipt = _is_in_model_period(retrain_date) & ~F.col(DAY).isin(
        list(receipts)
    )
    return dict(
        sorted(
            (
                scored_days
                | count_rows_per_day(outputs.scores.read().filter(is_missing_receipt))
            ).items()
        )
    )


def _find_affected_history_days(
    features: DataFrame, outputs: Outputs, retrain_date: date
) -> dict[str, int]:
    """Return row counts for history days in the model's period that it scored or are incomplete."""
    table = outputs.score_history
    in_period = _is_in_model_period(retrain_date)
    stale_days = count_rows_per_day(
        table.read().filter(in_period & (F.col("retrain_date") == retrain_date))
    )
    valid_days = table.finished() - stale_days.keys()
    pending_days = count_rows_per_day(
        features.filter(in_period & ~F.col(DAY).isin(valid_days))
    )
    return dict(sorted((stale_days | pending_days).items()))


def _is_in_model_period(retrain_date: date) -> Column:
    return F.col(DAY) >= schedule.scoring_day(retrain_date)
