"""Backfill the score tables for past days."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import DAY
from revisit.jobs.daily_scoring import Scorer
from revisit.jobs.steps import step
from revisit.models.forest import Model
from revisit.operators import eligibility
from revisit.operators.cohorts import count_rows_per_day
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import with_deciles
from revisit.operators.scoring import to_published_scores, score_as_of
from revisit.sources import scratch
from revisit.sources.outputs import Outputs
from revisit.sources.partitioned import PartitionedTable
from revisit.sources.warehouse import Warehouse

# Days are published in batches of up to this many feature rows, to limit work lost on failure.
BATCH_ROWS = 2_000_000_000


def backfill(
    warehouse: Warehouse,
    outputs: Outputs,
    first_day: date = date.min,
    last_day: date = date.max,
    batch_rows: int = BATCH_ROWS,
    redo: bool = False,
) -> list[str]:
    """Backfill missing or partially written score partitions with the live model.

    Returns the backfilled days. Completed days are not read or rewritten unless ``redo`` is set.
    """
    with scratch.scope(warehouse.spark):
        scorer = Scorer.load(warehouse, outputs)
        completed_days = set() if redo else outputs.scores.finished()
        pending = _find_pending_days(
            scorer.features, completed_days, first_day, last_day
        )
        for days in batch_days(pending, batch_rows):
            scorer.publish(days, outputs)
    return list(pending)


def rebuild_history(
    warehouse: Warehouse,
    outputs: Outputs,
    models: Sequence[Model],
    first_day: date = date.min,
    last_day: date = date.max,
    batch_rows: int = BATCH_ROWS,
) -> list[str]:
    """Backfill missing or incomplete score history with the model that was live for each day."""
    with scratch.scope(warehouse.spark):
        with step("read the warehouse tables"):
            features = warehouse.features()
            audience = eligibility.audience(warehouse.dimensions())
        pending = _find_pending_days(
            features, outputs.score_history.finished(), first_day, last_day
        )
        for days in batch_days(pending, batch_rows):
            publish_history(warehouse, audience, models, days, outputs.score_history)
    return list(pending)


def publish_history(
    warehouse: Warehouse,
    audience: Lookup,
    models: Sequence[Model],
    days: Sequence[str],
    table: PartitionedTable,
) -> None:
    """Score the given days and overwrite their score history partitions."""
    with scratch.scope(table.spark):
        with step("check the feature files"):
            features = warehouse.checked_features(F.col(DAY).isin(list(days)))
        with step("score and rank"):
            ranked = with_deciles(score_as_of(features, audience, models))
        with step("publish the scores"):
            table.overwrite(to_published_scores(ranked), days)


def batch_days(daily_counts: Mapping[str, int], batch_rows: int) -> Iterator[list[str]]:
    """Batch whole days in order, up to ``batch_rows`` rows. An oversized day gets its own batch."""
    batch, batch_size = [], 0
    for day, n_rows in daily_counts.items():
        if batch and batch_size + n_rows > batch_rows:
            yield batch
            batch, batch_size = [], 0
        batch.append(day)
        batch_size += n_rows
    if batch:
        yield batch


def _find_pending_days(
    features: DataFrame, completed_days: set[str], first_day: date, last_day: date
) -> dict[str, int]:
    with step("find the days to score"):
        day = F.col(DAY)
        in_range = day.between(first_day.isoformat(), last_day.isoformat())
        return count_rows_per_day(features.filter(in_range & ~day.isin(completed_days)))
