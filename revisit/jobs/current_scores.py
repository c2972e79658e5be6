"""Maintain a table of each user's latest score."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import DAY, DECILE, PROBABILITY, USER
from revisit.jobs.steps import step
from revisit.sources import schemas
from revisit.sources.outputs import Outputs
from revisit.sources.versions import SnapshotTable


def merge_days(outputs: Outputs, days: Collection[str]) -> None:
    """Upsert published score partitions. Fail before merging if any is missing or incomplete."""
    with step("read the published days"):
        if incomplete_days := sorted(set(days) - outputs.scores.finished()):
            raise ValueError(
                f"the score table has no finished day {', '.join(incomplete_days)}"
            )
    merge_scores(outputs.current_scores, outputs.scores.read(days))


def merge_scores(table: SnapshotTable, scores: DataFrame) -> None:
    """Upsert scores by user.

    Keeps each user's row for the latest day, breaking ties by highest probability. Taking a
    maximum makes the merge idempotent and independent of batch order.
    """
    with step("merge the scores"):
        candidates = table.read().unionByName(
            schemas.select_schema_columns(scores, schemas.CURRENT_SCORES)
        )
        latest_score = F.max(F.struct(DAY, PROBABILITY, "prediction", DECILE)).alias(
            "newest"
        )
        table.replace(
            candidates.groupBy(USER).agg(latest_score).select(USER, "newest.*")
        )
