"""Reprocess days whose feature rows arrived after scoring."""

from collections.abc import Mapping
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, DECILE, USER
from revisit.functions.days import is_late
from revisit.jobs.daily_scoring import Scorer, write_days
from revisit.jobs.steps import step
from revisit.operators.ranking import apply_cuts, decile_cuts
from revisit.operators.scoring import scorable_rows
from revisit.sources import scratch
from revisit.sources.local import create_local_df
from revisit.sources.outputs import Outputs
from revisit.sources.receipts import ScoringReceipt

_RECEIPT_SCHEMA = {"ds": "string", "n_rows": "bigint", "loaded_until": "string"}

_REPORT_SCHEMA = {
    "ds": "string",
    "n_first": "bigint",
    "n_final": "bigint",
    "rewritten": "boolean",
    "n_moved": "bigint",
}


def repair_late_days(
    scorer: Scorer, outputs: Outputs, first_day: date = date.min
) -> DataFrame:
    """Rerank and republish only the days where late-arriving rows add scores.

    Returns one row per day from ``first_day``: its row count before (``n_first``) and after
    (``n_final``), whether it was ``rewritten``, and how many existing rows changed decile
    (``n_moved``). Late rows are detected against each day's receipt, so audience changes neither
    hide late rows nor trigger a repair, and rerunning the repair is a no-op.
    """
    in_range = F.col(DAY) >= first_day.isoformat()

    def count_published_rows() -> dict[str, int]:
        return _collect_daily_counts(
            outputs.scores.read().filter(in_range).groupBy(DAY).count()
        )

    with step("find the days that gained rows"):
        initial_counts = count_published_rows()
        days = _find_days_with_new_scores(scorer, outputs.receipts.read(), in_range)
    decile_changes = _republish(scorer, outputs, days) if days else {}
    report = [
        {
            "ds": day,
            "n_first": initial_counts.get(day, 0),
            "n_final": n_rows,
            "rewritten": day in days,
            "n_moved": decile_changes.get(day, 0),
        }
        for day, n_rows in sorted(
            (count_published_rows() if days else initial_counts).items()
        )
    ]
    return create_local_df(outputs.spark, report, _REPORT_SCHEMA)


def _find_days_with_new_scores(
    scorer: Scorer, receipts: Mapping[str, ScoringReceipt], in_range: Column
) -> list[str]:
    """Find the days to rescore, reading only four narrow columns and running no inference.

    A row is new if it was loaded after the high-water mark in the day's receipt or, without one,
    after the scheduled scoring time. Backdated rows that the receipt did not count cannot be
    identified individually, so they trigger a rescore regardless of user eligibility.
    """
    records = ({DAY: day} | asdict(receipt) for day, receipt in receipts.items())
    receipts_df = F.broadcast(
        create_local_df(scorer.features.sparkSession, records, _RECEIPT_SCHEMA)
    )
    scorable_df = scorable_rows(scorer.features.filter(in_range)).select(
        USER, DAY, "loaded_at"
    )
    is_new = F.coalesce(
        F.col("loaded_at") > F.col("loaded_until").cast("timestamp_ntz"), is_late()
    )
    has_new_scores = F.bool_or(is_new & F.col(COPIES).isNotNull())
    has_backdated_rows = F.count_if(~is_new) > F.first("n_rows")
    by_day = (
        scorer.audience.attach(scorable_df, "left")
        .join(receipts_df, DAY, "left")
        .groupBy(DAY)
    )
    return sorted(
        day
        for day, is_stale in by_day.agg(has_new_scores | has_backdated_rows).collect()
        if is_stale
    )


def _republish(scorer: Scorer, outputs: Outputs, days: list[str]) -> dict[str, int]:
    receipts = scorer.inspect(days)
    with scratch.scope(outputs.spark):
        with step("score and rank"):
            scores = scratch.stage(scorer.score(days))
            cuts = decile_cuts(scores)
            # Apply the new cut points to the existing rows to avoid joining old and new scores.
            reranked_df = apply_cuts(outputs.scores.read(days), cuts, into="new_decile")
            decile_changes = _collect_daily_counts(
                reranked_df.filter(f"new_decile != {DECILE}").groupBy(DAY).count()
            )
        write_days(outputs, apply_cuts(scores, cuts), receipts)
    return decile_changes


def _collect_daily_counts(counts_df: DataFrame) -> dict[str, int]:
    """Collect counts to the driver. The result has only one entry per calendar day."""
    return dict(counts_df.collect())
