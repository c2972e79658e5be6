"""List folders that have expired under the retention policy. Deletion is left to the data owner."""

from dataclasses import dataclass
from datetime import date, timedelta

from revisit.columns import DAY
from revisit.sources.files import HadoopPath
from revisit.sources.outputs import Outputs
from revisit.streaming.propensity import recent_days


@dataclass(frozen=True)
class RetentionPolicy:
    """The number of snapshots per table and days of unranked scores to retain."""

    snapshots: int = 2
    unranked_days: int = 14

    def __post_init__(self) -> None:
        if self.snapshots < 1:
            raise ValueError("the current snapshot must be kept")


def list_expired_folders(
    outputs: Outputs, run_date: date, policy: RetentionPolicy = RetentionPolicy()
) -> list[str]:
    """List expired snapshots, and expired ``unranked_scores`` partitions of fully published days."""
    tables = (outputs.current_scores, outputs.arrivals, recent_days(outputs))
    snapshots = [
        folder for table in tables for folder in table.expired(policy.snapshots)
    ]
    cutoff_day = (run_date - timedelta(days=policy.unranked_days)).isoformat()
    unranked_path = HadoopPath(outputs.spark, outputs.path("unranked_scores"))
    partitions = [
        unranked_path / f"{DAY}={day}"
        for day in outputs.scores.finished()
        if day < cutoff_day
    ]
    return sorted(folder.uri for folder in (*snapshots, *partitions) if folder.exists())
