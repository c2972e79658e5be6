"""Output locations and tables for the jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from revisit.sources import schemas
from revisit.sources.files import HadoopPath
from revisit.sources.locations import catalog_name
from revisit.sources.model_store import ModelStore
from revisit.sources.partitioned import PartitionedTable, partitioned_table
from revisit.sources.receipts import ReceiptStore
from revisit.sources.versions import SnapshotTable

# Names of the outputs whose location can be overridden.
OUTPUTS = (
    "models",
    "coefficients",
    "metrics",
    "scores",
    "receipts",
    "score_history",
    "current_scores",
    "features",
    "quarantine",
    "stream_scores",
    "unranked_scores",
    "recent_days",
    "arrivals",
    "progress",
    "reports",
)


@dataclass(frozen=True)
class Outputs:
    """Job outputs, stored by name under ``folder`` unless overridden in ``locations``."""

    spark: SparkSession
    folder: str
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, name: str, suffix: str = "") -> str:
        return self.locations.get(name, f"{self.folder.rstrip('/')}/{name}{suffix}")

    def path(self, name: str) -> str:
        """Return an output's directory path, rejecting catalog table locations."""
        location = self.location(name)
        if catalog_name(location):
            raise ValueError(f"{name} must be a folder, not {location}")
        return location

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.path("models"))

    @property
    def coefficients(self) -> PartitionedTable:
        return self._table("coefficients", schemas.COEFFICIENTS, "retrain_date")

    @property
    def metrics(self) -> PartitionedTable:
        return self._table("metrics", schemas.METRICS, "retrain_date")

    @property
    def scores(self) -> PartitionedTable:
        return self._table("scores", schemas.SCORES, "ds")

    @property
    def receipts(self) -> ReceiptStore:
        return ReceiptStore(HadoopPath(self.spark, self.path("receipts")))

    @property
    def score_history(self) -> PartitionedTable:
        return self._table("score_history", schemas.SCORE_HISTORY, "ds")

    @property
    def current_scores(self) -> SnapshotTable:
        return SnapshotTable(
            self.spark, self.path("current_scores"), schemas.CURRENT_SCORES
        )

    @property
    def features(self) -> PartitionedTable:
        return self._table("features", schemas.FEATURES, "ds", suffix=".orc")

    @property
    def quarantine(self) -> PartitionedTable:
        return self._table("quarantine", schemas.QUARANTINE, "delivery", suffix=".orc")

    @property
    def stream_scores(self) -> PartitionedTable:
        return self._table("stream_scores", schemas.STREAM_SCORES, "batch")

    @property
    def arrivals(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("arrivals"), schemas.ARRIVALS)

    def _table(
        self, name: str, schema: schemas.Schema, partition_col: str, suffix: str = ""
    ) -> PartitionedTable:
        return partitioned_table(
            self.spark, self.location(name, suffix), schema, partition_col
        )
