"""Stream incoming feature files and process them in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from revisit.sources import absent_columns, schemas, scratch
from revisit.sources.files import HadoopPath
from revisit.sources.locations import file_format
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FeatureStream:
    """A streaming file source over the warehouse's feature location, and the job outputs.

    With a trigger ``interval``, such as "5 minutes", the query keeps polling for new files.
    Without one it processes all unseen files and then stops.
    """

    warehouse: Warehouse
    outputs: Outputs
    interval: str | None = None
    files_per_batch: int | None = None

    def rows(self) -> DataFrame:
        """Read the stream with the declared schema. A file missing a column fails its batch."""
        spark = self.warehouse.spark
        path = self.warehouse.location("user_features")
        source = HadoopPath(spark, path)
        if source.data_names():
            self.warehouse.features()
        sentinel_schema = absent_columns.with_sentinel_defaults(
            StructType.fromDDL(schemas.to_ddl(schemas.FEATURES))
        )
        reader = spark.readStream.schema(sentinel_schema).format(file_format(path))
        # By default Spark ignores files more than a week older than the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source only accepts directories and globs, so pass a single file as a glob.
        stream_df = reader.load(
            f"{path[:-1]}[{path[-1]}]" if source.is_file() else path
        )
        return absent_columns.with_missing_column_check(stream_df, "user_features")

    def start(
        self,
        job_name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch and its ID, resuming from the checkpoint.

        The last batch may be replayed after a restart, so ``write_batch`` must be idempotent.
        """

        def write_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch.scope(batch_df.sparkSession):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(write_in_scratch_scope)
            .outputMode(mode)
            .option("checkpointLocation", f"{self.outputs.path('progress')}/{job_name}")
            .trigger(**trigger)
            .start()
        )
