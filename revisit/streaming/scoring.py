"""Score feature rows as they arrive. The audience and model are fixed at query start."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisit.columns import COPIES, DAY
from revisit.operators import eligibility
from revisit.operators.cohorts import count_rows_per_day
from revisit.operators.ranking import apply_cuts, decile_cuts
from revisit.operators.scoring import to_published_scores, score
from revisit.sources import schemas, scratch
from revisit.sources.files import HadoopPath
from revisit.sources.partitioned import (
    FolderTable,
    rebalance_for_write,
    partition_writer,
)
from revisit.streaming.runner import FeatureStream

BATCH_COLUMN = "batch"

# Directory with an empty marker file for each day the stream has published.
_PUBLISHED = "_published"


def append_scores(feed: FeatureStream) -> StreamingQuery:
    """Write each micro-batch to its own ``stream_scores`` partition, so replays are idempotent."""
    model = feed.outputs.models.live()
    audience = eligibility.audience(feed.warehouse.dimensions())

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_df = to_published_scores(
            score(batch_df, audience, model, carry=["loaded_at"])
        )
        feed.outputs.stream_scores.overwrite(
            scores_df.withColumn(BATCH_COLUMN, F.lit(batch_id)), [str(batch_id)]
        )

    return feed.start("append_scores", feed.rows(), write_batch)


def publish_deciles(feed: FeatureStream) -> StreamingQuery:
    """Recompute deciles and republish scores for every day that a micro-batch adds rows to.

    Each batch is first written to ``unranked_scores``, partitioned by day and batch ID. Days are
    rebuilt from that table, so replays cannot create duplicates. Expired day partitions can be
    deleted: if late data arrives for one, it is first restored from the published scores.
    """
    model = feed.outputs.models.live()
    audience = eligibility.audience(feed.warehouse.dimensions())
    spark = feed.outputs.spark
    path = feed.outputs.path("unranked_scores")
    unranked_table = FolderTable(spark, path, schemas.UNRANKED_SCORES)
    root = HadoopPath(spark, path)

    def write_unranked(df: DataFrame, days: list[str], batch_id: int) -> None:
        output_df = rebalance_for_write(df, DAY, days).withColumn(
            BATCH_COLUMN, F.lit(batch_id)
        )
        partition_writer(
            schemas.select_schema_columns(output_df, unranked_table.schema),
            DAY,
            BATCH_COLUMN,
        ).parquet(path)

    def is_partition_deleted(day: str) -> bool:
        return (root / _PUBLISHED / day).exists() and not (
            root / f"{DAY}={day}"
        ).exists()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_df = scratch.stage(score(batch_df, audience, model))
        if days := list(count_rows_per_day(scores_df)):
            if deleted_days := list(filter(is_partition_deleted, days)):
                published_df = feed.outputs.scores.read(deleted_days)
                write_unranked(
                    published_df.withColumn(COPIES, F.expr("1L")), deleted_days, -1
                )
            write_unranked(scores_df, days, batch_id)
            unranked_df = unranked_table.read(days)
            ranked_df = apply_cuts(unranked_df, decile_cuts(unranked_df))
            feed.outputs.scores.overwrite(to_published_scores(ranked_df), days)
            for day in days:
                (root / _PUBLISHED / day).write_text("")

    return feed.start("publish_deciles", feed.rows(), write_batch)
