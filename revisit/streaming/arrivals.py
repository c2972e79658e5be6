"""Monitor feature data arrivals for each day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisit import settings
from revisit.columns import DAY, MEASURES
from revisit.functions.days import is_late, is_valid_day
from revisit.operators.cohorts import was_mailed
from revisit.streaming.runner import FeatureStream

# The state store holds one row per day and hour regardless of table size, and each state
# partition writes a file per micro-batch.
_STATE_PARTITIONS = 4


def hourly_arrivals(features: DataFrame) -> DataFrame:
    """Count total, mailed, blank and late rows by day and arrival hour."""
    is_valid = F.col("valid")
    day = F.when(is_valid, F.col(DAY)).otherwise("invalid")
    is_blank = F.expr(" AND ".join(f"{measure} IS NULL" for measure in MEASURES))
    # Truncate to the hour manually, since ``date_trunc`` converts through the session time zone.
    hour = F.expr(
        "CAST(date(loaded_at) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour(loaded_at))"
    )
    return (
        features.withColumn("valid", is_valid_day())
        .groupBy(day.alias(DAY), hour.alias("arrival_hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(was_mailed()).alias("n_mailed"),
            F.count_if(is_blank).alias("n_blank"),
            F.count_if(F.when(is_valid, is_late())).alias("n_late"),
        )
    )


def count_arrivals(feed: FeatureStream) -> StreamingQuery:
    """Stream ``hourly_arrivals`` to ``arrivals``, with no watermark so late rows are counted."""
    table = feed.outputs.arrivals

    def write_batch(counts_df: DataFrame, _: int) -> None:
        table.replace(counts_df)

    state_conf = {"spark.sql.shuffle.partitions": _STATE_PARTITIONS}
    with settings.overridden(feed.warehouse.spark, state_conf):
        return feed.start(
            "count_arrivals", hourly_arrivals(feed.rows()), write_batch, mode="complete"
        )
