"""Queries that run a streaming job over the feature files and return its output table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.columns import COPIES
from revisit.plans.common import outputs_with_live_model, create_temp_outputs
from revisit.reports import deciles
from revisit.sources.warehouse import Warehouse
from revisit.streaming.arrivals import count_arrivals
from revisit.streaming.propensity import (
    detect_propensity_drops,
    follow_users,
    recent_days,
)
from revisit.streaming.runner import FeatureStream
from revisit.streaming.scoring import BATCH_COLUMN, append_scores, publish_deciles


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feature rows as they arrive, without waiting for the nightly run."""
    warehouse = Warehouse(spark, data_dir)
    outputs = outputs_with_live_model(warehouse)
    append_scores(FeatureStream(warehouse, outputs)).awaitTermination()
    return outputs.stream_scores.read().drop(BATCH_COLUMN)


def stream_decile_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the score table's deciles as rows arrive, and summarise it by day and decile."""
    warehouse = Warehouse(spark, data_dir)
    outputs = outputs_with_live_model(warehouse)
    publish_deciles(FeatureStream(warehouse, outputs)).awaitTermination()
    return deciles.summarize_deciles(outputs.scores.read().withColumn(COPIES, F.lit(1)))


def stream_user_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest probability, and flag recent drops in propensity."""
    warehouse = Warehouse(spark, data_dir)
    outputs = outputs_with_live_model(warehouse)
    follow_users(FeatureStream(warehouse, outputs)).awaitTermination()
    return detect_propensity_drops(recent_days(outputs).read())


def stream_partition_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily partition's hourly arrivals and the rows too late for its scoring run."""
    outputs = create_temp_outputs(spark)
    count_arrivals(
        FeatureStream(Warehouse(spark, data_dir), outputs)
    ).awaitTermination()
    return outputs.arrivals.read()
