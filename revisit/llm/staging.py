"""Utilities for limiting the disk and memory usage of multi-stage operators."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from revisit import settings
from revisit.sources import scratch

# Without this setting, Spark retains a completed query's shuffle files until garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep broadcasts small: executors share memory with Python workers and hold several lookups at once.
_BROADCAST_BYTES = 8 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already configures a limit.

    The setting is not restored, because Spark only reads it when a lazy result is evaluated.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def materialized[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Run an operator eagerly, write its result to the shared folder and delete its temp files."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        use_small_batches(spark)
        broadcast_bytes = min(
            settings.limit(spark, settings.BROADCAST_BYTES), _BROADCAST_BYTES
        )
        conf_overrides = {
            SHUFFLE_CLEANUP: "true",
            settings.BROADCAST_BYTES: broadcast_bytes,
        }
        output_dir = scratch.new_folder(spark)
        with scratch.scope(spark), settings.overridden(spark, conf_overrides):
            result = operator(df, *args, **kwargs)
            result.write.mode("append").parquet(output_dir.uri)
        return spark.read.schema(result.schema).parquet(output_dir.uri)

    return wrapper
