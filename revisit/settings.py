"""Session settings for performance tuning. None affects results beyond a model fit's tolerance."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.revisit.broadcastBytes"
HOT_KEY_ROWS = "spark.revisit.hotKeyRows"
SLICE_ROWS = "spark.revisit.sliceRows"
COMPACT_AFTER = "spark.revisit.compactAfter"
FIT_ROWS = "spark.revisit.fitRows"
SORT_ROWS = "spark.revisit.sortRows"

_DEFAULTS = {
    # Maximum uncompressed size of a broadcast lookup table.
    BROADCAST_BYTES: 64 * 1024 * 1024,
    # A join key with more rows than this is treated as skewed and split across tasks.
    HOT_KEY_ROWS: 1_000_000,
    # A value range with up to this many rows is never split for sorting.
    SLICE_ROWS: 250_000,
    # A table stored as a snapshot plus deltas is compacted after this many deltas.
    COMPACT_AFTER: 100,
    # Approximate maximum number of rows cached per task when fitting a regression.
    FIT_ROWS: 250_000,
    # Target number of rows per sort task when assigning slices to tasks.
    SORT_ROWS: 500_000,
}


def limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the settings above, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def num_tasks_for(spark: SparkSession, key: str, n_rows: int) -> int:
    """Return the task count for the per-task limit ``key``: 1 or a multiple of the core count."""
    tasks = math.ceil(n_rows / limit(spark, key))
    cores = spark.sparkContext.defaultParallelism
    return 1 if tasks <= 1 else math.ceil(tasks / cores) * cores


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
