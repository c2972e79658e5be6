"""Deterministic, hash-based sampling and splitting.

A row's random value is a hash of all its columns, so it is independent of row order and
partitioning and stable across task retries. A user's rows are sampled independently; only exact
duplicates share a value, which also keeps them on the same side of a split.
"""

from enum import IntEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES
from revisit.functions.fence import with_pushdown_barrier
from revisit.functions.hashing import row_hash, hash_to_unit_interval
from revisit.operators.lookup import Lookup
from revisit.operators.repeats import repeat_rows_with_index
from revisit.sources import scratch

SEED = 2019
SAMPLE_RATE = 0.01
TRAIN_SHARE = 0.7

TRAIN = "train"
HOLDOUT = "holdout"

_SHUFFLE_BUCKETS = 4096


class _RandomStream(IntEnum):
    """Stream IDs that keep random operations independent when they share a seed."""

    SAMPLE = 1
    SPLIT = 2
    FOLD = 3
    SHUFFLE = 4


def sample(df: DataFrame, rate: float = SAMPLE_RATE, seed: int = SEED) -> DataFrame:
    """Sample each row with probability ``rate``."""
    if not 0 <= rate <= 1:
        raise ValueError(f"the sample rate must lie between 0 and 1, not {rate}")
    if rate == 1:
        return df
    return (
        _with_random_draw(df, seed, _RandomStream.SAMPLE)
        .filter(F.col("_draw") < rate)
        .drop("_draw")
    )


def with_subset(
    df: DataFrame,
    train_share: float = TRAIN_SHARE,
    seed: int = SEED,
    by: str | None = None,
) -> DataFrame:
    """Add ``subset``: 'train' with probability ``train_share``, otherwise 'holdout'.

    If ``by`` is given, rows with the same value in that column go to the same subset.
    """
    subset = F.when(F.col("_draw") < train_share, TRAIN).otherwise(HOLDOUT)
    return (
        _with_random_draw(df, seed, _RandomStream.SPLIT, by)
        .withColumn("subset", subset)
        .drop("_draw")
    )


def split_train_holdout(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``with_subset`` into training and holdout DataFrames."""
    return df.filter(F.col("subset") == TRAIN), df.filter(F.col("subset") == HOLDOUT)


def with_fold(df: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, uniformly distributed from 0 to ``num_folds - 1``."""
    fold = (F.col("_draw") * num_folds).cast("int")
    return (
        _with_random_draw(df, seed, _RandomStream.FOLD)
        .withColumn("fold", fold)
        .drop("_draw")
    )


def with_shuffle_position(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Prepend ``shuffle_position``, a 1-based row number in random order.

    Rows are hashed into a fixed number of buckets and numbered within each, so only the bucket
    counts pass through a single partition. Duplicates are indexed first; otherwise they would
    all hash to the same bucket.
    """
    row_counts_df = df.groupBy(df.columns).agg(F.count("*").alias(COPIES))
    randomized_df = _with_random_draw(
        repeat_rows_with_index(row_counts_df), seed, _RandomStream.SHUFFLE
    )
    bucketed_df = scratch.stage(
        randomized_df.selectExpr("*", f"int(_draw * {_SHUFFLE_BUCKETS}) AS _pile")
    )
    offsets_df = bucketed_df.groupBy("_pile").count()
    offsets_df = offsets_df.selectExpr(
        "_pile", "sum(count) OVER (ORDER BY _pile) - count AS _earlier"
    )
    position_expr = "_earlier + row_number() OVER (PARTITION BY _pile ORDER BY _draw)"
    joined_df = Lookup.of(offsets_df, ["_pile"]).attach(bucketed_df, skewed=False)
    return joined_df.selectExpr(f"{position_expr} AS shuffle_position", *df.columns)


def _with_random_draw(
    df: DataFrame, seed: int, stream: _RandomStream, by: str | None = None
) -> DataFrame:
    """Add ``_draw``, uniform in [0, 1), by hashing all columns or only the column ``by``."""
    random_value = hash_to_unit_interval(
        row_hash([df.schema[by]] if by else df.schema.fields, seed, stream)
    )
    return with_pushdown_barrier(df, "_draw", random_value)
