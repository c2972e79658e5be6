"""Cumulative sums ordered by value, for groups too large for a single task.

A window ordered by score processes a whole group in one task. This module instead splits the
value range into slices. A histogram, partially aggregated before its shuffle, gives each slice's
cumulative offset, so every slice can be sorted independently.

Oversized slices are split again around a pivot value, so a very frequent value ends up in its own
slice. A single-value slice needs no sorting and its rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit import settings
from revisit.operators.lookup import Lookup
from revisit.sources import scratch

# Maps any number to one of at most 4,097 slices: 0.001 wide near 0 and wider towards the tails,
# which suits probabilities, margins and heavy-tailed amounts. Kept non-nullable because a join on
# a nullable key would recompute the value in an inferred null filter.
_INITIAL_SLICE_EXPR = (
    "coalesce(floor(signum(value) * (1 - 1 / sqrt(1 + abs(value))) * 2048), 0)"
)

# A group of n rows may have slices of up to max(limit, sqrt(limit * n / _SLICES_AT_LIMIT)) rows,
# so both slice size and slice count grow only as sqrt(n).
_SLICES_AT_LIMIT = 50

# Values are rarely uniform, so split this many times finer than a uniform distribution would need.
OVERSPLIT_FACTOR = 8

_MAX_SPLITS = 4096
_IDS_PER_SLICE = 1 << 14
_IDS_PER_PASS = 1 << 48


@dataclass(frozen=True)
class SlicedData:
    """Rows tagged with a ``slice`` ID, plus per-slice statistics.

    ``slices`` holds the keys, ``slice``, its minimum and maximum value (``low``, ``high``), and
    for each weight ``w`` its total in the slice (``w``), in lower slices (``w_below``) and in the
    whole group (``w_all``). ``n_mixed`` counts the rows in slices with multiple distinct values.
    """

    rows: DataFrame
    slices: Lookup
    weights: tuple[str, ...]
    n_mixed: int

    def by_value(self) -> DataFrame:
        """Return ``w``, ``w_below`` and ``w_all`` for each group and distinct ``value``."""
        keys, weight_cols = self.slices.keys, self.weights
        is_multi_value = F.col("low") < F.col("high")
        multi_value_slices = self.slices.narrowed(
            lambda slices_df: slices_df.filter(is_multi_value).select(*keys)
        )
        single_value_df = self.slices.table.filter(~is_multi_value).selectExpr(
            *keys, "low AS value", *weight_cols
        )
        cumulative_window = (
            Window.partitionBy(*keys)
            .orderBy("value")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = multi_value_slices.attach(self.rows).unionByName(single_value_df)
        # AQE sizes tasks by compressed bytes, which underestimates the work for these narrow rows.
        num_tasks = settings.num_tasks_for(
            df.sparkSession, settings.SORT_ROWS, self.n_mixed
        )
        partitioned_df = (
            df.repartition(num_tasks, *keys) if num_tasks > 1 else df.repartition(*keys)
        )
        cumulative_df = (
            partitioned_df.groupBy(*keys, "value")
            .agg(*(F.expr(f"sum({w}) AS {w}_at") for w in weight_cols))
            .withColumns(
                {
                    f"{w}_up_to": F.sum(f"{w}_at").over(cumulative_window)
                    for w in weight_cols
                }
            )
        )
        return (
            self.slices.attach(cumulative_df, skewed=False)
            .withColumns(
                {w: F.col(f"{w}_at") for w in weight_cols}
                | {
                    f"{w}_below": F.expr(f"{w}_below + {w}_up_to - {w}_at")
                    for w in weight_cols
                }
            )
            .drop(*(f"{w}_{suffix}" for w in weight_cols for suffix in ("at", "up_to")))
        )


def slice_by_value(
    df: DataFrame,
    keys: Sequence[str],
    weight_cols: Sequence[str],
    transform_slices: Callable[[DataFrame], DataFrame] = lambda slices_df: slices_df,
) -> SlicedData:
    """Split each ``keys`` group into ranges of the ``value`` column, which must not be null or NaN.

    ``transform_slices`` receives the slice statistics on each pass. It may add columns, filter out
    slices, or set ``pieces``, the number of parts to split a slice into (1 for no split).
    One pass over ``df`` is usually enough; later passes read a staged copy of the needed columns.
    """
    df = df.selectExpr(*keys, "value", *weight_cols, f"{_INITIAL_SLICE_EXPR} AS slice")
    for pass_number in count(1):
        slices = Lookup.of(
            transform_slices(_histogram(df, keys, weight_cols)), [*keys, "slice"]
        )
        multi_value_df = slices.table.filter("low < high")
        n_oversized, n_mixed = multi_value_df.selectExpr(
            "count_if(pieces > 1)", "sum(size)"
        ).first()
        if not n_oversized:
            return SlicedData(df, slices, tuple(weight_cols), n_mixed or 0)
        if pass_number == 1:
            df = scratch.stage(df)
        df = _split_oversized_slices(
            df,
            keys,
            multi_value_df.filter("pieces > 1"),
            first_id=pass_number * _IDS_PER_PASS,
        )


def _histogram(
    df: DataFrame, keys: Sequence[str], weight_cols: Sequence[str]
) -> DataFrame:
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    validated_value = (
        "coalesce(nanvl(value, NULL), raise_error('cannot rank a missing value'))"
    )
    slices_df = df.groupBy(*keys, "slice").agg(
        F.expr("count(*) AS size"),
        F.expr(f"min({validated_value}) AS low"),
        F.expr("max(value) AS high"),
        F.expr("first(value) AS pivot"),
        *(F.expr(f"sum({w}) AS {w}") for w in weight_cols),
    )
    return slices_df.selectExpr(
        "*",
        *(
            f"sum({w}) OVER ({partition_clause} ORDER BY low) - {w} AS {w}_below"
            for w in weight_cols
        ),
        *(
            f"sum({w}) OVER ({partition_clause}) AS {w}_all"
            for w in (*weight_cols, "size")
        ),
    ).withColumn(
        "pieces", _num_splits(settings.limit(df.sparkSession, settings.SLICE_ROWS))
    )


def _num_splits(limit: int) -> Column:
    max_size = f"greatest({limit}D, sqrt({limit}D * size_all / {_SLICES_AT_LIMIT}))"
    return F.expr(
        f"if(size > {max_size}, ceil({OVERSPLIT_FACTOR} * size / {max_size}), 1)"
    )


def _split_oversized_slices(
    df: DataFrame, keys: Sequence[str], oversized_df: DataFrame, first_id: int
) -> DataFrame:
    """Split oversized slices into equal-width ranges, isolating each pivot in its own slice.

    Slice IDs carry no ordering; slices are ordered by ``low``.
    """
    slice_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("low")).cast("long")
    )
    splits_df = oversized_df.select(
        *keys,
        "slice",
        "low",
        "high",
        "pivot",
        F.least("pieces", F.lit(_MAX_SPLITS)).alias("pieces"),
        (slice_number * _IDS_PER_SLICE + first_id).alias("base"),
    )
    split_index = "floor(coalesce(try_divide(value - low, high - low), 0D) * pieces)"
    pivot_offset = "int(value >= pivot) + int(value > pivot)"
    new_id = F.expr(f"coalesce(base + 3 * {split_index} + {pivot_offset}, slice)")
    joined_df = Lookup.of(splits_df, [*keys, "slice"]).attach(df, "left")
    return joined_df.withColumn("slice", new_id).select(df.columns)
