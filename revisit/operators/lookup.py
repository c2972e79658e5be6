"""Many-to-one joins that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit import settings
from revisit.sources import scratch

# Caps the broadcast list of hot keys. Any further keys are still joined, but without salting.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key exactly at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 200


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, unique on ``keys``, with its measured size."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Lookup:
        """Materialize ``df`` once so it can be reused across joins."""
        staged_df, size_bytes = scratch.stage_and_measure(df)
        return cls(staged_df, tuple(keys), size_bytes)

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast, avoiding a shuffle of the other side."""
        return self.size_bytes <= settings.limit(
            self.table.sparkSession, settings.BROADCAST_BYTES
        )

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> Lookup:
        """Return a filtered or projected lookup. The measured size remains an upper bound."""
        return replace(self, table=transform(self.table))

    def attach(
        self,
        df: DataFrame,
        how: str = "inner",
        *,
        skewed: bool = True,
        keys_from: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup table with an inner or left join.

        Small tables are broadcast. Large tables use a sort-merge join, salting the hot keys of
        ``df``. Detecting hot keys takes an extra scan: pass ``keys_from`` to read the same keys
        from a cheaper source, or ``skewed=False`` to skip the scan if there are no hot keys.
        """
        if self.is_broadcast:
            return df.join(F.broadcast(self.table), list(self.keys), how)
        if not skewed:
            return df.join(self.table.hint("merge"), list(self.keys), how)
        hot_keys_df = self._hot_keys(df if keys_from is None else keys_from)
        return self._salted_join(df, how, hot_keys_df)

    def _salted_join(
        self, df: DataFrame, how: str, hot_keys_df: DataFrame
    ) -> DataFrame:
        # Salt by input partition ID: unlike a hash it spreads duplicate rows, and unlike a
        # random number it is stable across task retries.
        salted_df = self._with_salt_count(df, hot_keys_df).withColumn(
            "_salt", F.spark_partition_id() % F.col("_salts")
        )
        replicated_df = self._with_salt_count(self.table, hot_keys_df).withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
        )
        joined_df = salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], how
        )
        return joined_df.drop("_salt", "_salts")

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Estimate which keys exceed the per-task row limit and how many salts each needs.

        The estimate only affects partitioning. It is staged so both join sides see the same result.
        """
        rows_per_task = settings.limit(df.sparkSession, settings.HOT_KEY_ROWS)
        sample_rate = min(1.0, _HOT_KEY_SAMPLE_HITS / rows_per_task)
        return scratch.stage(
            df.select(*(F.col(key).alias(f"_hot_{key}") for key in self.keys))
            .sample(sample_rate, seed=0)
            .groupBy(*(f"_hot_{key}" for key in self.keys))
            .agg(
                F.ceil(F.count("*") / (sample_rate * rows_per_task))
                .cast("int")
                .alias("_salts")
            )
            .filter(F.col("_salts") > 1)
            .orderBy(F.desc("_salts"))
            .limit(_MAX_HOT_KEYS)
        )

    def _with_salt_count(self, df: DataFrame, hot_keys_df: DataFrame) -> DataFrame:
        # Use null-safe equality: a left join retains null keys, which can also be skewed.
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self.keys
        ]
        return df.join(F.broadcast(hot_keys_df), join_condition, "left").select(
            *df.columns, F.coalesce("_salts", F.lit(1)).alias("_salts")
        )
