"""Labelled training data and the summary statistics that every fit needs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit import settings
from revisit.columns import MODEL_INPUTS, LABEL
from revisit.functions import sql
from revisit.models.scaling import Bounds, Range, scaled_vector

# A fit runs many short sequential jobs, so small data needs concurrent fits to keep executors busy.
_MAX_PARALLEL = 6

# Each running fit caches its own copy of the data, at about 350 bytes per row.
_CACHED_ROWS_PER_CORE = 1_000_000


class MissingLabelError(ValueError):
    """Raised when the data does not contain both classes, which training and evaluation require."""


@dataclass(frozen=True)
class TrainingSet:
    rows: DataFrame
    n_rows: int
    n_positive: int
    bounds: Bounds

    @classmethod
    def of(
        cls, df: DataFrame, feature_cols: Sequence[str] = MODEL_INPUTS
    ) -> TrainingSet:
        """Compute label counts and feature bounds in one pass. Empty input yields no bounds."""
        mins, maxs = (
            sql.array(
                f"double({agg_func}({sql.name(column)}))" for column in feature_cols
            )
            for agg_func in ("min", "max")
        )
        summary = df.selectExpr(
            "count(*)", f"count_if({LABEL} = 1)", mins, maxs
        ).first()
        n_rows, n_positive, mins, maxs = summary
        bounds = tuple(map(Range, feature_cols, mins, maxs)) if n_rows else ()
        return cls(df, n_rows, n_positive, bounds)

    @property
    def has_both_labels(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    @property
    def parallel_fits(self) -> int:
        """The number of fits that can run concurrently without executor memory pressure."""
        max_cached_rows = (
            self.rows.sparkSession.sparkContext.defaultParallelism
            * _CACHED_ROWS_PER_CORE
        )
        return max(1, min(_MAX_PARALLEL, max_cached_rows // max(1, self.n_rows)))

    def require_both_labels(self) -> None:
        """Raise if a class is missing; an estimator would silently return an infinite intercept."""
        if not self.has_both_labels:
            raise MissingLabelError(
                f"{self.n_positive} of {self.n_rows} rows are positive"
            )

    def in_bounded_tasks(self) -> TrainingSet:
        """Repartition the labels and features so partition size does not grow with the table.

        The solver caches each partition as one block, many times larger than its input file split.
        """
        n_partitions = settings.num_tasks_for(
            self.rows.sparkSession, settings.FIT_ROWS, self.n_rows
        )
        if n_partitions == 1:
            return self
        df = self.rows.selectExpr(LABEL, *(sql.name(r.name) for r in self.bounds))
        # Hash partitioning avoids round-robin's local sort. The partition ID spreads duplicate rows.
        return replace(
            self, rows=df.repartition(n_partitions, F.spark_partition_id(), *df.columns)
        )

    def vectors(self) -> DataFrame:
        """Return the ``label`` and scaled ``features`` columns that Spark ML estimators expect."""
        self.require_both_labels()
        return self.rows.select(
            F.col(LABEL), scaled_vector(self.bounds).alias("features")
        )


def run_in_parallel[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_PARALLEL,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    Each thread inherits the caller's Spark job group and scratch scope.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
