"""Run a named query on one of the test warehouses."""

from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from revisit import settings
from revisit.plans.registry import QUERIES
from tests.compare import stated

# Low thresholds, so a few hundred rows exercise the code paths meant for very large tables.
TIGHT_LIMITS = {
    settings.BROADCAST_BYTES: 0,
    settings.HOT_KEY_ROWS: 50,
    settings.SLICE_ROWS: 8,
}


@dataclass(frozen=True)
class Run:
    """A query result and the folder containing its input tables."""

    query: str
    folder: str
    table: pa.Table

    @property
    def rows(self) -> pd.DataFrame:
        return self.table.to_pandas()

    def stated(self, name: str) -> pd.DataFrame:
        """Return the result of the named DuckDB reference query on the same tables."""
        return stated(self.folder, name).to_pandas()


@dataclass(frozen=True)
class QueryCase:
    query: str
    warehouse: str
    tight: bool = False

    def __str__(self) -> str:
        return f"{self.query}-{self.warehouse}{'-tight' if self.tight else ''}"

    def run(self, spark: SparkSession, folder: str) -> Run:
        with settings.overridden(spark, TIGHT_LIMITS if self.tight else {}):
            return Run(self.query, folder, QUERIES[self.query](spark, folder).toArrow())


def parametrize_runs(
    *queries: str, on: tuple[str, ...] = ("sample", "awkward"), tight: bool = False
):
    """Parametrize the ``run`` fixture over every combination of query and warehouse."""
    cases = [
        QueryCase(query, warehouse, tight) for query in queries for warehouse in on
    ]
    return pytest.mark.parametrize("run", cases, indirect=True, ids=str)
