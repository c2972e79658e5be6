"""Unpivot numeric columns to long format so they can share one aggregation.

One small aggregate over (column, value) rows is faster than repeating it for forty columns,
which makes Spark fall back from whole-stage code generation. The unpivoted rows are aggregated
map-side, so they are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions import sql


def cells(df: DataFrame, value_cols: Sequence[str], *keep_cols: str) -> DataFrame:
    """Unpivot ``value_cols`` into rows of ``keep_cols``, column ``index`` and double ``value``."""
    return df.selectExpr(
        *keep_cols, f"posexplode({sql.double_array(value_cols)}) AS (index, value)"
    )


def column_name(value_cols: Sequence[str]) -> Column:
    """Map ``index`` back to its column name."""
    return F.lit(list(value_cols))[F.col("index")]
