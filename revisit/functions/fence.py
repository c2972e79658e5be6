"""A predicate pushdown barrier that stops the optimizer from inlining large expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block pushdown of filters on it.

    A filter on an ordinary column is pushed down with the column's whole expression inlined. If
    that expression spans the 41 cleaned inputs, constraint propagation then derives a variant for
    every subset of them and query planning hangs. A one-element ``explode`` prevents this without
    blocking pushdown on other columns, column pruning or code generation.
    """
    return df.withColumn(name, F.explode(F.array(expression)))
