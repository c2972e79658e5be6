"""Min-max scaling of model features."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.functions import sql

# A feature that was constant in training always scales to this value.
CONSTANT_SCALED = 0.5


@dataclass(frozen=True)
class Range:
    """The minimum and maximum of a feature in the training data."""

    name: str
    low: float
    high: float

    @property
    def width(self) -> float:
        return self.high - self.low

    @property
    def is_constant(self) -> bool:
        return self.low == self.high

    def scaled_sql(self) -> str:
        """Return SQL that maps the range to [0, 1]. Out-of-range values are not clipped."""
        if self.is_constant:
            return sql.number(CONSTANT_SCALED)
        return f"({self.shifted_sql()} / {sql.number(self.width)})"

    def shifted_sql(self) -> str:
        """Return SQL that subtracts the training minimum from the feature."""
        column = sql.name(self.name)
        return f"({column} - {sql.number(self.low)})" if self.low else column


Bounds = tuple[Range, ...]


def scale(cleaned_df: DataFrame, bounds: Bounds, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, followed by the scaled features under their original names."""
    return cleaned_df.selectExpr(
        *passthrough_cols, *(f"{r.scaled_sql()} AS {sql.name(r.name)}" for r in bounds)
    )


def scaled_vector(bounds: Bounds) -> Column:
    """Return the scaled features as an ML vector column."""
    return array_to_vector(scaled_array(bounds))


def scaled_array(bounds: Bounds) -> Column:
    """Return the scaled features as an array column, built in a single expression.

    Multiplies by the reciprocal because the checks around 41 divisions make the generated method
    too long for the JVM to JIT-compile.
    """
    elements = (
        (
            r.scaled_sql()
            if r.is_constant
            else f"{r.shifted_sql()} * {sql.number(1 / r.width)}"
        )
        for r in bounds
    )
    return F.expr(sql.array(elements))
