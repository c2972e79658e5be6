"""Clean raw feature data for training and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from revisit.columns import (
    AMOUNTS,
    DAY,
    MEASURES,
    OUTCOMES,
    RATIOS,
    SEGMENT,
    UNKNOWN,
    USER,
)
from revisit.functions import sql
from revisit.functions.numeric import safe_divide


def clean(features_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the model columns plus ``carry``, fill missing values and add the funnel ratios.

    Filter on ``ds`` before this step: filling its nulls prevents predicate pushdown to the scan.
    """
    return add_ratios(fill_missing(select_model_columns(features_df, carry)))


def select_model_columns(
    features_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Select the key, segment, measure and outcome columns, plus ``carry``."""
    return features_df.selectExpr(USER, DAY, SEGMENT, *MEASURES, *OUTCOMES, *carry)


def fill_missing(df: DataFrame) -> DataFrame:
    """Fill null strings with 'U' and null or non-finite numbers with 0. Leave other types as is."""
    fill_exprs = (
        f"{_fill_missing_sql(field)} AS {sql.name(field.name)}" for field in df.schema
    )
    return df.selectExpr(*fill_exprs)


def _fill_missing_sql(field: StructField) -> str:
    column = sql.name(field.name)
    zero = f"CAST(0 AS {field.dataType.simpleString()})"
    match field.dataType:
        case StringType():
            return f"coalesce({column}, '{UNKNOWN}')"
        case DoubleType() | FloatType():
            return f"coalesce(if({sql.is_finite(field.name)}, {column}, NULL), {zero})"
        case NumericType():
            return f"coalesce({column}, {zero})"
        case _:
            return column


def add_ratios(df: DataFrame) -> DataFrame:
    """Add the four funnel ratios."""
    return df.withColumns(
        {name: safe_divide(*operands) for name, operands in RATIOS.items()}
    )


def replace_infinite(
    df: DataFrame, columns: Sequence[str] = AMOUNTS, replacement: float = 0.0
) -> DataFrame:
    """Replace +/-inf in ``columns`` and add a per-row ``n_replaced`` count. Keep NaN and null."""
    inf_conditions = {
        column: F.abs(column).eqNullSafe(float("inf")) for column in columns
    }
    replaced_cols = {
        column: F.when(is_infinite, replacement).otherwise(F.col(column))
        for column, is_infinite in inf_conditions.items()
    }
    n_replaced = sum(
        (is_infinite.cast("int") for is_infinite in inf_conditions.values()), F.lit(0)
    )
    return df.withColumns(replaced_cols | {"n_replaced": n_replaced})
