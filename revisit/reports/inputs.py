"""Distribution reports for model inputs. ``cleaned_df`` comes from ``operators.cleaning.clean``."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import DAY, MODEL_INPUTS, LABEL, SEGMENT
from revisit.functions import sql
from revisit.functions.days import day_as_date
from revisit.models.scaling import CONSTANT_SCALED, Bounds, scaled_vector
from revisit.models.training import TrainingSet
from revisit.operators.cleaning import add_ratios
from revisit.operators.unpivot import cells, column_name
from revisit.sources.local import create_local_df

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

FUNNEL_STEPS = (
    "page_views_7d",
    "deal_views_7d",
    "bb_clicks_7d",
    "cart_chkout_7d",
    "search_page_views",
)

_CORRELATION_SCHEMA = {
    "column_a": "string",
    "column_b": "string",
    "n_rows": "bigint",
    "correlation": "double",
}


def funnel_by_segment(cleaned_df: DataFrame) -> DataFrame:
    """Sum the funnel steps per day and segment, then compute the ratios between those totals."""
    sums = (F.sum(column).alias(column) for column in FUNNEL_STEPS)
    return add_ratios(
        cleaned_df.groupBy(DAY, SEGMENT).agg(F.count("*").alias("n_rows"), *sums)
    )


def summarize_out_of_bounds(cleaned_df: DataFrame, bounds: Bounds) -> DataFrame:
    """Count values outside ``bounds`` and report the scaled min and max per valid day and input."""
    names = [r.name for r in bounds]
    low = f"{sql.array(sql.number(r.low) for r in bounds)}[index]"
    high = f"{sql.array(sql.number(r.high) for r in bounds)}[index]"

    def scaled_sql(value: str) -> str:
        return (
            f"coalesce(try_divide({value} - {low}, {high} - {low}), {CONSTANT_SCALED}D)"
        )

    return (
        cells(cleaned_df.withColumn("day", day_as_date()), names, "day")
        .groupBy("day", "index")
        .agg(
            F.col("day").cast("string").alias(DAY),
            column_name(names).alias("feats"),
            F.expr("count(*) AS n_rows"),
            F.expr(f"count_if(value < {low}) AS n_below"),
            F.expr(f"count_if(value > {high}) AS n_above"),
            F.expr(f"{scaled_sql('min(value)')} AS min_scaled"),
            F.expr(f"{scaled_sql('max(value)')} AS max_scaled"),
        )
        .drop("day", "index")
    )


def estimate_percentiles(
    cleaned_df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute each input's approximate percentiles and exact min and max in a single pass."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], round(2 / rank_error)
    )
    return (
        cells(cleaned_df, MODEL_INPUTS)
        .groupBy("index")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            estimates.alias("estimates"),
        )
        .selectExpr("*", "posexplode(estimates) AS (place, quantile_value)")
        .select(
            column_name(MODEL_INPUTS).alias("feats"),
            F.lit(list(percentiles))[F.col("place")].alias("pct"),
            "n_rows",
            "min_value",
            "max_value",
            "quantile_value",
        )
    )


def compute_correlations(labelled_df: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the inputs and the label.

    Spark aggregates the rows into one 42 x 42 matrix; only that matrix is expanded into pairs.
    """
    columns = (*MODEL_INPUTS, LABEL)
    summary = TrainingSet.of(labelled_df, columns)
    non_constant = tuple(r for r in summary.bounds if not r.is_constant)
    correlations = {}
    if len(non_constant) > 1:
        vectors = labelled_df.select(scaled_vector(non_constant).alias("values"))
        matrix = Correlation.corr(vectors, "values").first()[0].toArray().clip(-1, 1)
        correlations = {
            (a.name, b.name): float(matrix[i, j])
            for (i, a), (j, b) in combinations(enumerate(non_constant), 2)
            if not math.isnan(matrix[i, j])
        }
    records = (
        {
            "column_a": a,
            "column_b": b,
            "n_rows": summary.n_rows,
            "correlation": correlations.get((a, b)),
        }
        for a, b in combinations(columns, 2)
    )
    return create_local_df(labelled_df.sparkSession, records, _CORRELATION_SCHEMA)
