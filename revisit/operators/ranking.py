"""Compute exact quantiles and deciles without sorting a whole group in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, DECILE, PROBABILITY
from revisit.functions import sql
from revisit.functions.numeric import count_cuts_below
from revisit.operators.lookup import Lookup
from revisit.operators.repeats import repeat_rows
from revisit.operators.slices import slice_by_value
from revisit.sources import scratch


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    rank_exprs: Sequence[str],
) -> DataFrame:
    """Return each group's values at the given ranks as the ascending array ``cuts``.

    Each row counts ``weight`` times. ``rank_exprs`` are SQL expressions of the group size ``n``
    that give ascending, 1-based ranks. Only slices containing one are shuffled and sorted.
    """
    target_ranks = sql.array(f"greatest({rank_expr}, 1)" for rank_expr in rank_exprs)
    rank_in_range = "position > weight_below AND position <= weight_below + weight"

    def filter_target_slices(slices_df: DataFrame) -> DataFrame:
        return (
            slices_df.selectExpr("*", "weight_all AS n")
            .selectExpr(
                "*", f"filter({target_ranks}, position -> {rank_in_range}) AS positions"
            )
            .filter("size(positions) > 0")
        )

    weighted_df = df.selectExpr(*keys, f"{value} AS value", f"{weight} AS weight")
    return (
        slice_by_value(weighted_df, keys, ["weight"], filter_target_slices)
        .by_value()
        .selectExpr("*", "explode(positions) AS position")
        .filter(rank_in_range)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(value)) AS cuts"))
    )


def decile_positions(num_deciles: int) -> list[str]:
    """Return SQL expressions for the ranks ``ceil(k * n / 10)``, k from 1 to ``num_deciles``."""
    return [f"({k} * n + 9) div 10" for k in range(1, num_deciles + 1)]


def decile_cuts(scores_df: DataFrame, keys: Sequence[str] = (DAY,)) -> Lookup:
    """Compute, per group, the nine probabilities a row must exceed to reach deciles 1 to 9.

    With ``b`` of ``n`` rows strictly below it, a row's decile is ``min(9, 10 * b div (n - 1))``.
    This is at least ``k`` if and only if ``b >= ceil(k * (n - 1) / 10)``, i.e. the row exceeds
    the value at that rank. Nine cut points therefore replace a full ranking.
    """
    rank_exprs = [f"({k} * (n - 1) + 9) div 10" for k in range(1, 10)]
    return Lookup.of(
        values_at_ranks(scores_df, keys, PROBABILITY, COPIES, rank_exprs), keys
    )


def apply_cuts(
    scores_df: DataFrame, cuts: Lookup, value: str = PROBABILITY, into: str = DECILE
) -> DataFrame:
    """Add ``cuts`` and the resulting decile. Values equal to a cut point get the lower decile."""
    return cuts.attach(scores_df).withColumn(
        into, count_cuts_below(value, "cuts", 9).cast("long")
    )


def with_deciles(scores_df: DataFrame, keys: Sequence[str] = (DAY,)) -> DataFrame:
    """Add the exact ``prob_decile`` within each group; 9 is highest and ties share a decile."""
    scores_df = scratch.stage(scores_df)
    return apply_cuts(scores_df, decile_cuts(scores_df, keys)).drop("cuts")


def rank_by_day(scores_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Assign daily deciles, staging only ``keep_cols`` and the columns needed for ranking."""
    return with_deciles(scores_df.select(*keep_cols, DAY, PROBABILITY, COPIES))


def approximate_cuts(scores_df: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Compute daily ``n_rows`` and approximate ``cuts`` for quantiles 0.1 to 1.0 in one pass."""
    quantiles = [k / 10 for k in range(1, 11)]
    # Request half the allowed error to leave room for rank rounding in the sketch.
    cuts = F.percentile_approx(PROBABILITY, quantiles, round(2 / rank_error))
    expanded_df = repeat_rows(scores_df.select(DAY, PROBABILITY, COPIES))
    return expanded_df.groupBy(DAY).agg(
        F.count("*").alias("n_rows"), cuts.alias("cuts")
    )


def sum_by_cutoff(decile_totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum each metric over the deciles at or above ``cutoff``, per group and cutoff 0 to 9."""
    metric_cols = [
        column for column in decile_totals_df.columns if column not in (*keys, DECILE)
    ]
    return (
        decile_totals_df.selectExpr("*", "explode(sequence(0, 9)) AS cutoff")
        .groupBy(*keys, "cutoff")
        .agg(
            *(
                F.expr(f"sum(if({DECILE} >= cutoff, {metric}, 0)) AS {metric}")
                for metric in metric_cols
            )
        )
    )
