"""Reports on decile composition and user transitions between deciles.

``ranked_df`` is the output of ``operators.ranking.with_deciles``, or the published score table with
a ``copies`` column of 1. Window functions here only run on data already aggregated to one row per
decile or per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, DECILE, OUTCOME, PROBABILITY, SEGMENT, USER
from revisit.functions.days import day_as_date
from revisit.operators.cohorts import has_plausible_outcome, count_rows_per_day
from revisit.operators.ranking import sum_by_cutoff

NOT_SCORED = -1

# Total profit within this tolerance of 0 is treated as 0, making the profit shares null.
_PROFIT_EPSILON = 0.000001

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_SKETCH_BITS = 14


def n_rows() -> Column:
    """Count the published rows in a group by summing ``copies``."""
    return F.sum(COPIES).alias("n_rows")


def total(column: str) -> Column:
    """Sum a column over a group's published rows, weighting by ``copies``."""
    return F.expr(f"sum({COPIES} * {column})")


def mean(column: str) -> Column:
    """Average a column over a group's published rows, weighting by ``copies``."""
    return total(column) / F.sum(COPIES)


def summarize_segment_value(ranked_df: DataFrame) -> DataFrame:
    """Summarise size, purchases, gross profit and segment share by day, segment and decile."""
    return (
        ranked_df.groupBy(DAY, SEGMENT, DECILE)
        .agg(
            n_rows(),
            total("total_purchases_30d").alias("purchases"),
            total("total_gp_30d").alias("gross_profit"),
            mean(PROBABILITY).alias("mean_probability"),
        )
        .withColumn("segment_share", _share("n_rows", DAY, SEGMENT))
    )


def profit_by_cutoff(ranked_df: DataFrame) -> DataFrame:
    """Compute the daily audience size and recent profit at or above each decile cutoff."""
    decile_totals_df = ranked_df.groupBy(DAY, DECILE).agg(
        F.sum(COPIES).alias("n_kept"),
        total("total_purchases_30d").alias("purchases_kept"),
        total("total_gp_30d").alias("profit_kept"),
    )
    cutoff_window = Window.partitionBy(DAY).orderBy("cutoff")
    total_audience, total_profit = (
        F.first(column).over(cutoff_window) for column in ("n_kept", "profit_kept")
    )
    return sum_by_cutoff(decile_totals_df, [DAY]).withColumns(
        {
            "audience_share": F.col("n_kept") / total_audience,
            "profit_share": F.col("profit_kept")
            / F.when(F.abs(total_profit) > _PROFIT_EPSILON, total_profit),
        }
    )


def compute_gains(ranked_df: DataFrame) -> DataFrame:
    """Compute response rate, lift and cumulative gain per decile. Outcomes must be complete."""
    return (
        ranked_df.filter(has_plausible_outcome())
        .groupBy(DECILE)
        .agg(n_rows(), total(f"int({OUTCOME} > 0)").alias("n_positive"))
        .selectExpr("*", "n_positive / n_rows AS response_rate")
        .selectExpr(
            "*",
            "try_divide(response_rate, sum(n_positive) OVER () / sum(n_rows) OVER ()) AS lift",
            f"try_divide(sum(n_positive) OVER (ORDER BY {DECILE} DESC), sum(n_positive) OVER ())"
            " AS cumulative_gain",
        )
    )


def count_decile_transitions(ranked_df: DataFrame) -> DataFrame:
    """Count users per day-over-day decile transition; -1 means not scored."""
    user_window = Window.partitionBy(USER).orderBy("day")
    day = F.col("day")
    decile = F.col(DECILE)
    not_scored = F.lit(NOT_SCORED).cast("long")
    user_days_df = _max_decile_per_user_day(ranked_df).withColumns(
        {
            "before": F.when(
                F.lag(day).over(user_window) == day - 1, F.lag(decile).over(user_window)
            ),
            "stays": F.lead(day).over(user_window).eqNullSafe(day + 1),
        }
    )

    def build_transition(
        transition_day: Column, from_decile: Column, to_decile: Column
    ) -> Column:
        return F.struct(
            transition_day.alias("day"),
            from_decile.alias("from_decile"),
            to_decile.alias("to_decile"),
        )

    incoming = build_transition(day, F.coalesce("before", not_scored), decile)
    to_unscored = build_transition(day + 1, decile, not_scored)
    transitions = F.when(F.col("stays"), F.array(incoming)).otherwise(
        F.array(incoming, to_unscored)
    )
    # Two consecutive days are only comparable if both have scored users.
    day_window = Window.partitionBy(DAY)
    lowest_max_decile = F.least(
        *(F.max(column).over(day_window) for column in ("from_decile", "to_decile"))
    )
    return (
        user_days_df.select(F.inline(transitions))
        .groupBy("day", "from_decile", "to_decile")
        .agg(F.count("*").alias("n_users"))
        .select(day.cast("string").alias(DAY), "from_decile", "to_decile", "n_users")
        .withColumn("comparable", lowest_max_decile > NOT_SCORED)
        .withColumn("from_share", _share("n_users", DAY, "from_decile"))
        .filter("comparable")
        .drop("comparable")
    )


def find_decile_spells(ranked_df: DataFrame) -> DataFrame:
    """Find each user's maximal runs of consecutive days in the same decile."""
    last_day = max(count_rows_per_day(ranked_df), default=None)
    # Gaps and islands: date minus row number is constant within a run, so it identifies the run.
    run_key = F.col("day") - F.row_number().over(
        Window.partitionBy(USER, DECILE).orderBy("day")
    )
    return (
        _max_decile_per_user_day(ranked_df)
        .withColumn("run", run_key)
        .groupBy(USER, DECILE, "run")
        .agg(
            F.min("day").cast("string").alias("start_ds"),
            F.max("day").cast("string").alias("end_ds"),
            F.count("*").alias("n_days"),
        )
        .withColumn("is_current", F.col("end_ds") == last_day)
        .select(USER, "start_ds", "end_ds", DECILE, "n_days", "is_current")
    )


def estimate_weekly_reach(ranked_df: DataFrame) -> DataFrame:
    """Compute trailing seven-day row counts and approximate distinct users per day and cutoff.

    HyperLogLog sketches are built once per day and decile; only these are replicated and merged.
    """
    # Hash the IDs because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(USER), _SKETCH_BITS).alias("users")
    meets_cutoff = F.col(DECILE) >= F.col("cutoff")
    merged_sketch = F.hll_union_agg(F.when(meets_cutoff, F.col("users")))
    return (
        ranked_df.groupBy(DAY, DECILE)
        .agg(n_rows(), sketch)
        .selectExpr("*", "explode(sequence(0, 6)) AS days_later")
        .selectExpr("*", "explode(sequence(0, 9)) AS cutoff")
        .groupBy(
            (day_as_date() + F.col("days_later")).cast("string").alias(DAY), "cutoff"
        )
        .agg(
            F.sum(F.when(meets_cutoff, F.col("n_rows")).otherwise(0)).alias("n_rows"),
            F.hll_sketch_estimate(merged_sketch).alias("approx_users"),
            F.expr("min(days_later) = 0 AS was_scored"),
        )
        .filter("was_scored")
        .drop("was_scored")
    )


def summarize_deciles(ranked_df: DataFrame) -> DataFrame:
    """Compute the row count, distinct user count and probability range per day and decile."""
    return ranked_df.groupBy(DAY, DECILE).agg(
        n_rows(),
        F.count_distinct(USER).alias("n_users"),
        F.min(PROBABILITY).alias("min_probability"),
        F.max(PROBABILITY).alias("max_probability"),
    )


def _max_decile_per_user_day(ranked_df: DataFrame) -> DataFrame:
    """Return each user's highest decile per day, bounding the size of later window partitions."""
    return ranked_df.groupBy(USER, day_as_date().alias("day")).agg(
        F.max(DECILE).alias(DECILE)
    )


def _share(column: str, *partition_keys: str) -> Column:
    return F.col(column) / F.sum(column).over(Window.partitionBy(*partition_keys))
