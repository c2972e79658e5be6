"""Daily input and score drift relative to a model's training window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, MODEL_INPUTS, PROBABILITY
from revisit.functions import sql
from revisit.functions.days import day_as_date
from revisit.operators.cleaning import clean
from revisit.operators.cohorts import (
    filter_training_window,
    filter_valid_days,
    get_training_rows,
)
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import apply_cuts, decile_positions, values_at_ranks
from revisit.operators.unpivot import cells, column_name
from revisit.sources import scratch

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
MIN_SHARE = 0.0001


def compute_input_psi(features: DataFrame, run_date: date) -> DataFrame:
    """Compute the population stability index per valid day and input, using training deciles."""
    training = cells(get_training_rows(features, run_date), MODEL_INPUTS)
    baseline = scratch.stage(
        training.groupBy("index", "value").agg(F.count("*").alias(COPIES))
    )
    cuts = values_at_ranks(baseline, ["index"], "value", COPIES, decile_positions(9))
    cleaned_df = clean(filter_valid_days(features)).withColumn("day", day_as_date())
    daily = cells(cleaned_df, MODEL_INPUTS, "day").withColumn(COPIES, F.lit(1))

    actual = F.greatest("day_share", F.lit(MIN_SHARE))
    expected = F.greatest("baseline_share", F.lit(MIN_SHARE))
    return (
        _daily_band_shares(daily, baseline, Lookup.of(cuts, ["index"]), "value")
        .groupBy("day", "index")
        .agg(
            F.col("day").cast("string").alias(DAY),
            column_name(MODEL_INPUTS).alias("feats"),
            F.sum("n_rows").alias("n_rows"),
            F.sum((actual - expected) * F.ln(actual / expected)).alias("psi"),
        )
        .drop("day", "index")
    )


def score_bands(scores: DataFrame, run_date: date) -> DataFrame:
    """Bin each day's scores into ten bands, using fixed cut points from the training window."""
    scores = scratch.stage(
        scores.select(DAY, PROBABILITY, COPIES, F.lit(True).alias("everyone"))
    )
    baseline = filter_training_window(scores, run_date)
    cuts = values_at_ranks(
        baseline, ["everyone"], PROBABILITY, COPIES, decile_positions(10)
    )
    daily = scores.withColumnRenamed(DAY, "day")
    bands = _daily_band_shares(
        daily, baseline, Lookup.of(cuts, ["everyone"]), PROBABILITY
    )
    return bands.withColumn("upper_split", F.expr("cuts[band]")).select(
        F.col("day").alias(DAY),
        "band",
        "upper_split",
        "n_rows",
        "day_share",
        "baseline_share",
    )


def _daily_band_shares(
    daily: DataFrame, baseline: DataFrame, cuts: Lookup, value_col: str
) -> DataFrame:
    """Return row count, share and baseline share for all ten bands per ``day`` and ``cuts`` key."""
    keys = cuts.keys

    def count_by_band(df: DataFrame, *extra_keys: str) -> DataFrame:
        sizes_sql = sql.array(f"sum(if(band = {band}, size, 0))" for band in range(10))
        return (
            apply_cuts(df, cuts, value_col, "band")
            .groupBy(*keys, *extra_keys, "band")
            .agg(F.sum(COPIES).alias("size"))
            .groupBy(*keys, *extra_keys)
            .agg(F.expr(f"{sizes_sql} AS sizes"), F.expr("sum(size) AS size"))
        )

    expected = count_by_band(baseline).selectExpr(
        *keys, "sizes AS expected", "size AS expected_size"
    )
    expected = Lookup.of(cuts.attach(expected, skewed=False), keys)
    return (
        expected.attach(count_by_band(daily, "day"), skewed=False)
        .selectExpr("*", "posexplode(sizes) AS (band, n_rows)")
        .withColumn("day_share", F.expr("n_rows / size"))
        .withColumn("baseline_share", F.expr("expected[band] / expected_size"))
    )
