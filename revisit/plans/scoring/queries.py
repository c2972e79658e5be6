"""Queries that score users and maintain the score tables."""

import math
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from revisit.columns import COPIES, DAY, DECILE, PROBABILITY, USER
from revisit.functions.days import is_late
from revisit.jobs.backfill import backfill, batch_days, rebuild_history
from revisit.jobs.current_scores import merge_scores
from revisit.jobs.daily_scoring import Scorer, score_day
from revisit.jobs.late_rows import repair_late_days
from revisit.operators import eligibility, ranking, scoring
from revisit.operators.cohorts import filter_days, filter_valid_days, count_rows_per_day
from revisit.operators.lookup import Lookup
from revisit.operators.repeats import repeat_rows
from revisit.plans.common import (
    RUN_DATE,
    live_scores,
    outputs_with_live_model,
    create_temp_outputs,
)
from revisit.sources import scratch
from revisit.sources.warehouse import Warehouse


def daily_scoring_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score the scheduled day's eligible users with the live model; return that partition."""
    warehouse = Warehouse(spark, data_dir)
    outputs = outputs_with_live_model(warehouse)
    return outputs.scores.read([score_day(warehouse, outputs, run_date).ds])


def score_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid day with the live model, and return the score table."""
    warehouse = Warehouse(spark, data_dir)
    outputs = outputs_with_live_model(warehouse)
    backfill(warehouse, outputs)
    return outputs.scores.read()


def historical_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day with the model that was live for its scheduled run; return the history."""
    warehouse = Warehouse(spark, data_dir)
    outputs = create_temp_outputs(spark)
    rebuild_history(warehouse, outputs, warehouse.saved_models())
    return outputs.score_history.read()


def late_rows_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish scores for on-time rows, rescore days with late-arriving data, and report changes."""
    warehouse = Warehouse(spark, data_dir)
    outputs = outputs_with_live_model(warehouse)
    scorer = Scorer.load(warehouse, outputs)
    on_time_df = filter_valid_days(scorer.features).filter(~is_late())
    replace(scorer, features=on_time_df).publish(
        count_rows_per_day(on_time_df), outputs
    )
    return repair_late_days(scorer, outputs)


def current_score_upsert(
    spark: SparkSession, data_dir: str, min_batches: int = 2
) -> DataFrame:
    """Upsert all days, in at least ``min_batches`` batches, keeping each user's latest score."""
    scores_df = live_scores(Warehouse(spark, data_dir))
    ranked_df = scoring.with_prediction(ranking.rank_by_day(scores_df, USER))
    rows_per_day = count_rows_per_day(ranked_df)
    table = create_temp_outputs(spark).current_scores
    for days in batch_days(
        rows_per_day, math.ceil(sum(rows_per_day.values()) / min_batches)
    ):
        merge_scores(table, filter_days(ranked_df, days))
    return table.read()


def score_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each eligible user once per day, so duplicates cannot repeat sends or skew deciles."""
    warehouse = Warehouse(spark, data_dir)
    audience = eligibility.audience(warehouse.dimensions())
    scores_df = scoring.score_latest_per_user_day(
        warehouse.features(), audience, warehouse.live_model()
    )
    return scores_df.select(USER, DAY, "prediction", PROBABILITY, DECILE)


def approx_decile_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's ten decile cut points in a single pass."""
    return (
        ranking.approximate_cuts(live_scores(Warehouse(spark, data_dir)))
        .selectExpr("*", "posexplode(cuts) AS (split_index, split_value)")
        .select(DAY, "split_index", "n_rows", "split_value")
    )


def split_point_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deciles from the approximate cut points and include each decile's upper bound."""
    scores_df = live_scores(Warehouse(spark, data_dir)).select(
        USER, DAY, PROBABILITY, COPIES
    )
    scores_df = scratch.stage(scores_df)
    ranked_df = ranking.apply_cuts(
        scores_df, Lookup.of(ranking.approximate_cuts(scores_df), [DAY])
    )
    upper_split = f"cuts[int({DECILE})] AS upper_split"
    return repeat_rows(
        ranked_df.selectExpr(USER, DAY, PROBABILITY, DECILE, upper_split, COPIES)
    )
