"""Reports that use score deciles to plan each user's email frequency."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.columns import DAY, DECILE, OUTCOME, PROBABILITY, USER
from revisit.models.linear import LinearModel
from revisit.operators.cleaning import clean
from revisit.operators.cohorts import (
    has_plausible_outcome,
    filter_valid_days,
    was_mailed,
)
from revisit.operators.eligibility import EligibilityStatus, get_eligibility_status
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import apply_cuts, decile_cuts
from revisit.operators.scoring import latest_per_user_day
from revisit.reports.deciles import mean, n_rows
from revisit.sources import scratch
from revisit.sources.warehouse import Dimensions

# Feature columns that ``summarize_fatigue`` requires alongside each score.
FATIGUE_COLUMNS = ("sends_30d", "unsubs_180d", OUTCOME, "next_7d_opens")


@dataclass(frozen=True)
class CadencePolicy:
    """Settings that map a decile to a weekly send frequency."""

    # Target weekly sends for deciles 0 to 9.
    weekly_sends: tuple[int, ...] = (1, 1, 2, 2, 3, 3, 4, 5, 6, 7)
    # Maximum change in a user's weekly sends per plan.
    max_step: int = 2
    # Minimum decile at which to resume mailing a paused (rested) user.
    resume_decile: int = 7

    def __post_init__(self) -> None:
        if len(self.weekly_sends) != 10:
            raise ValueError(
                f"expected sends for 10 deciles, not {len(self.weekly_sends)}"
            )


def summarize_fatigue(ranked_df: DataFrame) -> DataFrame:
    """Compute return, open and prior opt-out rates by decile and weekly send frequency.

    Users in a decile have similar scores, so comparing frequencies within it shows where visits
    stop rising with sends. Pass only days with complete outcomes. Opt-outs cover the preceding
    180 days; ``reports.lift`` measures the opt-outs caused by a send.
    """
    return (
        ranked_df.filter(has_plausible_outcome())
        .groupBy(DECILE, weekly_sends("sends_30d").alias("weekly_sends"))
        .agg(
            n_rows(),
            mean(f"int({OUTCOME} > 0)").alias("return_rate"),
            mean("int(next_7d_opens > 0)").alias("open_rate"),
            mean("int(unsubs_180d > 0)").alias("prior_opt_out_rate"),
        )
    )


def build_cadence_plan(
    user_days_df: DataFrame, policy: CadencePolicy = CadencePolicy()
) -> DataFrame:
    """Plan each user's sends for next week, given one ranked score per user and recent day.

    The target uses the user's mean decile, rounded down, to limit the effect of an outlier day.
    The plan moves the current frequency towards the target by at most ``policy.max_step``.
    """
    users_df = user_days_df.groupBy(USER).agg(
        F.max(DAY).alias("last_scored_ds"),
        F.count("*").alias("n_days"),
        F.expr(f"sum({DECILE}) div count(*) AS usual_decile"),
        weekly_sends(f"max_by(sends_30d, {DAY})").alias("current_sends"),
    )
    current = F.col("current_sends")
    target = F.col("target_sends")
    change = F.greatest(
        F.least(target - current, F.lit(policy.max_step)), F.lit(-policy.max_step)
    )
    sends_for_decile = F.lit(list(policy.weekly_sends))[
        F.col("usual_decile").cast("int")
    ]
    return users_df.withColumn("target_sends", sends_for_decile).withColumn(
        "planned_sends", current + change
    )


def score_paused_subscribers(
    features_df: DataFrame,
    dimensions: Dimensions,
    model: LinearModel,
    policy: CadencePolicy = CadencePolicy(),
) -> DataFrame:
    """Score each paused subscriber's latest row per day and assign it a decile.

    Cut points are computed from mailed users only, so their deciles are unaffected.
    """
    subscribed_df = get_eligibility_status(dimensions).filter(
        F.col("standing") >= EligibilityStatus.RESTED.value
    )
    cleaned_df = clean(filter_valid_days(features_df), carry=["sends_30d", "loaded_at"])
    scores_df = model.with_probability(cleaned_df).select(
        USER, DAY, "sends_30d", "loaded_at", PROBABILITY
    )
    scores_df = scratch.stage(
        Lookup.of(subscribed_df, [USER]).attach(scores_df, keys_from=cleaned_df)
    )
    is_paused = F.col("standing") == EligibilityStatus.RESTED.value
    paused_df = latest_per_user_day(scores_df.filter(is_paused), PROBABILITY)
    should_resume = (F.col(DECILE) >= policy.resume_decile).alias("should_resume")
    cut_points = decile_cuts(scores_df.filter(~is_paused & was_mailed()))
    return apply_cuts(paused_df, cut_points).select(
        USER, DAY, PROBABILITY, DECILE, should_resume
    )


def weekly_sends(sends_30d: str) -> Column:
    """Convert a 30-day send count to sends per week, rounded up."""
    return F.expr(f"({sends_30d} * 7 + 29) div 30")
