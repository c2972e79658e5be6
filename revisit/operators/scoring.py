"""Score the feature rows of users who are eligible for email.

Rows are scored before the audience join, so if that join needs a shuffle, it moves only a few
columns instead of all the model inputs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import COPIES, DAY, OUTCOME, PROBABILITY, SEGMENT, USER
from revisit.functions.numeric import sigmoid
from revisit.models.forest import Model
from revisit.models.linear import MARGIN, LinearModel, with_margins
from revisit.operators.cleaning import clean
from revisit.operators.cohorts import filter_valid_days, was_mailed
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import with_deciles
from revisit.operators.repeats import repeat_rows

# A visit is predicted above this probability.
THRESHOLD = 0.5

# Feature columns published alongside each score.
PASSTHROUGH_COLUMNS = (SEGMENT, "total_purchases_30d", "total_gp_30d", OUTCOME)


def scorable_rows(features_df: DataFrame) -> DataFrame:
    """Return cleaned rows of recently emailed users on valid days, with sends and load time."""
    return clean(
        filter_valid_days(features_df.filter(was_mailed())),
        carry=["sends_30d", "loaded_at"],
    )


def with_prediction(scores_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 if the visit probability exceeds ``THRESHOLD``, otherwise 0."""
    return scores_df.withColumn(
        "prediction", (F.col(PROBABILITY) > THRESHOLD).cast("double")
    )


def score(
    features_df: DataFrame,
    audience: Lookup,
    model: Model,
    carry: Sequence[str] = PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Return user, day, ``carry``, probability and ``copies`` for the audience's scorable rows."""
    scorable_df = scorable_rows(features_df)
    scores_df = model.with_probability(scorable_df).select(
        USER, DAY, *carry, PROBABILITY
    )
    return audience.attach(scores_df, keys_from=scorable_df)


def score_as_of(
    features_df: DataFrame, audience: Lookup, models: Sequence[Model]
) -> DataFrame:
    """Score each day with the model live at its scheduled run, adding that model's ``retrain_date``.

    ``models`` must be sorted oldest first. Days before the first model produce no rows.
    """
    live_index = _live_model_index(models)
    linear_by_index = {
        index: model
        for index, model in enumerate(models)
        if isinstance(model, LinearModel)
    }
    linear_models = list(linear_by_index.values())
    scorable_df = scorable_rows(
        features_df.filter(live_index.isin(list(linear_by_index)))
    )
    scores_df = with_margins(
        scorable_df, linear_models, only=_live_model_index(linear_models)
    )
    scores_df = scores_df.select(
        USER, DAY, "retrain_date", sigmoid(MARGIN).alias(PROBABILITY)
    )
    for index, model in enumerate(models):
        if index not in linear_by_index:
            model_scores_df = model.with_probability(
                scorable_rows(features_df.filter(live_index == index))
            )
            scores_df = scores_df.union(
                model_scores_df.select(
                    USER, DAY, F.lit(model.retrain_date), PROBABILITY
                )
            )
    return audience.attach(
        scores_df, keys_from=scorable_rows(features_df.filter(live_index >= 0))
    )


def _live_model_index(models: Sequence[Model]) -> Column:
    """Return the index of the latest model available at a row's scheduled scoring run, or -1."""
    availability_flags = [
        f"int({DAY} >= '{schedule.scoring_day(model.retrain_date)}')"
        for model in models
    ]
    return F.expr(" + ".join(["-1", *availability_flags]))


def latest_per_user_day(df: DataFrame, *value_cols: str) -> DataFrame:
    """Deduplicate to the last loaded row per user and day; the greatest ``value_cols`` break ties.

    Uses an aggregate instead of a window so skewed users are reduced before the shuffle.
    """
    latest = F.max(F.struct("loaded_at", *value_cols)).alias("latest")
    return df.groupBy(USER, DAY).agg(latest).select(USER, DAY, "latest.*")


def latest_margins(
    features_df: DataFrame,
    audience: Lookup,
    model: LinearModel,
    carry: Sequence[str] = (),
    derive_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return ``margin`` and ``carry`` from the last loaded row per eligible user and day.

    ``derive_columns`` can add passthrough columns while the model inputs are still available.
    The audience is joined after deduplicating to one row per user and day, so no key is hot.
    """
    margins_df = model.with_margin(
        scorable_rows(features_df.filter(F.col(USER).isNotNull()))
    )
    latest_df = latest_per_user_day(
        derive_columns(margins_df) if derive_columns else margins_df, MARGIN, *carry
    )
    return audience.attach(latest_df, skewed=False).drop(COPIES)


def score_latest_per_user_day(
    features_df: DataFrame,
    audience: Lookup,
    model: LinearModel,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Score and rank the last loaded row for each eligible user and day."""
    latest_df = latest_margins(features_df, audience, model, carry).drop("loaded_at")
    scores_df = latest_df.withColumns(
        {PROBABILITY: sigmoid(MARGIN), COPIES: F.lit(1)}
    ).drop(MARGIN)
    return with_prediction(with_deciles(scores_df).drop(COPIES))


def to_published_scores(scores_df: DataFrame) -> DataFrame:
    """Format scores for downstream consumers: add the prediction and expand to one row per copy."""
    return repeat_rows(with_prediction(scores_df))
