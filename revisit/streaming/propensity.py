"""Track each user's propensity score over their two most recent days.

State is stored in a table to which each micro-batch appends only its own reduced rows, so cost
scales with batch size. A per-key stateful operator would send all rows for a hot key to one task.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revisit.columns import DAY, PROBABILITY, USER
from revisit.operators.cleaning import clean
from revisit.operators.cohorts import filter_valid_days
from revisit.operators.scoring import THRESHOLD, latest_per_user_day
from revisit.sources import schemas
from revisit.sources.outputs import Outputs
from revisit.sources.versions import MergeOnReadTable
from revisit.streaming.runner import FeatureStream


def follow_users(feed: FeatureStream) -> StreamingQuery:
    """Score each micro-batch and upsert the results into the ``recent_days`` table."""
    model = feed.outputs.models.live()
    table = recent_days(feed.outputs)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        cleaned_df = clean(
            filter_valid_days(batch_df.filter(F.col(USER).isNotNull())),
            carry=["loaded_at"],
        )
        table.add(model.with_probability(cleaned_df))

    return feed.start("follow_users", feed.rows(), write_batch)


def recent_days(outputs: Outputs) -> MergeOnReadTable:
    """Return the table holding the last-loaded row for each of a user's two most recent days.

    An evicted day can never re-enter the top two, so two rows of state per user are enough even
    with out-of-order or duplicate input.
    """

    def keep_latest_two_days(df: DataFrame) -> DataFrame:
        daily_df = latest_per_user_day(df, PROBABILITY)
        return daily_df.withColumn(
            "age", F.row_number().over(_latest_first_window())
        ).filter("age <= 2")

    return MergeOnReadTable(
        outputs.spark,
        outputs.path("recent_days"),
        schemas.RECENT_DAYS,
        keep_latest_two_days,
    )


def detect_propensity_drops(recent_days_df: DataFrame) -> DataFrame:
    """Return each user's two latest probabilities, flagging downward ``THRESHOLD`` crossings."""
    window = _latest_first_window()
    was_positive = F.col("previous_probability") > THRESHOLD
    return (
        recent_days_df.select(
            USER,
            DAY,
            PROBABILITY,
            F.lead(DAY).over(window).alias("previous_ds"),
            F.lead(PROBABILITY).over(window).alias("previous_probability"),
            F.row_number().over(window).alias("age"),
        )
        .filter("age = 1")
        .drop("age")
        .withColumn(
            "cooled_off",
            (was_positive & (F.col(PROBABILITY) <= THRESHOLD)).eqNullSafe(True),
        )
    )


def _latest_first_window() -> WindowSpec:
    return Window.partitionBy(USER).orderBy(F.desc(DAY))
