"""Data quality checks on the raw feature table, before cleaning masks any issues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.columns import DAY, MEASURES, OUTCOME, OUTCOMES, USER
from revisit.functions import sql
from revisit.functions.days import day_as_date
from revisit.functions.hashing import row_hash
from revisit.operators.cohorts import filter_valid_days
from revisit.operators.unpivot import cells, column_name

NUMERIC_COLUMNS = ("sends_30d", *MEASURES, *OUTCOMES)

_OUTCOME_DAYS = 7


def profile_columns(features_df: DataFrame) -> DataFrame:
    """Compute missing-value counts and finite-value statistics per valid day and numeric column."""
    unpivoted_df = cells(
        filter_valid_days(features_df).withColumn("day", day_as_date()),
        NUMERIC_COLUMNS,
        "day",
    )
    return (
        unpivoted_df.selectExpr(
            "*", f"if({sql.is_finite('value')}, value, NULL) AS finite"
        )
        .groupBy("day", "index")
        .agg(
            F.col("day").cast("string").alias(DAY),
            column_name(NUMERIC_COLUMNS).alias("column_name"),
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - count(value) AS n_null"),
            F.expr("count(value) - count(finite) AS n_nonfinite"),
            F.expr("count_if(finite = 0) AS n_zero"),
            F.expr("count_if(finite < 0) AS n_negative"),
            F.expr("min(finite) AS min_value"),
            F.expr("max(finite) AS max_value"),
            F.expr("avg(finite) AS mean_value"),
        )
        .drop("day", "index")
    )


def find_duplicate_keys(features_df: DataFrame) -> DataFrame:
    """Find duplicate (user, day) keys and count the distinct row versions of each.

    Versions are identified by a 128-bit hash, so the shuffle carries 16 bytes per row instead
    of 43 columns.
    """
    value_fields = [
        field
        for field in features_df.schema
        if field.name not in (USER, DAY, "loaded_at")
    ]
    hash_columns = [
        row_hash(value_fields, seed).alias(f"fingerprint_{seed}") for seed in (1, 2)
    ]
    return (
        features_df.dropna(subset=[USER, DAY])
        .groupBy(USER, DAY, *hash_columns)
        .agg(
            F.count("*").alias("n"),
            F.min("loaded_at").alias("first"),
            F.max("loaded_at").alias("last"),
        )
        .groupBy(USER, DAY)
        .agg(
            F.sum("n").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("first").alias("first_loaded_at"),
            F.max("last").alias("last_loaded_at"),
        )
        .filter("n_rows > 1")
    )


def reconcile_outcomes(features_df: DataFrame) -> DataFrame:
    """Count users per day whose stored outcome differs from their next seven days' page views."""
    user_days_df = (
        filter_valid_days(features_df.filter(F.col(USER).isNotNull()))
        .groupBy(USER, F.unix_date(day_as_date()).alias("day"))
        .agg(
            F.expr(f"max(coalesce({OUTCOME}, 0)) AS outcome"),
            F.expr("max(coalesce(page_views_1d, 0)) AS views"),
        )
    )
    # The aggregation leaves one row per user and day, so window partitions stay small.
    next_week_window = (
        Window.partitionBy(USER).orderBy("day").rangeBetween(1, _OUTCOME_DAYS)
    )
    expected_outcome = F.when(
        F.count("*").over(next_week_window) == _OUTCOME_DAYS,
        F.sum("views").over(next_week_window),
    )
    return (
        user_days_df.withColumn("recount", expected_outcome)
        .groupBy("day")
        .agg(
            F.date_from_unix_date("day").cast("string").alias(DAY),
            F.expr("count(*) AS n_users"),
            F.expr("count(recount) AS n_checkable"),
            F.expr("count_if(outcome != recount) AS n_count_differs"),
            F.expr("count_if((outcome > 0) != (recount > 0)) AS n_label_differs"),
        )
        .drop("day")
    )
