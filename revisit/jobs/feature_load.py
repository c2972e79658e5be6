"""Load delivered feature rows into the day-partitioned table that the other jobs read."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import DAY, MEASURES, UNKNOWN, USER
from revisit.functions.days import is_valid_day
from revisit.jobs.steps import step
from revisit.operators.cohorts import count_rows_per_day
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse

LOADED = "loaded"


def load_features(
    warehouse: Warehouse, outputs: Outputs, delivery: str = "full"
) -> list[str]:
    """Overwrite the partitions for the days in the delivery, and return those days.

    Rows with an invalid day or no user id are quarantined in full with a rejection reason,
    partitioned by delivery name. Reloading a delivery overwrites its rows in both tables.
    """
    if not re.fullmatch(r"[\w.-]+", delivery, re.ASCII):
        raise ValueError(
            f"{delivery!r} holds more than letters, digits, '_', '.' and '-'"
        )
    with step("read the delivery"):
        features = warehouse.checked_features(F.lit(True))
        days = list(count_rows_per_day(features))
    disposition = (
        F.when(~is_valid_day(), "bad_ds")
        .when(F.col(USER) != "", LOADED)
        .otherwise("no_user")
    )
    tagged_df = features.withColumns(
        {"disposition": disposition, "delivery": F.lit(delivery)}
    )
    is_valid = F.col("disposition") == LOADED
    with step("write the feature table"):
        outputs.features.overwrite(tagged_df.filter(is_valid), days)
    with step("write the quarantine"):
        outputs.quarantine.overwrite(
            tagged_df.filter(~is_valid).hint("rebalance"), [delivery]
        )
    return days


def summarize_load(outputs: Outputs) -> DataFrame:
    """Count stored rows, distinct users and null measures per day and disposition."""
    loaded_df = outputs.features.read().withColumn("disposition", F.lit(LOADED))
    combined_df = loaded_df.unionByName(outputs.quarantine.read().drop("delivery"))
    null_count_sql = " + ".join(f"int({measure} IS NULL)" for measure in MEASURES)
    return combined_df.groupBy(
        F.coalesce(DAY, F.lit(UNKNOWN)).alias(DAY), "disposition"
    ).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(USER).alias("n_users"),
        F.expr(f"sum({null_count_sql}) AS n_null_measures"),
    )
