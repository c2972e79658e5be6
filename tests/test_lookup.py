import pytest
from pyspark.sql import functions as F

from revisit import settings
from revisit.operators.lookup import Lookup
from tests.compare import assert_same_rows, get_physical_plan

_NO_BROADCAST = {settings.BROADCAST_BYTES: 0, settings.HOT_KEY_ROWS: 100}


@pytest.fixture(scope="module")
def rows(spark):
    """Return rows with skewed join keys: a third are 0, a sixth are null, some are unmatched."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN 1 + id % 500 END AS key"
    )
    return spark.range(9000, numPartitions=16).selectExpr(key_expr, "id")


@pytest.fixture(scope="module")
def lookup(spark):
    return Lookup.of(
        spark.range(400).selectExpr("id AS key", "id * 2 AS value"), ["key"]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, lookup, how):
    with settings.overridden(spark, _NO_BROADCAST):
        assert_same_rows(lookup.attach(rows, how), rows.join(lookup.table, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, rows, lookup):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings.overridden(spark, _NO_BROADCAST | no_coalesce_conf):
        joined_df = lookup.attach(rows).withColumn("task", F.spark_partition_id())
        hot_key_counts = (
            joined_df.groupBy("task").agg(F.count_if(F.col("key") == 0)).collect()
        )
    assert sum(count for _, count in hot_key_counts) == 3000
    assert max(count for _, count in hot_key_counts) <= 1000


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(lookup.attach(rows))
    with settings.overridden(spark, {settings.BROADCAST_BYTES: lookup.size_bytes - 1}):
        assert "Broadcast" not in get_physical_plan(lookup.attach(rows, skewed=False))


def test_size_estimate_reflects_uncompressed_data(spark):
    df = spark.range(1000).selectExpr("id", "repeat('x', 1000) AS text")
    assert Lookup.of(df, ["id"]).size_bytes > 1_000_000
