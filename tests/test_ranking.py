import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revisit import settings
from revisit.operators.ranking import with_deciles
from revisit.operators.repeats import repeat_rows
from revisit.operators.slices import slice_by_value
from revisit.sources.local import create_local_df
from tests import brute_force
from tests.compare import assert_same_rows

_SCORES_SCHEMA = {"ds": "string", "positive_probability": "double", "copies": "bigint"}
_MARGINS_SCHEMA = {"shape": "string", "margin": "double", "label": "int"}


def score_distributions() -> dict[str, list[float]]:
    """Return sample score distributions, keyed by name."""
    rng = random.Random(1)
    return {
        "one row": [0.1],
        "two rows": [0.1, 0.7],
        "constant": [0.4] * 50,
        "distinct": [rng.random() for _ in range(700)],
        "rounded": [round(rng.random(), 1) for _ in range(300)],
        "mostly one value": [0.3] * 400 + [rng.gauss(0.3, 0.0001) for _ in range(200)],
        "next to each other": [
            0.5 + rng.randrange(60) * math.ulp(0.5) for _ in range(200)
        ],
        "saturated": [
            rng.choice((0.0, 1.0, 10.0 ** -rng.randrange(20))) for _ in range(200)
        ],
    }


@pytest.fixture(scope="module")
def margins() -> pd.DataFrame:
    rng = random.Random(2)
    groups = score_distributions() | {
        "far apart": [-math.inf, -1e308, -0.0, 0.0, 3.0, 1e308, math.inf] * 9
    }
    return pd.DataFrame(
        {
            "shape": shape,
            "margin": value,
            "label": int(rng.random() < 0.2 + 0.5 * (value > 0.3)),
        }
        for shape, values in groups.items()
        for value in values
    )


def assert_aucs_match(actual, margins: pd.DataFrame, tolerance: float) -> None:
    actual = {row.shape: row for row in actual.collect()}
    for shape, group in margins.groupby("shape"):
        assert (actual[shape].n_rows, actual[shape].n_positive) == (
            len(group),
            group.label.sum(),
        )
        aucs = (actual[shape].area_under_roc, actual[shape].area_under_pr)
        if group.label.nunique() == 2:
            assert aucs == pytest.approx(
                brute_force.areas(group.margin, group.label), abs=tolerance
            )
        else:
            assert aucs == (None, None)


def test_deciles_match_percent_rank_window(spark, any_limits):
    rng = random.Random(3)
    records = (
        {"ds": shape, "positive_probability": value, "copies": rng.choice((1, 1, 1, 3))}
        for shape, values in score_distributions().items()
        for value in values
    )
    scores_df = create_local_df(spark, records, _SCORES_SCHEMA)
    rank_expr = "percent_rank() OVER (PARTITION BY ds ORDER BY positive_probability)"
    expected_df = repeat_rows(scores_df).selectExpr(
        "*", f"least(9, floor(10 * {rank_expr})) AS prob_decile"
    )
    assert_same_rows(repeat_rows(with_deciles(scores_df)), expected_df)


def test_ties_share_lower_decile_and_single_row_gets_zero(spark):
    scores_by_day = {
        "ties": (0.1, 0.2, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 0.9),
        "unique": (0.9,),
    }
    records = (
        {"ds": day, "positive_probability": value, "copies": 1}
        for day, values in scores_by_day.items()
        for value in values
    )
    ranked = sorted(
        with_deciles(create_local_df(spark, records, _SCORES_SCHEMA)).collect()
    )
    assert [row.prob_decile for row in ranked] == [0, 1, 1, 3, 4, 5, 6, 7, 8, 9, 9, 0]


def test_rejects_null_score(spark):
    scores_df = create_local_df(
        spark, [{"ds": "a", "positive_probability": None, "copies": 1}], _SCORES_SCHEMA
    )
    with pytest.raises(Exception, match="cannot rank a missing value"):
        with_deciles(scores_df)


def test_slices_that_need_sorting_respect_row_limit(spark):
    value_expr = "if(id % 3 = 0, 0.5D, 0.5D + (id - 5000) * 1e-12) AS value"
    df = spark.range(10_000).selectExpr("'day' AS ds", value_expr, "1 AS weight")
    with settings.overridden(spark, {settings.SLICE_ROWS: 500}):
        slices = slice_by_value(df, ["ds"], ["weight"]).slices.table.collect()
    assert sum(row.weight for row in slices) == 10_000
    assert max(row.size for row in slices if row.low < row.high) <= 500


def test_large_repeat_count_is_split_across_partitions(spark):
    df = spark.range(1, 4, numPartitions=1).selectExpr(
        "id", "if(id = 3, 50000, id) AS copies"
    )
    repeated_df = repeat_rows(df).withColumn("task", F.spark_partition_id())
    counts_pdf = repeated_df.groupBy("id", "task").count().toArrow().to_pandas()
    assert dict(counts_pdf.groupby("id")["count"].sum()) == {1: 1, 2: 2, 3: 50_000}
    assert counts_pdf["count"].max() < 30_000


def test_sort_partition_size_stays_bounded_for_large_input(spark):
    session = spark.newSession()
    session.conf.set(settings.SORT_ROWS, 200)
    df = session.range(4000).selectExpr(
        "id % 2 AS half", "id / 4000D AS value", "1 AS weight"
    )
    by_value_df = slice_by_value(df, ["half"], ["weight"]).by_value()
    actual_pdf = (
        by_value_df.withColumn("task", F.spark_partition_id())
        .toPandas()
        .sort_values("value")
    )
    assert list(actual_pdf.weight_below) == [i // 2 for i in range(4000)]
    assert actual_pdf.task.value_counts().max() < 300
