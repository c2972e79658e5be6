"""Test that approximate queries stay within their error bounds of the exact results."""

import math
from datetime import date, timedelta

import numpy as np
import pytest

from revisit.columns import MODEL_INPUTS
from revisit.operators.ranking import approximate_cuts
from tests.compare import assert_same_rows, stated
from tests.runs import parametrize_runs


def assert_is_quantile(
    value: float, values, quantile: float, rank_error: float
) -> None:
    ranks = np.flatnonzero(np.isclose(np.sort(values), value, rtol=1e-9, atol=0)) + 1
    assert ranks.size
    assert ranks[-1] >= math.floor((quantile - rank_error) * len(values))
    assert ranks[0] <= math.ceil((quantile + rank_error) * len(values))


@parametrize_runs("approx_decile_splits")
def test_cut_points_are_within_rank_error(run):
    scores_by_day = run.stated("score_backfill").groupby("ds").positive_probability
    assert set(run.rows.ds) == set(scores_by_day.groups)
    for day, cuts in run.rows.sort_values("split_index").groupby("ds"):
        values = scores_by_day.get_group(day)
        assert list(cuts.split_index) == list(range(10))
        assert set(cuts.n_rows) == {len(values)}
        for decile, cut in enumerate(cuts.split_value, start=1):
            assert_is_quantile(cut, values, decile / 10, 0.0001)


def test_cut_points_are_within_rank_error_when_day_exceeds_sketch_size(spark):
    probability_expr = (
        "pow(pmod(xxhash64(id), 100003) / 100003, 3) * (1 + id div 50000) / 6"
    )
    scores_df = spark.range(300_000, numPartitions=6).selectExpr(
        "'2024-03-02' AS ds",
        "1L AS copies",
        f"{probability_expr} AS positive_probability",
    )
    values = scores_df.toArrow()["positive_probability"].to_numpy()
    [row] = approximate_cuts(scores_df).collect()
    assert row.n_rows == len(values)
    for decile, cut in enumerate(row.cuts, start=1):
        assert_is_quantile(cut, values, decile / 10, 0.0001)


@parametrize_runs("split_point_deciles")
def test_deciles_from_cut_points_are_consistent_with_exact_ranks(run):
    common_cols = ["user_uuid", "ds", "positive_probability"]
    assert_same_rows(
        run.table.select(common_cols),
        stated(run.folder, "score_backfill").select(common_cols),
    )
    for _, day_df in run.rows.groupby("ds"):
        n_below, tolerance = day_df.positive_probability.rank(
            method="min"
        ) - 1, 1 + 0.0001 * len(day_df)
        lower, upper = (
            10 * (n_below + sign * tolerance) // len(day_df) for sign in (-1, 1)
        )
        assert day_df.prob_decile.between(lower.clip(0, 9), upper.clip(0, 9)).all()
        assert day_df.sort_values(
            "positive_probability"
        ).prob_decile.is_monotonic_increasing
        assert (day_df.positive_probability <= day_df.upper_split).all()


@parametrize_runs("approx_feature_quantiles")
def test_percentiles_are_within_rank_error(run):
    cleaned_df = run.stated("clean_features")
    assert len(run.rows) == 7 * len(MODEL_INPUTS)
    for row in run.rows.itertuples():
        values = cleaned_df[row.feats]
        assert row.n_rows == len(values)
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert_is_quantile(row.quantile_value, values, row.pct / 100, 0.001)


@parametrize_runs("approx_weekly_reach")
def test_weekly_reach_is_close_to_exact_distinct_count(run):
    scores = run.stated("score_backfill")
    assert len(run.rows) == 10 * scores.ds.nunique()
    for row in run.rows.itertuples():
        first_day = (date.fromisoformat(row.ds) - timedelta(days=6)).isoformat()
        week_df = scores[
            scores.ds.between(first_day, row.ds) & (scores.prob_decile >= row.cutoff)
        ]
        assert row.n_rows == len(week_df)
        assert row.approx_users == pytest.approx(week_df.user_uuid.nunique(), rel=0.03)


@parametrize_runs(
    "approx_decile_splits",
    "split_point_deciles",
    "approx_feature_quantiles",
    "approx_weekly_reach",
    on=("empty",),
)
def test_empty_input_returns_no_estimates(run):
    assert run.rows.empty
