"""Test that fits reach a reference solver's optimum and that forests generalize to holdout data."""

import math

import numpy as np
import pandas as pd
import pytest

from revisit.columns import MODEL_INPUTS
from revisit.models.forest import fit_forest
from revisit.models.training import TrainingSet
from revisit.plans.features.queries import train_holdout_split, training_cohort
from revisit.sources import scratch
from tests.brute_force import LogisticProblem, areas, sigmoid
from tests.compare import assert_same_rows, get_physical_plan, stated
from tests.runs import Run, parametrize_runs
from tests.tables import RUN_DATE

# Maximum relative gap between a fit's objective and the optimum.
TOLERANCE = 0.0003


def load_labelled_rows(run: Run) -> pd.DataFrame:
    """Return all cleaned rows with an in-range outcome, including ``label`` and ``sends_30d``."""
    df = run.stated("prepared_rows").query("0 <= next_7d_page_views < 1000")
    return df.assign(label=(df.next_7d_page_views > 0).astype(int))


def optimal_aucs(
    cohort: pd.DataFrame, eval_df: pd.DataFrame | None = None
) -> np.ndarray:
    """Return ROC and PR AUC of the cohort's optimal regression on ``eval_df`` (default: cohort)."""
    eval_df = cohort if eval_df is None else eval_df
    return np.array(
        areas(
            LogisticProblem(cohort, MODEL_INPUTS).best_margins(eval_df), eval_df.label
        )
    )


def aucs_by_model_kind(run: Run) -> list[np.ndarray]:
    aucs = run.rows.set_index("model_kind")[["area_under_roc", "area_under_pr"]]
    assert len(aucs) == 2 and ((aucs >= 0) & (aucs <= 1)).all(axis=None)
    return [aucs.loc[kind].to_numpy() for kind in ("logistic", "forest")]


def assert_optimal_fit(fit: pd.DataFrame, problem: LogisticProblem) -> None:
    assert list(fit.feats) == problem.inputs
    assert set(fit.n_rows) == {len(problem.labels)}
    [intercept], [objective] = fit.intercept.unique(), fit.objective.unique()
    assert objective == pytest.approx(
        problem.objective(intercept, fit.coef.to_numpy()), rel=1e-9
    )
    assert objective == pytest.approx(problem.least_objective(), rel=TOLERANCE)
    assert (fit.coef[problem.lows == problem.highs] == 0).all()


@parametrize_runs("cross_validated_tuning", on=("learnable",))
def test_tuning_selects_penalty_with_best_validation_auc(run):
    cohort = run.stated("training_cohort")
    cv_results = run.rows
    grid = [
        (strength, l1_ratio)
        for strength in (0.001, 0.01, 0.1)
        for l1_ratio in (0.3, 0.7)
    ]
    assert list(zip(cv_results.strength, cv_results.l1_share)) == grid
    assert list(cv_results.setting[cv_results.is_best]) == [
        cv_results.mean_roc.idxmax() + 1
    ]
    for penalty, mean_roc in zip(grid, cv_results.mean_roc):
        train_auc, _ = areas(
            LogisticProblem(cohort, MODEL_INPUTS, *penalty).best_margins(cohort),
            cohort.label,
        )
        assert mean_roc == pytest.approx(
            train_auc, abs=0.005 + 2 / math.sqrt(len(cohort))
        )


@parametrize_runs("retrain_job", on=("larger", "learnable"))
def test_retrain_fits_on_one_percent_sample_of_window(run):
    cohort = run.stated("training_cohort")
    first_row = run.rows.iloc[0]
    cohort_size = len(cohort)
    sample_size = first_row.n_train + first_row.n_holdout
    assert list(run.rows.feats) == list(MODEL_INPUTS)
    assert sample_size == pytest.approx(
        cohort_size / 100, abs=0.5 * math.sqrt(cohort_size)
    )
    assert first_row.n_train / sample_size == pytest.approx(
        0.7, abs=2 / math.sqrt(sample_size)
    )
    assert first_row.area_under_roc > 0.5
    unscaled_coefs = (
        (run.rows.coef / (run.rows.max_value - run.rows.min_value)).fillna(0).to_numpy()
    )
    roc_auc, _ = areas(
        (cohort[list(MODEL_INPUTS)].to_numpy(float) * unscaled_coefs).sum(axis=1),
        cohort.label,
    )
    assert roc_auc >= optimal_aucs(cohort)[0] - 0.01 - 3 / math.sqrt(first_row.n_train)


@parametrize_runs("retrain_then_score", "forest_retrain_then_score", on=("learnable",))
def test_scoring_after_retrain_uses_new_model(run):
    passthrough_cols = [
        name
        for name in run.table.column_names
        if "prob" not in name and "pred" not in name
    ]
    old_model_scores = stated(run.folder, "daily_scoring_job")
    assert_same_rows(
        run.table.select(passthrough_cols), old_model_scores.select(passthrough_cols)
    )
    scoring_df = run.stated("prepared_rows").query(
        "ds == '2024-03-02' and sends_30d > 0"
    )
    scoring_df = scoring_df.merge(
        run.stated("eligible_users"), left_on="user_uuid", right_on="consumer_id"
    )
    cohort = run.stated("training_cohort")
    optimal_probs = sigmoid(
        LogisticProblem(cohort, MODEL_INPUTS).best_margins(scoring_df)
    )
    sort_cols = ["user_uuid", "positive_probability"]
    expected = (
        scoring_df.assign(positive_probability=optimal_probs)
        .sort_values(sort_cols)
        .positive_probability
    )
    actual = run.rows.sort_values(sort_cols).positive_probability
    tolerance = 0.09 + 7 / math.sqrt(len(cohort)) if "forest" in run.query else 0.02
    assert 0 < np.abs(actual.to_numpy() - expected.to_numpy()).mean() < tolerance


@parametrize_runs("retrain_then_score", "forest_retrain_then_score", on=("one_label",))
def test_scoring_after_failed_retrain_uses_old_model(run):
    assert_same_rows(run.table, stated(run.folder, "daily_scoring_job"))


@parametrize_runs("model_roundtrip", on=("awkward",))
def test_imported_model_matches_spark_ml_scores(run):
    actual = run.rows.positive_probability
    np.testing.assert_allclose(
        run.rows.imported_probability, actual, rtol=0, atol=1e-12
    )
    valid_df = run.stated("prepared_rows").query("valid_day")
    optimal_probs = sigmoid(
        LogisticProblem(run.stated("training_cohort"), MODEL_INPUTS).best_margins(
            valid_df
        )
    )
    np.testing.assert_allclose(np.sort(actual), np.sort(optimal_probs), atol=0.01)


@parametrize_runs("retrain_model_export")
def test_exported_model_matches_live_model_scores(run):
    scores = run.rows
    cohort = run.stated("training_cohort")
    np.testing.assert_allclose(
        scores.export_probability, scores.live_probability, rtol=0, atol=1e-12
    )
    assert (scores.prediction == (scores.export_probability > 0.5)).all()
    optimal_probs = sigmoid(
        LogisticProblem(cohort, MODEL_INPUTS).best_margins(run.stated("clean_features"))
    )
    mean_abs_error = np.abs(
        np.sort(scores.live_probability) - np.sort(optimal_probs)
    ).mean()
    assert mean_abs_error <= 0.005 + 6 / math.sqrt(len(cohort))


def test_forest_is_independent_of_partitioning_and_scores_without_shuffle(
    spark, folders
):
    cohort = scratch.stage(training_cohort(spark, folders["awkward"]))
    baseline_scores, repartitioned_scores = (
        fit_forest(TrainingSet.of(df), RUN_DATE, trees=5).with_probability(cohort)
        for df in (cohort, cohort.repartition(3, "ds"))
    )
    assert_same_rows(baseline_scores, repartitioned_scores)
    assert "Exchange" not in get_physical_plan(baseline_scores)


@parametrize_runs("random_forest_holdout")
def test_forest_generalizes_to_holdout(spark, run):
    scores = run.rows
    common_cols = ["user_uuid", "ds", "label"]
    assert_same_rows(
        run.table.select(common_cols),
        stated(run.folder, "training_cohort").select(common_cols),
    )
    assert scores.positive_probability.between(0, 1).all()
    assert (scores.prediction == (scores.positive_probability > 0.5)).all()
    holdout = scores[scores.subset == "holdout"]
    train = scores[scores.subset == "train"]
    holdout_auc, train_auc = (
        areas(df.positive_probability, df.label)[0] for df in (holdout, train)
    )
    assert 0.65 < holdout_auc < train_auc
    tolerance = 2 / math.sqrt(len(holdout))
    split_df = train_holdout_split(spark, run.folder).toPandas()
    assert (
        holdout_auc
        >= optimal_aucs(split_df, split_df[split_df.subset == "holdout"])[0]
        - 0.02
        - tolerance
    )
    assert holdout.positive_probability.mean() == pytest.approx(
        holdout.label.mean(), abs=tolerance
    )


@parametrize_runs("forest_vs_logistic", on=("awkward",))
def test_forest_and_logistic_are_evaluated_on_same_holdout(run):
    metrics = run.rows
    assert sorted(metrics.model_kind) == ["forest", "logistic"]
    assert metrics.n_holdout.nunique() == 1
    assert {*metrics.n_rows, *(metrics.n_train + metrics.n_holdout)} == {
        len(run.stated("training_cohort"))
    }
    assert metrics.area_under_roc.between(0.6, 0.9).all()
    (logistic_aucs, forest_aucs), tolerance = aucs_by_model_kind(
        run
    ), 0.01 + 3 / math.sqrt(metrics.n_holdout[0])
    np.testing.assert_allclose(
        logistic_aucs, optimal_aucs(run.stated("training_cohort")), atol=tolerance
    )
    assert (forest_aucs >= logistic_aucs - 0.02 - tolerance).all()


@parametrize_runs("forest_vs_logistic_by_user")
def test_train_and_holdout_users_are_disjoint(run):
    cohort = run.stated("training_cohort")
    [counts] = run.rows.filter(like="n_").drop_duplicates().itertuples()
    assert counts.n_train + counts.n_holdout == counts.n_rows == len(cohort)
    n_users = cohort.user_uuid.nunique()
    n_holdout_users = counts.n_holdout_users
    assert counts.n_train_users + n_holdout_users == counts.n_users == n_users
    assert counts.n_train_users / n_users == pytest.approx(
        0.7, abs=3 / math.sqrt(n_users)
    )
    (logistic_aucs, forest_aucs), tolerance = (
        aucs_by_model_kind(run),
        0.01 + 1 / math.sqrt(n_holdout_users) + 10 / n_holdout_users,
    )
    np.testing.assert_allclose(logistic_aucs, optimal_aucs(cohort), atol=tolerance)
    np.testing.assert_allclose(
        forest_aucs, logistic_aucs, atol=0.03 + 10 / n_holdout_users
    )


@parametrize_runs("forest_feature_importance", on=("awkward",))
def test_forest_ranks_predictive_feature_first(run):
    importances = run.rows.sort_values("importance_rank")
    assert sorted(importances.feats) == sorted(MODEL_INPUTS)
    assert importances.feats.iloc[0] == "page_views_7d"
    assert importances.importance.is_monotonic_decreasing
    assert importances.cumulative_importance.iloc[-1] == pytest.approx(1)


@parametrize_runs("gross_profit_model_choice", on=("awkward",))
def test_selects_model_with_higher_out_of_time_profit(run):
    labelled_df = load_labelled_rows(run)
    eval_df = labelled_df.query(
        "valid_day and '2024-02-17' <= ds <= '2024-02-24' and sends_30d > 0"
    )
    eval_df = eval_df.merge(
        run.stated("eligible_users"), left_on="user_uuid", right_on="consumer_id"
    )
    no_cutoff_df = run.rows.query("cutoff == 0")
    assert list(no_cutoff_df.n_mailed) == [len(eval_df)] * 2
    assert list(no_cutoff_df.n_returned) == [eval_df.label.sum()] * 2
    np.testing.assert_allclose(
        no_cutoff_df.gross_profit, (eval_df.label * eval_df.total_gp_30d).sum() * 7 / 30
    )
    worse, better = run.rows.query("cutoff == 5").sort_values("net_profit").itertuples()
    assert better.is_chosen and not worse.is_chosen
    assert better.n_returned / better.n_mailed > eval_df.label.mean()
