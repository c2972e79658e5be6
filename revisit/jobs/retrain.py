"""Retrain the model and publish it as the live model."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from revisit.columns import MODEL_INPUTS, LABEL
from revisit.jobs.model_release import publish_model
from revisit.jobs.steps import log, step
from revisit.models.forest import FOREST, Model, fit_forest
from revisit.models.linear import LOGISTIC
from revisit.models.logistic import MAX_ITERATIONS, Fit, Penalty, fit_logistic
from revisit.models.spark_ml import as_pipeline_model
from revisit.models.training import TrainingSet
from revisit.models.validation import Evaluation, cross_validate, evaluate
from revisit.operators import sampling
from revisit.operators.cohorts import is_training_day, get_training_rows, was_mailed
from revisit.sources import schemas, scratch
from revisit.sources.local import create_local_df
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse

MODEL_TYPES = (LOGISTIC, FOREST)

PENALTY_GRID = tuple(
    Penalty(strength, l1_ratio)
    for strength in (0.001, 0.01, 0.1)
    for l1_ratio in (0.3, 0.7)
)


@dataclass(frozen=True)
class RetrainResult:
    model: Model
    n_train: int
    holdout: Evaluation

    def metrics(self) -> dict:
        """Return this run's record for the metrics table."""
        return {
            "retrain_date": self.model.retrain_date,
            "n_train": self.n_train,
            "n_holdout": self.holdout.n_rows,
            "area_under_roc": self.holdout.area_under_roc,
            "area_under_pr": self.holdout.area_under_pr,
        }


@dataclass(frozen=True)
class TuningResult:
    """The mean ROC AUC for each penalty, and the model refit on all rows with the best penalty."""

    mean_roc: dict[Penalty, float]
    fit: Fit


def retrain(
    warehouse: Warehouse,
    outputs: Outputs,
    run_date: date,
    sample_rate: float = sampling.SAMPLE_RATE,
    penalty: Penalty = Penalty(),
    min_sends: int | None = None,
    max_iterations: int = MAX_ITERATIONS,
    kind: str = LOGISTIC,
) -> RetrainResult:
    """Train on 70% of a sample of the training window, evaluate on the rest, and publish.

    Nothing is published until training and evaluation succeed, so a failure in either leaves the
    old model live. ``min_sends`` restricts training to users sent more than that many emails.
    ``kind`` is one of ``MODEL_TYPES``. ``penalty`` and ``max_iterations`` apply only to logistic
    regression, which is also exported as a Spark ML pipeline.
    """
    if kind not in MODEL_TYPES:
        raise ValueError(
            f"the kind of model must be one of {MODEL_TYPES}, not {kind!r}"
        )
    with scratch.scope(warehouse.spark):
        with step("read the training window"):
            features = warehouse.checked_features(is_training_day(run_date))
            if min_sends is not None:
                features = features.filter(was_mailed(min_sends))
            sampled_df = sampling.sample(
                get_training_rows(features, run_date), sample_rate
            )
            if sample_rate < 1:
                # Sampling leaves small partitions, which every training iteration would scan.
                sampled_df = sampled_df.hint("rebalance")
            staged_df = scratch.stage(
                sampling.with_subset(sampled_df).select("subset", LABEL, *MODEL_INPUTS)
            )
            train_df, holdout_df = sampling.split_train_holdout(staged_df)
        with step("fit the model"):
            training_set = TrainingSet.of(train_df)
            if kind == FOREST:
                model, pipeline_model = fit_forest(training_set, run_date), None
            else:
                fit = fit_logistic(training_set, run_date, penalty, max_iterations)
                model, pipeline_model = fit.model, as_pipeline_model(
                    warehouse.spark, fit
                )
        with step("evaluate the holdout"):
            result = RetrainResult(
                model, training_set.n_rows, evaluate(model, holdout_df)
            )
    publish_model(outputs, model, pipeline_model)
    with step("publish the metrics"):
        metrics_df = create_local_df(outputs.spark, [result.metrics()], schemas.METRICS)
        outputs.metrics.overwrite(metrics_df, [run_date.isoformat()])
    log.info("retrained: %s", result.metrics())
    return result


def tune(
    warehouse: Warehouse,
    outputs: Outputs,
    run_date: date,
    penalties: Sequence[Penalty] = PENALTY_GRID,
) -> TuningResult:
    """Select a penalty by cross-validation (the first if tied), refit on all rows and publish."""
    with step("read the training window"):
        labelled_df = get_training_rows(
            warehouse.checked_features(is_training_day(run_date)), run_date
        )
    with step("cross-validate"), scratch.scope(warehouse.spark):
        mean_roc = dict(
            zip(penalties, cross_validate(labelled_df, run_date, penalties))
        )
    with step("fit the model"):
        fit = fit_logistic(
            TrainingSet.of(labelled_df), run_date, max(penalties, key=mean_roc.get)
        )
    publish_model(outputs, fit.model, as_pipeline_model(warehouse.spark, fit))
    return TuningResult(mean_roc, fit)
