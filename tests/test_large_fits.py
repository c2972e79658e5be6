"""Tests for model fitting when the training set is too large for a single task."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from revisit import settings
from revisit.columns import MODEL_INPUTS
from revisit.models import spark_ml
from revisit.models.training import TrainingSet
from revisit.sources import scratch
from tests.brute_force import LogisticProblem, sigmoid
from tests.tables import RUN_DATE

FIT_ROWS = 100


@pytest.fixture(scope="module")
def table() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.exponential(size=(600, len(MODEL_INPUTS))), columns=MODEL_INPUTS
    )
    label = rng.random(len(pdf)) < sigmoid(pdf.page_views_7d - pdf.opens_30d)
    return pdf.assign(
        label=label.astype("int32"), unsubs_180d=3.0, clicks_30d=pdf.opens_30d
    )


@pytest.fixture(scope="module")
def training(spark, table) -> TrainingSet:
    """Return a single-partition training set that exceeds its session's per-task row limit."""
    session = spark.newSession()
    session.conf.set(settings.FIT_ROWS, FIT_ROWS)
    return TrainingSet.of(scratch.stage(session.createDataFrame(table).coalesce(1)))


@pytest.fixture
def solver_tasks(training, monkeypatch) -> list[list[int]]:
    """Record the row count of each input partition for every run of Spark's solver."""
    original_fit = LogisticRegression._fit
    sizes_per_fit = []

    def spy_fit(estimator, df):
        if df.sparkSession.conf.get(settings.FIT_ROWS, None) == str(FIT_ROWS):
            sizes_per_fit.append(
                [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
            )
        return original_fit(estimator, df)

    monkeypatch.setattr(LogisticRegression, "_fit", spy_fit)
    return sizes_per_fit


@pytest.mark.parametrize(
    "fit",
    [
        lambda training: spark_ml.as_linear_model(
            spark_ml.fit_pipeline(training), RUN_DATE
        ),
    ],
)
def test_solver_receives_all_rows_in_bounded_partitions(
    table, training, solver_tasks, fit
):
    model = fit(training)
    problem = LogisticProblem(table, MODEL_INPUTS)
    [partition_sizes] = solver_tasks
    assert sum(partition_sizes) == len(table) and max(partition_sizes) < 1.5 * FIT_ROWS
    objective = problem.objective(model.intercept, np.array(model.coefs))
    assert objective == pytest.approx(problem.least_objective(), rel=1e-5)
