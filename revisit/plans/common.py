"""Shared helpers for the named queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from revisit.jobs.steps import StepFailed, log
from revisit.models.training import MissingLabelError
from revisit.operators import eligibility, scoring
from revisit.sources import scratch
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse

# Default run date for queries.
RUN_DATE = date(2024, 3, 4)


def create_temp_outputs(spark: SparkSession) -> Outputs:
    """Create empty outputs that last for the lifetime of the Spark application."""
    return Outputs(spark, scratch.new_folder(spark).uri)


def outputs_with_live_model(warehouse: Warehouse) -> Outputs:
    """Create temporary outputs and publish the latest saved model, if any, as the live model."""
    outputs = create_temp_outputs(warehouse.spark)
    for model in warehouse.saved_models()[-1:]:
        outputs.models.publish(model)
    return outputs


def live_scores(warehouse: Warehouse, day_filter: Column | None = None) -> DataFrame:
    """Score the current audience with the live model on valid days, applying any ``day_filter``.

    Filter here rather than on the result: predicates cannot be pushed down through a salted join.
    """
    features_df = (
        warehouse.features()
        if day_filter is None
        else warehouse.features().filter(day_filter)
    )
    audience = eligibility.audience(warehouse.dimensions())
    return scoring.score(features_df, audience, warehouse.live_model())


@contextmanager
def unless_one_label() -> Iterator[None]:
    """Exit the block early if the training data lacks a label class. Other errors propagate."""
    try:
        yield
    except MissingLabelError as error:
        log.warning("no model was fitted: %s", error)
    except StepFailed as failure:
        if not isinstance(failure.__cause__, MissingLabelError):
            raise
