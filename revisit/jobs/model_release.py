"""Publish a trained or imported model and its coefficients."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from revisit.jobs.steps import step
from revisit.models.forest import Model
from revisit.models.linear import LinearModel
from revisit.models.spark_ml import as_linear_model
from revisit.sources import schemas
from revisit.sources.local import create_local_df
from revisit.sources.outputs import Outputs
from revisit.sources.warehouse import Warehouse


def publish_model(
    outputs: Outputs, model: Model, pipeline_model: PipelineModel | None = None
) -> None:
    """Publish ``model`` as the live model, archiving the previous one, and write its coefficients.

    A forest has no coefficients, so publishing one clears any left by a retrain on the same date.
    """
    with step("save the model"):
        outputs.models.publish(model, pipeline_model)
    with step("publish the coefficients"):
        records = model.input_records() if isinstance(model, LinearModel) else []
        coefficients_df = create_local_df(
            outputs.spark, records, schemas.COEFFICIENTS
        ).coalesce(1)
        outputs.coefficients.overwrite(
            coefficients_df, [model.retrain_date.isoformat()]
        )


def publish_coefficients(outputs: Outputs, saved_models: DataFrame) -> None:
    """Overwrite only the given models' partitions of the coefficient table."""
    dates = [
        row.retrain_date.isoformat()
        for row in saved_models.select("retrain_date").collect()
    ]
    explode_sql = "inline(arrays_zip(feats, coefs)) AS (feats, coef)"
    coefficients_df = saved_models.selectExpr("retrain_date", explode_sql).selectExpr(
        "*", "abs(coef) AS abs_coef"
    )
    outputs.coefficients.overwrite(coefficients_df, dates)


def import_saved_models(warehouse: Warehouse, outputs: Outputs) -> list[date]:
    """Publish saved models newer than the latest stored one, oldest first, and return their dates.

    A rolled-back model remains stored, so rerunning the import does not restore it.
    """
    with step("read the saved models"):
        stored_dates = (
            model.retrain_date for model in outputs.models.models().values()
        )
        latest_date = max(stored_dates, default=date.min)
        models = [
            model
            for model in warehouse.saved_models()
            if model.retrain_date > latest_date
        ]
    with step("save the models"):
        for model in models:
            outputs.models.publish(model)
    return [model.retrain_date for model in models]


def import_spark_ml_model(outputs: Outputs, path: str, retrain_date: date) -> None:
    """Load a saved Spark ML model and publish it under ``retrain_date``."""
    with step("load the Spark ML model"):
        model = as_linear_model(PipelineModel.load(path), retrain_date)
    publish_model(outputs, model)
