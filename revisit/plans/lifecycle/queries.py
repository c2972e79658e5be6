"""Queries that retrain, publish and roll back models."""

from dataclasses import asdict
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit.columns import DAY, DECILE, PROBABILITY, USER
from revisit.functions.numeric import sigmoid
from revisit.jobs import model_release
from revisit.jobs.backfill import rebuild_history
from revisit.jobs.daily_scoring import score_day
from revisit.jobs.retrain import retrain, tune
from revisit.jobs.rollback import roll_back
from revisit.models import spark_ml
from revisit.models.forest import FOREST
from revisit.models.linear import LOGISTIC, MARGIN
from revisit.models.training import TrainingSet
from revisit.operators.cleaning import clean
from revisit.operators.cohorts import filter_valid_days, get_training_rows
from revisit.operators.scoring import with_prediction
from revisit.plans.common import (
    RUN_DATE,
    outputs_with_live_model,
    create_temp_outputs,
    unless_one_label,
)
from revisit.reports.explanation import rank_coefficients
from revisit.reports.performance import validate_stored_models
from revisit.sources.local import create_local_df
from revisit.sources.warehouse import Warehouse

_RETRAIN_SCHEMA = {
    "feats": "string",
    "coef": "double",
    "abs_coef": "double",
    "retrain_date": "date",
    "min_value": "double",
    "max_value": "double",
    "intercept": "double",
    "n_train": "bigint",
    "n_holdout": "bigint",
    "area_under_roc": "double",
    "area_under_pr": "double",
}

_TUNING_SCHEMA = {
    "setting": "int",
    "strength": "double",
    "l1_share": "double",
    "n_rows": "bigint",
    "mean_roc": "double",
    "is_best": "boolean",
}

_ROUNDTRIP_SCHEMA = {
    USER: "string",
    DAY: "string",
    PROBABILITY: "double",
    "imported_probability": "double",
}

_EXPORT_SCHEMA = {
    USER: "string",
    DAY: "string",
    "live_probability": "double",
    "export_probability": "double",
    "prediction": "double",
}


def retrain_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Retrain on a 1% sample, replace the live model, and return its weights and holdout AUCs."""
    warehouse = Warehouse(spark, data_dir)
    records = []
    with unless_one_label():
        outputs = outputs_with_live_model(warehouse)
        metrics = retrain(warehouse, outputs, run_date).metrics()
        records = [record | metrics for record in outputs.models.live().input_records()]
    return create_local_df(spark, records, _RETRAIN_SCHEMA)


def retrain_then_score(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Retrain without sampling, then score the scheduled day with whichever model is live."""
    return _retrain_then_score(Warehouse(spark, data_dir), run_date, LOGISTIC)


def forest_retrain_then_score(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train and deploy a random forest, then reload it to publish the scheduled day's deciles."""
    return _retrain_then_score(Warehouse(spark, data_dir), run_date, FOREST)


def retrain_model_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Retrain, then score every row with both the live model and its Spark ML export."""
    warehouse = Warehouse(spark, data_dir)
    with unless_one_label():
        outputs = outputs_with_live_model(warehouse)
        retrain(warehouse, outputs, run_date, sample_rate=1)
        exported_model = PipelineModel.load(outputs.models.export_path())
        scored_df = outputs.models.live().with_margin(clean(warehouse.features()))
        scored_df = with_prediction(
            spark_ml.with_probability(scored_df, exported_model)
        )
        return scored_df.select(
            USER, DAY, sigmoid(MARGIN), PROBABILITY, "prediction"
        ).toDF(*_EXPORT_SCHEMA)
    return create_local_df(spark, [], _EXPORT_SCHEMA)


def cross_validated_tuning(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cross-validate six penalties on three folds, save the best model and return mean ROC AUCs."""
    records = []
    with unless_one_label():
        tuning_result = tune(
            Warehouse(spark, data_dir), create_temp_outputs(spark), run_date
        )
        records = [
            {
                "setting": setting,
                **asdict(penalty),
                "n_rows": tuning_result.fit.n_rows,
                "mean_roc": mean_roc,
                "is_best": penalty == tuning_result.fit.penalty,
            }
            for setting, (penalty, mean_roc) in enumerate(
                tuning_result.mean_roc.items(), start=1
            )
        ]
    return create_local_df(spark, records, _TUNING_SCHEMA)


def model_archive_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved models in order, then score all rows with every stored copy."""
    warehouse = Warehouse(spark, data_dir)
    outputs = create_temp_outputs(spark)
    model_release.import_saved_models(warehouse, outputs)
    return validate_stored_models(clean(warehouse.features()), outputs.models)


def model_roundtrip(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit, save and load a model in native Spark ML format, then import it as the live model.

    Both versions score every row with a valid day, to show that importing preserves the scores.
    """
    features_df = Warehouse(spark, data_dir).features()
    outputs = create_temp_outputs(spark)
    path = f"{outputs.folder}/spark_ml_model"
    with unless_one_label():
        spark_ml.fit_pipeline(
            TrainingSet.of(get_training_rows(features_df, run_date))
        ).save(path)
        model_release.import_spark_ml_model(outputs, path, run_date)
        scored_df = outputs.models.live().with_margin(
            clean(filter_valid_days(features_df))
        )
        scored_df = spark_ml.with_probability(scored_df, PipelineModel.load(path))
        return scored_df.select(
            USER, DAY, PROBABILITY, sigmoid(MARGIN).alias("imported_probability")
        )
    return create_local_df(spark, [], _ROUNDTRIP_SCHEMA)


def model_rollback_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the score history, roll back the latest model, and summarise the resulting table."""
    warehouse = Warehouse(spark, data_dir)
    outputs = create_temp_outputs(spark)
    retrain_dates = model_release.import_saved_models(warehouse, outputs)
    rebuild_history(warehouse, outputs, warehouse.saved_models())
    rewritten_days = (
        roll_back(warehouse, outputs, retrain_dates[-1]) if retrain_dates else []
    )
    return (
        outputs.score_history.read()
        .groupBy(DAY, DECILE, "retrain_date")
        .agg(
            F.col(DAY).isin(rewritten_days).alias("rewritten"),
            F.count("*").alias("n_rows"),
            F.avg(PROBABILITY).alias("mean_probability"),
        )
    )


def coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and rank each saved model's coefficients, comparing with the previous retrain."""
    outputs = create_temp_outputs(spark)
    model_release.publish_coefficients(
        outputs, Warehouse(spark, data_dir).read("saved_models")
    )
    return rank_coefficients(outputs.coefficients.read())


def _retrain_then_score(
    warehouse: Warehouse, run_date: date, model_kind: str
) -> DataFrame:
    outputs = outputs_with_live_model(warehouse)
    with unless_one_label():
        retrain(warehouse, outputs, run_date, sample_rate=1, kind=model_kind)
    return outputs.scores.read([score_day(warehouse, outputs, run_date).ds])
