"""Convert models to and from standard Spark ML pipelines for use with other tools."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import MinMaxScaler, MinMaxScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from revisit.columns import MODEL_INPUTS, LABEL, LEGACY_COLUMN_NAMES, PROBABILITY
from revisit.functions.fence import with_pushdown_barrier
from revisit.models.linear import LinearModel, ModelError
from revisit.models.logistic import Fit, Penalty, estimator
from revisit.models.scaling import Range
from revisit.models.training import TrainingSet
from revisit.sources.local import create_local_df

_STAGES = [VectorAssembler, MinMaxScalerModel, LogisticRegressionModel]


def fit_pipeline(training: TrainingSet, penalty: Penalty = Penalty()) -> PipelineModel:
    """Fit an assembler, scaler and regression pipeline equivalent to ``logistic.fit_logistic``."""
    training.require_both_labels()
    stages = [*_build_scaling_stages(MODEL_INPUTS), estimator(penalty)]
    return Pipeline(stages=stages).fit(
        training.in_bounded_tasks().rows.selectExpr(LABEL, *MODEL_INPUTS)
    )


def as_pipeline_model(spark: SparkSession, fit: Fit) -> PipelineModel:
    """Convert an existing fit to a pipeline, fitting the scaler on just a min row and a max row."""
    bounds = fit.model.bounds
    min_max_rows = [{r.name: r.low for r in bounds}, {r.name: r.high for r in bounds}]
    stages = [*_build_scaling_stages([r.name for r in bounds]), fit.regression]
    schema = {r.name: "double" for r in bounds}
    return Pipeline(stages=stages).fit(
        create_local_df(spark, min_max_rows, schema).coalesce(1)
    )


def _build_scaling_stages(
    feature_cols: Sequence[str],
) -> tuple[VectorAssembler, MinMaxScaler]:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="inputs")
    return assembler, MinMaxScaler(inputCol="inputs", outputCol="features")


def with_probability(
    cleaned_df: DataFrame, pipeline_model: PipelineModel, output_col: str = PROBABILITY
) -> DataFrame:
    """Add the probability of a visit, computed by the pipeline's own ``transform``."""
    probability = vector_to_array(pipeline_model.stages[-1].getProbabilityCol())[1]
    scored_df = with_pushdown_barrier(
        pipeline_model.transform(cleaned_df), output_col, probability
    )
    return scored_df.select(*cleaned_df.columns, output_col)


def as_linear_model(pipeline_model: PipelineModel, retrain_date: date) -> LinearModel:
    """Extract bounds and coefficients from a fitted pipeline, possibly saved by another program."""
    stage_types = [type(stage) for stage in pipeline_model.stages]
    if stage_types != _STAGES:
        raise ModelError(
            f"unexpected stages: {[stage_type.__name__ for stage_type in stage_types]}"
        )
    assembler, scaler, regression = pipeline_model.stages
    if (scaler.getMin(), scaler.getMax()) != (0, 1):
        raise ModelError("the inputs are not scaled to [0, 1]")
    names = [LEGACY_COLUMN_NAMES.get(name, name) for name in assembler.getInputCols()]
    mins = scaler.originalMin.toArray().tolist()
    maxs = scaler.originalMax.toArray().tolist()
    coefs = tuple(regression.coefficients.toArray().tolist())
    bounds = tuple(map(Range, names, mins, maxs))
    return LinearModel(retrain_date, regression.intercept, coefs, bounds)
