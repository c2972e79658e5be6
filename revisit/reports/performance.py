"""Metrics for saved models. ``labelled_df`` comes from ``operators.cohorts.get_labelled_rows``."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit.columns import DAY, LABEL, PROBABILITY, SEGMENT, USER
from revisit.functions.days import day_as_date
from revisit.functions.numeric import log_loss, sigmoid
from revisit.models.linear import MARGIN, LinearModel, with_margins
from revisit.operators.areas import exact_areas
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import apply_cuts, decile_cuts
from revisit.operators.scoring import THRESHOLD, scorable_rows
from revisit.reports.deciles import mean, n_rows, total
from revisit.sources import scratch
from revisit.sources.local import create_local_df
from revisit.sources.model_store import LIVE_MODEL_NAME, ModelStore

CALIBRATION_BINS = 20

_STORED_MODELS_SCHEMA = {
    "model_index": "int",
    "model_name": "string",
    "retrain_date": "date",
    "is_live": "boolean",
}


def compute_auc_by_model(
    labelled_df: DataFrame,
    models: Sequence[LinearModel],
    auc_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = exact_areas,
) -> DataFrame:
    """Compute ROC AUC and PR AUC for each model, sharing scans across all models."""
    auc_df = auc_fn(with_margins(labelled_df, models), ["retrain_date"])
    records = [model.to_record() for model in models]
    models_df = create_local_df(
        labelled_df.sparkSession, records, {"retrain_date": "date"}
    )
    return models_df.join(auc_df, "retrain_date", "left").fillna(
        0, ["n_rows", "n_positive"]
    )


def compute_auc_by_day_and_segment(
    labelled_df: DataFrame, model: LinearModel
) -> DataFrame:
    """Compute ROC AUC and PR AUC for each day and for each segment."""
    slices = f"stack(2, 'ds', {DAY}, 'segment', {SEGMENT}) AS (slice_kind, slice_value)"
    margins = scratch.stage(
        model.with_margin(labelled_df).select(DAY, SEGMENT, LABEL, MARGIN)
    )
    return exact_areas(
        margins.selectExpr(slices, LABEL, MARGIN), ["slice_kind", "slice_value"]
    )


def threshold_curve(labelled_df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute TP and FP counts, precision, recall and FPR at each threshold from 0.001 to 0.999.

    Rows are binned by the highest threshold they exceed; a cumulative sum over those thousand
    bins gives the curve.
    """
    rounded = f"int(rint({PROBABILITY} * 1000))"
    threshold_sql = (
        f"{rounded} - int({PROBABILITY} <= {rounded} / 1000D) AS threshold_permille"
    )
    scored_df = model.with_probability(labelled_df)
    scored_df = scored_df.selectExpr(
        threshold_sql, f"{LABEL} AS pos", f"1 - {LABEL} AS neg"
    )
    thresholds = labelled_df.sparkSession.range(1, 1000, numPartitions=1)
    desc_window = "OVER (ORDER BY threshold_permille DESC)"
    return (
        scored_df.union(thresholds.selectExpr("int(id)", "0", "0"))
        .groupBy("threshold_permille")
        .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        .selectExpr(
            "*", f"sum(pos) {desc_window} AS hits", f"sum(neg) {desc_window} AS misses"
        )
        .selectExpr(
            "threshold_permille",
            "hits AS true_positives",
            "misses AS false_positives",
            "try_divide(hits, hits + misses) AS precision_rate",
            "try_divide(hits, sum(pos) OVER ()) AS recall_rate",
            "try_divide(misses, sum(neg) OVER ()) AS false_positive_rate",
        )
        .filter("threshold_permille BETWEEN 1 AND 999")
    )


def daily_confusion(labelled_df: DataFrame, models: Sequence[LinearModel]) -> DataFrame:
    """Compute model age, confusion matrix, log loss and Brier score per model and day."""
    scored_df = with_margins(labelled_df.withColumn("day", day_as_date()), models)
    label = F.col(LABEL)
    probability = F.col(PROBABILITY)
    predicted_positive = probability > THRESHOLD
    actual_positive = label == 1
    return (
        scored_df.withColumn(PROBABILITY, sigmoid(MARGIN))
        .groupBy("retrain_date", "day")
        .agg(
            F.col("day").cast("string").alias(DAY),
            F.datediff("day", "retrain_date").alias("age_days"),
            F.count_if(predicted_positive & actual_positive).alias("true_positives"),
            F.count_if(predicted_positive & ~actual_positive).alias("false_positives"),
            F.count_if(~predicted_positive & ~actual_positive).alias("true_negatives"),
            F.count_if(~predicted_positive & actual_positive).alias("false_negatives"),
            F.avg(log_loss(MARGIN, LABEL)).alias("log_loss"),
            F.avg((probability - label) * (probability - label)).alias("brier_score"),
        )
        .drop("day")
    )


def compute_calibration(
    labelled_df: DataFrame, model: LinearModel, num_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compare predicted and observed return rates in equal-width probability bins."""
    bin_number = F.expr(
        f"least({num_bins - 1}, int({PROBABILITY} * {num_bins})) AS probability_bin"
    )
    return (
        model.with_probability(labelled_df)
        .groupBy(bin_number)
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(LABEL).alias("n_positive"),
            F.avg(PROBABILITY).alias("mean_probability"),
            F.avg(LABEL).alias("observed_rate"),
        )
    )


def validate_stored_models(cleaned_df: DataFrame, store: ModelStore) -> DataFrame:
    """Smoke-test every stored model by loading it and scoring all rows."""
    models = store.models()
    summary_df = (
        with_margins(cleaned_df, list(models.values()))
        .withColumn(PROBABILITY, sigmoid(MARGIN))
        .groupBy("model_index")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(PROBABILITY) > THRESHOLD).alias("n_positive"),
            F.avg(PROBABILITY).alias("mean_probability"),
        )
    )
    records = (
        {
            "model_index": index,
            "model_name": name,
            "is_live": name == LIVE_MODEL_NAME,
            **model.to_record(),
        }
        for index, (name, model) in enumerate(models.items())
    )
    return (
        create_local_df(cleaned_df.sparkSession, records, _STORED_MODELS_SCHEMA)
        .join(summary_df, "model_index", "left")
        .fillna(0, ["n_rows", "n_positive"])
        .drop("model_index")
    )


def swap_matrix(
    features: DataFrame,
    audience: Lookup,
    old_model: LinearModel,
    new_model: LinearModel,
) -> DataFrame:
    """Summarize how deciles and predictions change if ``new_model`` replaces ``old_model``.

    Both probabilities stay on the same row and each model's cut points are applied to it. This
    avoids joining the rows, which have no unique key.
    """
    scorable_df = scorable_rows(features)
    margins = new_model.with_margin(old_model.with_margin(scorable_df, "old"), "new")
    scores = margins.select(
        USER, DAY, sigmoid("old").alias("old"), sigmoid("new").alias("new")
    )
    scores = scratch.stage(audience.attach(scores, keys_from=scorable_df).drop(USER))
    unpivoted_df = scores.selectExpr(
        "*", f"stack(2, 'old', old, 'new', new) AS (model, {PROBABILITY})"
    )
    cuts = decile_cuts(unpivoted_df, [DAY, "model"])
    for model in ("old", "new"):
        scores = scores.withColumn("model", F.lit(model))
        scores = apply_cuts(scores, cuts, value=model, into=f"{model}_decile").drop(
            "cuts"
        )
    return scores.groupBy("old_decile", "new_decile").agg(
        n_rows(),
        total(f"int((old > {THRESHOLD}D) != (new > {THRESHOLD}D))").alias(
            "n_prediction_changed"
        ),
        mean("old").alias("mean_old_probability"),
        mean("new").alias("mean_new_probability"),
    )
