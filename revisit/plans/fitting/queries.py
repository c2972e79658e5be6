"""Queries that fit and compare models. Results are empty if the training data lacks a class."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY, MODEL_INPUTS, LABEL, PROBABILITY, USER
from revisit.models.comparison import MailingPolicy, CandidateModels
from revisit.models.forest import fit_forest
from revisit.models.training import TrainingSet
from revisit.operators import eligibility, sampling
from revisit.operators.cohorts import get_labelled_rows, get_training_rows, was_mailed
from revisit.operators.scoring import with_prediction
from revisit.plans.common import RUN_DATE, unless_one_label
from revisit.plans.features.queries import train_holdout_split, training_cohort
from revisit.sources.local import create_local_df
from revisit.sources.schemas import select_schema_columns
from revisit.sources.warehouse import Warehouse

PATH_STRENGTHS = (0.001, 0.003, 0.01, 0.03, 0.1)

# Backtest retrain dates, in days before the run date.
BACKTEST_AGES = (17, 12, 7)

# A model of this age has eight scored days with complete outcomes to evaluate on.
TRIAL_AGE = timedelta(days=14)

_FIT_SCHEMA = {
    "feats": "string",
    "min_value": "double",
    "max_value": "double",
    "coef": "double",
    "intercept": "double",
    "n_rows": "bigint",
    "n_positive": "bigint",
    "objective": "double",
}

_REGULARIZATION_PATH_SCHEMA = {
    "path_step": "int",
    "strength": "double",
    "feats": "string",
    "coef": "double",
    "intercept": "double",
    "objective": "double",
    "n_rows": "bigint",
    "n_nonzero": "int",
}

_BACKTEST_SCHEMA = {
    "run_date": "date",
    "n_train": "bigint",
    "n_test": "bigint",
    "objective": "double",
    "area_under_roc": "double",
    "area_under_pr": "double",
}

_FOREST_SCORES_SCHEMA = {
    USER: "string",
    DAY: "string",
    LABEL: "int",
    "subset": "string",
    PROBABILITY: "double",
    "prediction": "double",
}

_COMPARISON_SCHEMA = {
    "model_kind": "string",
    "n_rows": "bigint",
    "n_train": "bigint",
    "n_holdout": "bigint",
    "area_under_roc": "double",
    "area_under_pr": "double",
}

_IMPORTANCE_SCHEMA = {
    "feats": "string",
    "importance": "double",
    "importance_rank": "int",
    "cumulative_importance": "double",
    "n_train": "bigint",
}

_PROFIT_SCHEMA = {
    "model_kind": "string",
    "cutoff": "int",
    "n_mailed": "bigint",
    "n_returned": "bigint",
    "gross_profit": "double",
    "net_profit": "double",
    "is_chosen": "boolean",
}


def random_forest_holdout(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a random forest on the training rows, then score both training and holdout rows."""
    split_df = train_holdout_split(spark, data_dir, run_date)
    train_df, _ = sampling.split_train_holdout(split_df)
    with unless_one_label():
        scored_df = fit_forest(TrainingSet.of(train_df), run_date).with_probability(
            split_df
        )
        return select_schema_columns(with_prediction(scored_df), _FOREST_SCORES_SCHEMA)
    return create_local_df(spark, [], _FOREST_SCORES_SCHEMA)


def forest_vs_logistic(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare random forest and logistic regression on the same 70/30 train/holdout split.

    A user's adjacent days can fall in both subsets. This leakage favours the forest, which can
    memorise users. ``forest_vs_logistic_by_user`` avoids it by splitting on user.
    """
    return _compare_models(train_holdout_split(spark, data_dir, run_date), run_date)


def forest_vs_logistic_by_user(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit both model types on 70% of users and evaluate them on the held-out users."""
    split_df = sampling.with_subset(training_cohort(spark, data_dir, run_date), by=USER)
    user_counts = Counter(
        dict(split_df.groupBy("subset").agg(F.count_distinct(USER)).collect())
    )
    return _compare_models(split_df, run_date).selectExpr(
        "model_kind",
        "n_rows",
        "n_train",
        "n_holdout",
        f"{user_counts.total()}L AS n_users",
        f"{user_counts[sampling.TRAIN]}L AS n_train_users",
        f"{user_counts[sampling.HOLDOUT]}L AS n_holdout_users",
        "area_under_roc",
        "area_under_pr",
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank features by random forest importance, analogous to the coefficient table."""
    train_df, _ = sampling.split_train_holdout(
        train_holdout_split(spark, data_dir, run_date)
    )
    training_set = TrainingSet.of(train_df)
    records = []
    with unless_one_label():
        records = fit_forest(training_set, run_date).importance_records()
    records_with_count = (
        record | {"n_train": training_set.n_rows} for record in records
    )
    return create_local_df(spark, records_with_count, _IMPORTANCE_SCHEMA)


def gross_profit_model_choice(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    policy: MailingPolicy = MailingPolicy(),
) -> DataFrame:
    """Select the model type whose scores would have produced the higher mailing profit.

    Both models are trained as of two weeks ago and evaluated on eligible users since then.
    """
    warehouse = Warehouse(spark, data_dir)
    features_df = warehouse.features()
    train_date = run_date - TRIAL_AGE
    eval_df = features_df.filter(
        was_mailed() & (F.col(DAY) >= schedule.scoring_day(train_date))
    )
    with unless_one_label():
        candidates = CandidateModels.fit(
            TrainingSet.of(get_training_rows(features_df, train_date)), train_date
        )
        audience = eligibility.audience(warehouse.dimensions())
        return candidates.profits(
            get_labelled_rows(eval_df, run_date), audience, policy
        )
    return create_local_df(spark, [], _PROFIT_SCHEMA)


def _compare_models(split_df: DataFrame, run_date: date) -> DataFrame:
    train_df, holdout_df = sampling.split_train_holdout(split_df)
    training_set = TrainingSet.of(train_df)
    with unless_one_label():
        auc_df = (
            CandidateModels.fit(training_set, run_date)
            .areas(holdout_df)
            .filter("area_under_roc IS NOT NULL")
        )
        n_train = F.lit(training_set.n_rows).cast("long")
        n_holdout = F.col("n_rows")
        count_columns = {
            "n_train": n_train,
            "n_holdout": n_holdout,
            "n_rows": n_train + n_holdout,
        }
        return select_schema_columns(
            auc_df.withColumns(count_columns), _COMPARISON_SCHEMA
        )
    return create_local_df(split_df.sparkSession, [], _COMPARISON_SCHEMA)
