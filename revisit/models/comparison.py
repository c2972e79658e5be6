"""Compare the logistic regression and random forest on ranking quality and profit."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revisit.columns import COPIES, DAY, DECILE, LABEL, PROBABILITY, USER
from revisit.functions.numeric import sigmoid
from revisit.models.forest import FOREST, Forest, fit_forest
from revisit.models.linear import LOGISTIC, LinearModel
from revisit.models.logistic import fit_logistic
from revisit.models.training import TrainingSet, run_in_parallel
from revisit.operators.areas import exact_areas
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import sum_by_cutoff, with_deciles
from revisit.sources import scratch

# Fraction of a user's 30-day gross profit attributed to one week of activity.
_WEEK_TO_MONTH_RATIO = 7 / 30


@dataclass(frozen=True)
class MailingPolicy:
    """Mail the deciles at or above ``cutoff``, at ``cost`` per recipient per week."""

    cutoff: int = 5
    cost: float = 0.01


@dataclass(frozen=True)
class CandidateModels:
    """A logistic regression and a random forest fitted on the same training set."""

    logistic: LinearModel
    forest: Forest

    @classmethod
    def fit(cls, training: TrainingSet, retrain_date: date) -> CandidateModels:
        fit_tasks = [
            partial(fit_fn, training, retrain_date)
            for fit_fn in (fit_logistic, fit_forest)
        ]
        logistic_fit, forest = run_in_parallel(
            training.rows.sparkSession, call, fit_tasks
        )
        return cls(logistic_fit.model, forest)

    def areas(self, labelled_df: DataFrame) -> DataFrame:
        """Compute exact AUC metrics per ``model_kind`` on cleaned, labelled rows."""
        # Materialize the scores: tree traversal is far more expensive than reading them back.
        return exact_areas(
            scratch.stage(self._scores(labelled_df, LABEL)), ["model_kind"], "score"
        )

    def profits(
        self,
        labelled_df: DataFrame,
        audience: Lookup,
        policy: MailingPolicy = MailingPolicy(),
    ) -> DataFrame:
        """Estimate the profit of mailing each day's top deciles, per ``model_kind`` and ``cutoff``.

        Recipients who returned within the week contribute a week's share of their recent gross
        profit; the rest contribute nothing. All cost the same to mail. ``is_chosen`` marks the
        model with the higher net profit at the policy's cutoff; ties go to logistic regression.
        """
        scores_df = self._scores(labelled_df, USER, DAY, LABEL, "total_gp_30d")
        is_logistic = F.col("model_kind") == LOGISTIC
        probability = F.when(is_logistic, sigmoid("score")).otherwise(F.col("score"))
        scores_df = audience.attach(
            scores_df.withColumn(PROBABILITY, probability)
        ).drop(USER, "score")
        decile_totals_df = (
            with_deciles(scores_df, ["model_kind", DAY])
            .groupBy("model_kind", DECILE)
            .agg(
                F.expr(f"sum({COPIES}) AS n_mailed"),
                F.expr(f"sum({COPIES} * {LABEL}) AS n_returned"),
                (
                    F.expr(f"sum({COPIES} * {LABEL} * total_gp_30d)")
                    * _WEEK_TO_MONTH_RATIO
                ).alias("gross_profit"),
            )
        )
        rank_key = F.when(
            F.col("cutoff") == policy.cutoff, F.struct("net_profit", is_logistic)
        )
        best_model = F.max_by("model_kind", rank_key).over(Window.partitionBy())
        return (
            sum_by_cutoff(decile_totals_df, ["model_kind"])
            .withColumn(
                "net_profit", F.col("gross_profit") - F.col("n_mailed") * policy.cost
            )
            .withColumn("is_chosen", F.col("model_kind") == best_model)
        )

    def _scores(self, cleaned_df: DataFrame, *keep_cols: str) -> DataFrame:
        """Return two ``score`` rows per input row: the logistic margin and forest probability."""
        scored_df = self.logistic.with_margin(
            self.forest.with_probability(cleaned_df, FOREST), LOGISTIC
        )
        stack_expr = f"stack(2, '{LOGISTIC}', {LOGISTIC}, '{FOREST}', {FOREST}) AS (model_kind, score)"
        return scored_df.selectExpr(*keep_cols, stack_expr)
