"""Score one day with the live model."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revisit import schedule
from revisit.columns import DAY
from revisit.jobs.steps import log, step
from revisit.models.forest import Model
from revisit.models.training import run_in_parallel
from revisit.operators import eligibility
from revisit.operators.cohorts import filter_days
from revisit.operators.lookup import Lookup
from revisit.operators.ranking import with_deciles
from revisit.operators.scoring import to_published_scores, scorable_rows, score
from revisit.sources import scratch
from revisit.sources.outputs import Outputs
from revisit.sources.receipts import ScoringReceipt
from revisit.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ScoredDay:
    ds: str
    retrain_date: date
    n_rows: int


@dataclass(frozen=True)
class Scorer:
    """The model and inputs for scoring, loaded and validated before anything is written."""

    warehouse: Warehouse
    features: DataFrame
    audience: Lookup
    model: Model

    @classmethod
    def load(cls, warehouse: Warehouse, outputs: Outputs) -> "Scorer":
        with step("load the live model"):
            model = outputs.models.live()
        with step("read the warehouse tables"):
            features = warehouse.features()
            dimensions = warehouse.dimensions()
        with step("find the eligible users"):
            return cls(warehouse, features, eligibility.audience(dimensions), model)

    def score(self, days: Collection[str]) -> DataFrame:
        return score(filter_days(self.features, days), self.audience, self.model)

    def inspect(self, days: Collection[str]) -> dict[str, ScoringReceipt]:
        """Validate these days' file schemas and return a receipt of input statistics per day."""
        with step("check the feature files"):
            self.warehouse.checked_features(F.col(DAY).isin(list(days)))
            by_day = scorable_rows(filter_days(self.features, days)).groupBy(DAY)
            stats_df = by_day.agg(
                F.struct(F.count("*"), F.max("loaded_at").cast("string"))
            )
            stats_by_day = dict(stats_df.collect())
            retrain_date = self.model.retrain_date.isoformat()
        return {
            day: ScoringReceipt(retrain_date, *stats_by_day.get(day, ()))
            for day in days
        }

    def publish(self, days: Collection[str], outputs: Outputs) -> None:
        """Score and rank the given days, and overwrite their partitions."""
        with scratch.scope(outputs.spark):
            with step("score and rank"):
                tasks = [
                    lambda: self.inspect(days),
                    lambda: with_deciles(self.score(days)),
                ]
                receipts, ranked = run_in_parallel(outputs.spark, call, tasks)
            write_days(outputs, ranked, receipts)


def write_days(
    outputs: Outputs, ranked: DataFrame, receipts: Mapping[str, ScoringReceipt]
) -> None:
    """Overwrite the score partitions for the days in ``receipts``, then write the receipts."""
    with step("publish the scores"):
        outputs.scores.overwrite(to_published_scores(ranked), list(receipts))
        outputs.receipts.write(receipts)


def score_day(warehouse: Warehouse, outputs: Outputs, run_date: date) -> ScoredDay:
    """Score the day scheduled for ``run_date`` and overwrite its partition.

    Uses that day's features but current eligibility. If there are no users to score, the
    partition is emptied so that no stale scores remain from an earlier attempt.
    """
    day = schedule.scoring_day(run_date)
    with scratch.scope(warehouse.spark):
        scorer = Scorer.load(warehouse, outputs)
        scorer.publish([day], outputs)
    result = ScoredDay(
        day, scorer.model.retrain_date, outputs.scores.read([day]).count()
    )
    if result.n_rows:
        log.info("scored %s", result)
    else:
        log.warning("nobody to score on %s; its partition is empty", day)
    return result
