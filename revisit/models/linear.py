"""Store a fitted logistic regression as plain coefficients and score it with column expressions.

Unlike passing a vector to an ML transformer, column expressions stay in whole-stage codegen and
allow column pruning for features whose coefficient is 0.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.columns import PROBABILITY
from revisit.functions import sql
from revisit.functions.fence import with_pushdown_barrier
from revisit.functions.numeric import sigmoid
from revisit.models.scaling import CONSTANT_SCALED, Bounds, Range

LOGISTIC = "logistic"
MARGIN = "margin"


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or not the expected one."""


@dataclass(frozen=True)
class LinearModel:
    """``margin = intercept + sum(coef * scaled feature)``; the probability is its sigmoid."""

    retrain_date: date
    intercept: float
    coefs: tuple[float, ...]
    bounds: Bounds

    def __post_init__(self) -> None:
        if not self.coefs or len(self.coefs) != len(self.bounds):
            raise ModelError(f"{len(self.coefs)} weights for {len(self.bounds)} inputs")
        limits = [limit for r in self.bounds for limit in (r.low, r.high)]
        values = (self.intercept, *self.coefs, *limits)
        if not all(value is not None and math.isfinite(value) for value in values):
            raise ModelError("weights and bounds must be finite")
        if any(r.low > r.high for r in self.bounds):
            raise ModelError("a lower bound exceeds its upper bound")

    @classmethod
    def from_record(cls, record: Mapping) -> LinearModel:
        """Build a model from a ``saved_models`` row."""
        coefs = tuple(record["coefs"])
        return cls(
            record["retrain_date"],
            record["intercept"],
            coefs,
            bounds_from_record(record),
        )

    def to_record(self) -> dict:
        weights = {"intercept": self.intercept, "coefs": list(self.coefs)}
        return (
            {"retrain_date": self.retrain_date}
            | weights
            | bounds_to_record(self.bounds)
        )

    def input_records(self) -> list[dict]:
        """Return one record per feature, in model order."""
        return [
            {
                "retrain_date": self.retrain_date,
                "input_index": index,
                "feats": r.name,
                "coef": coef,
                "abs_coef": abs(coef),
                "min_value": r.low,
                "max_value": r.high,
                "intercept": self.intercept,
            }
            for index, (coef, r) in enumerate(zip(self.coefs, self.bounds))
        ]

    def with_margin(self, cleaned_df: DataFrame, output_col: str = MARGIN) -> DataFrame:
        """Add the log-odds of a visit."""
        base_margin, slopes = self.unscaled(self.bounds)
        terms = [
            f"{sql.number(s)} * {r.shifted_sql()}"
            for s, r in zip(slopes, self.bounds)
            if s
        ]
        return with_pushdown_barrier(
            cleaned_df,
            output_col,
            F.expr(" + ".join([sql.number(base_margin), *terms])),
        )

    def with_probability(self, cleaned_df: DataFrame) -> DataFrame:
        """Add ``margin`` and the probability of a visit."""
        return self.with_margin(cleaned_df).withColumn(PROBABILITY, sigmoid(MARGIN))

    def unscaled(self, reference_bounds: Bounds) -> tuple[float, list[float]]:
        """Return the margin at the minimums of ``reference_bounds`` and the slopes per raw unit."""
        base_margin, slopes = self.intercept, []
        for coef, r, reference in zip(self.coefs, self.bounds, reference_bounds):
            slope = 0.0 if r.is_constant else coef / r.width
            base_margin += (
                coef * CONSTANT_SCALED
                if r.is_constant
                else slope * (reference.low - r.low)
            )
            slopes.append(slope)
        return base_margin, slopes


def bounds_from_record(record: Mapping) -> Bounds:
    """Read the ordered feature ranges from a saved model record."""
    if not len(record["feats"]) == len(record["mins"]) == len(record["maxs"]):
        raise ModelError("inputs and bounds differ in number")
    return tuple(map(Range, record["feats"], record["mins"], record["maxs"]))


def bounds_to_record(bounds: Bounds) -> dict:
    return {
        "feats": [r.name for r in bounds],
        "mins": [r.low for r in bounds],
        "maxs": [r.high for r in bounds],
    }


def with_margins(
    cleaned_df: DataFrame, models: Sequence[LinearModel], only: Column | None = None
) -> DataFrame:
    """Return a row per input row and model, with ``model_index``, ``retrain_date`` and ``margin``.

    ``only`` selects a single model for each row by index. Coefficients are passed as data to one
    shared expression: an expression per model would make the generated method too long for the JVM
    to JIT-compile, and about ten times slower.
    """
    if not models:
        output_types = {"model_index": "int", "retrain_date": "date", MARGIN: "double"}
        return cleaned_df.limit(0).withColumns(
            {n: F.lit(None).cast(t) for n, t in output_types.items()}
        )
    reference_bounds = models[-1].bounds
    if any(
        [r.name for r in model.bounds] != [r.name for r in reference_bounds]
        for model in models
    ):
        raise ModelError("models that are applied together must take the same inputs")
    weights = F.expr(
        sql.array(
            _weights_sql(i, model, reference_bounds) for i, model in enumerate(models)
        )
    )
    slope_cols = [f"_slope_{index}" for index in range(len(reference_bounds))]
    terms = [
        f"{slope_col} * {r.shifted_sql()}"
        for slope_col, r in zip(slope_cols, reference_bounds)
    ]
    return (
        cleaned_df.select(
            "*", F.inline(weights if only is None else F.slice(weights, only + 1, 1))
        )
        .withColumn(MARGIN, F.expr(" + ".join(["_base", *terms])))
        .drop("_base", *slope_cols)
    )


def _weights_sql(model_index: int, model: LinearModel, reference_bounds: Bounds) -> str:
    base_margin, slopes = model.unscaled(reference_bounds)
    fields = [
        f"{model_index} AS model_index",
        f"DATE '{model.retrain_date}' AS retrain_date",
        f"{sql.number(base_margin)} AS _base",
        *(
            f"{sql.number(slope)} AS _slope_{index}"
            for index, slope in enumerate(slopes)
        ),
    ]
    return f"struct({', '.join(fields)})"
