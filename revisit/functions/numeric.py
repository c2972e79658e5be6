"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from revisit.functions import sql


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either value is null."""
    return F.expr(
        f"coalesce(try_divide({sql.name(numerator)}, {sql.name(denominator)}), 0D)"
    )


def sigmoid(margin: str) -> Column:
    """Convert a log-odds margin to a probability."""
    return F.expr(f"1D / (1D + exp(-{sql.name(margin)}))")


def log_loss(margin: str, label: str) -> Column:
    """Compute ``ln(1 + e^margin) - label * margin`` without overflowing on large margins."""
    margin_sql = sql.name(margin)
    softplus = f"greatest({margin_sql}, 0D) + log1p(exp(-abs({margin_sql})))"
    return F.expr(f"{softplus} - {sql.name(label)} * {margin_sql}")


def count_cuts_below(value: str, cuts: str, n_cuts: int) -> Column:
    """Count how many of the first ``n_cuts`` elements of array ``cuts`` are less than ``value``."""
    comparisons = (
        f"int({sql.name(cuts)}[{index}] < {sql.name(value)})" for index in range(n_cuts)
    )
    return F.expr(" + ".join(comparisons))
