"""Helpers for building Spark SQL expression strings.

Expressions over all 41 inputs are written as strings: Spark parses one in a single call, whereas
building it from ``Column`` objects takes hundreds of calls into the JVM.
"""

from collections.abc import Iterable


def name(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def number(value: float) -> str:
    """Format a finite ``value`` as a double literal that round-trips exactly."""
    return f"({float(value)!r}D)"


def array(expressions: Iterable[str]) -> str:
    """Build an array of the given expressions."""
    return f"array({', '.join(expressions)})"


def double_array(columns: Iterable[str]) -> str:
    """Build an array of the given columns, cast to double."""
    return array(f"double({name(column)})" for column in columns)


def is_finite(column: str) -> str:
    """Check that a value is finite. Spark orders NaN above infinity, so one comparison suffices."""
    return f"abs({name(column)}) < double('infinity')"
