"""Detect columns that are missing from only some of a table's files.

Spark infers a table's schema from one file and reads columns missing from other files as null,
which cleaning would turn into 0. Its readers can fill in a default instead, so each column defaults
to a sentinel that never occurs in real data. Tasks reading a file can then detect missing columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from revisit.functions import sql
from revisit.sources.schemas import SchemaError

# All but the double are outside the range of real data, so min/max statistics allow file skipping.
_MISSING_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "bigint": "-9223372036854775783L",
    "double": "-1.2345678987654321E-301D",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01.012345'",
}


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a schema that reads a column missing from a file as the sentinel for its type."""
    metadata = {
        field.name: {"EXISTS_DEFAULT": _get_sentinel(field)}
        for field in schema
        if _get_sentinel(field)
    }
    return StructType(
        [StructField(f.name, f.dataType, True, metadata.get(f.name)) for f in schema]
    )


def is_missing(field: StructField) -> Column:
    return F.expr(_is_missing_sql(field))


def require_no_missing_columns(df: DataFrame, table: str) -> None:
    """Raise ``SchemaError`` if ``df``, read using ``with_sentinel_defaults``, has a missing column.

    Only double columns need a data scan; file footers are enough for all other columns.
    """
    double_fields = [field for field in df.schema if field.dataType == DoubleType()]
    other_fields = [field for field in df.schema if field not in double_fields]
    scan_errors, footer_errors = (
        df.filter(_any_missing(fields)).select(_missing_columns_message(fields, table))
        for fields in (double_fields, other_fields)
    )
    if (
        error_message := scan_errors.union(footer_errors)
        .agg(F.min("complaint"))
        .first()[0]
    ):
        raise SchemaError(error_message)


def with_missing_column_check(df: DataFrame, table: str) -> DataFrame:
    """Add a lazy assertion that fails any task that encounters a missing column.

    ``df`` must be read with a schema from ``with_sentinel_defaults``.
    """
    return df.filter(
        F.assert_true(
            ~_any_missing(df.schema), _missing_columns_message(df.schema, table)
        ).isNull()
    )


def _get_sentinel(field: StructField) -> str | None:
    return _MISSING_SENTINELS.get(field.dataType.simpleString())


def _is_missing_sql(field: StructField) -> str:
    return f"{sql.name(field.name)} <=> {_get_sentinel(field)}"


def _any_missing(fields: Iterable[StructField]) -> Column:
    return F.expr(" OR ".join(["false", *map(_is_missing_sql, fields)]))


def _missing_columns_message(fields: Iterable[StructField], table: str) -> Column:
    names = sql.array(
        f"if({_is_missing_sql(field)}, '{field.name}', NULL)" for field in fields
    )
    missing_names = f"array_join({names}, ', ')"
    return F.expr(
        f"concat('{table}: ', {missing_names}, ' is missing from a file')"
    ).alias("complaint")
