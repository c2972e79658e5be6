"""Expand rows by their ``copies`` count."""

from pyspark.sql import DataFrame

from revisit.columns import COPIES

COPY_NUMBER = "copy_number"

_CHUNK_SIZE = 4096


def repeat_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column."""
    return repeat_rows_with_index(df).drop(COPY_NUMBER)


def repeat_rows_with_index(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, replacing that column with a 0-based ``copy_number``.

    Rows with large counts are split into chunks and repartitioned first, so no single task has
    to generate or write every copy. Other rows are not shuffled.
    """
    unchunked_df = df.filter(f"{COPIES} <= {_CHUNK_SIZE}").selectExpr(
        "*", "0L AS _first"
    )
    chunked_df = (
        df.filter(f"{COPIES} > {_CHUNK_SIZE}")
        .selectExpr(
            "*", f"explode(sequence(0L, {COPIES} - 1, {_CHUNK_SIZE})) AS _first"
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    chunk_indices = f"sequence(_first, least(_first + {_CHUNK_SIZE}, {COPIES}) - 1, 1)"
    expanded_df = unchunked_df.unionByName(chunked_df).selectExpr(
        "*", f"explode({chunk_indices}) AS {COPY_NUMBER}"
    )
    return expanded_df.drop(COPIES, "_first")
