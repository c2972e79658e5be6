"""Shared column expressions and helpers for reading documents."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revisit.llm.arrays import ROW_BYTES

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes."""
    return text().cast("binary").alias("text")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def estimate_task_count(df: DataFrame, bytes_per_task: int) -> int:
    """Estimate a task count targeting ``bytes_per_task`` of text, with at least one per core."""
    total_bytes = df.agg(F.sum(F.octet_length("text") + ROW_BYTES)).first()[0] or 0
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / bytes_per_task),
    )
