"""Create small DataFrames from driver-side model metadata."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revisit.sources.schemas import Schema, to_ddl


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a DataFrame from the schema's fields in ``records``. Arrow avoids Python workers."""
    records = list(records)
    table = pa.table({name: [record[name] for record in records] for name in schema})
    return spark.createDataFrame(table, to_ddl(schema))
