"""Zip two DataFrames by row position without shuffling either."""

from __future__ import annotations

from pyspark.sql import DataFrame


class StablePartitions:
    """A DataFrame wrapper whose partitioning stays the same across queries.

    Only an RDD guarantees this. A Java RDD is used because a Python RDD starts its own workers,
    which then sit idle in every executor's memory until the application ends.
    """

    def __init__(self, rows: DataFrame) -> None:
        self._spark = rows.sparkSession
        self._rdd = rows._jdf.javaRDD()
        self._encoder = rows._jdf.encoder()

    def __len__(self) -> int:
        return self._rdd.getNumPartitions()

    def rows(self) -> DataFrame:
        return self._frame(self._rdd, self._encoder)

    def zip(self, other: StablePartitions) -> DataFrame:
        """Combine the columns of both sides by row position.

        Both must have the same number of partitions and the same row count in each partition.
        """
        encoders = self._spark._jvm.org.apache.spark.sql.Encoders
        tuple_encoder = encoders.tuple(self._encoder, other._encoder)
        return self._frame(self._rdd.zip(other._rdd), tuple_encoder).select(
            "_1.*", "_2.*"
        )

    def _frame(self, rdd, encoder) -> DataFrame:
        dataset = self._spark._jsparkSession.createDataset(rdd.rdd(), encoder)
        return DataFrame(dataset.toDF(), self._spark)
