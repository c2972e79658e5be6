"""Output tables that support partition-level overwrites."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from revisit import settings
from revisit.columns import DAY
from revisit.sources.files import METADATA_THREADS, HadoopPath
from revisit.sources.local import create_local_df
from revisit.sources.locations import catalog_name, file_format
from revisit.sources.schemas import (
    Schema,
    validate_schema,
    select_schema_columns,
    to_ddl,
)


def partition_writer(df: DataFrame, *partition_cols: str) -> DataFrameWriter:
    """Return a writer that overwrites only the partitions in ``df``, once all are computed."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_cols)


def rebalance_for_write(
    df: DataFrame, partition_col: str, values: Collection[str]
) -> DataFrame:
    """Rebalance by the partition column to avoid one small file per task per partition.

    Adaptive query execution coalesces small partitions and splits large ones. Writes to a single
    partition skip the shuffle.
    """
    return df.hint("rebalance", partition_col) if len(values) > 1 else df


@dataclass(frozen=True)
class FolderTable:
    """A directory of Hive-style ``column=value`` partitions, each with a completion marker."""

    spark: SparkSession
    path: str
    schema: Schema
    partition: str = DAY
    format: str = "parquet"

    def read(self, values: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions with the declared schema, so ``ds`` stays a string."""
        folders = [self._root] if values is None else map(self._folder, values)
        paths = [folder.uri for folder in folders if folder.exists()]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(to_ddl(self.schema)).option(
            "basePath", self.path
        )
        return select_schema_columns(reader.load(paths, self.format), self.schema)

    def finished(self) -> set[str]:
        """Return the values of the fully written partitions."""
        return {value for value in self._stored() if self._folder(value).is_finished()}

    def overwrite(self, df: DataFrame, values: Collection[str]) -> None:
        """Overwrite the partitions in ``values`` with ``df``, whose rows must all belong to them.

        Partitions that receive no rows are truncated; dynamic overwrite would keep their old rows.
        """
        existing_values = self._stored() & set(values)
        previous_files = {
            value: self._folder(value).data_names() for value in existing_values
        }
        df = rebalance_for_write(
            select_schema_columns(df, self.schema), self.partition, values
        )
        partition_writer(df, self.partition).save(self.path, self.format)
        for value, files in previous_files.items():
            if files and (self._folder(value) / files[0]).exists():
                empty_df = self.read([]).drop(self.partition)
                empty_df.write.save(
                    self._folder(value).uri, self.format, mode="overwrite"
                )
        with ThreadPoolExecutor(METADATA_THREADS) as pool:
            list(pool.map(HadoopPath.mark_finished, map(self._folder, values)))

    @property
    def _root(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path)

    def _folder(self, value: str) -> HadoopPath:
        return self._root / f"{self.partition}={value}"

    def _stored(self) -> set[str]:
        prefix = f"{self.partition}="
        return {
            name.removeprefix(prefix)
            for name in self._root.names()
            if name.startswith(prefix)
        }


@dataclass(frozen=True)
class CatalogTable:
    """A partitioned table in the session catalog, created on first write if it does not exist."""

    spark: SparkSession
    name: str
    schema: Schema
    partition: str = DAY
    format: str = "parquet"

    def read(self, values: Collection[str] | None = None) -> DataFrame:
        """Read all or selected partitions."""
        if not self.spark.catalog.tableExists(self.name):
            return create_local_df(self.spark, [], self.schema)
        df = validate_schema(self.spark.table(self.name), self.schema, self.name)
        return (
            df
            if values is None
            else df.filter(F.col(self.partition).isin(list(values)))
        )

    def finished(self) -> set[str]:
        """Return the catalog's partition values, registered only once their files are written."""
        if not self.spark.catalog.tableExists(self.name):
            return set()
        partitions_df = self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", {"name": self.name}
        )
        return {row[0].partition("=")[2] for row in partitions_df.collect()}

    def overwrite(self, df: DataFrame, values: Collection[str]) -> None:
        """Overwrite the partitions in ``values`` with ``df``, truncating any that get no rows."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(self.schema)}) "
            f"USING {self.format} PARTITIONED BY ({self.partition})",
            {"name": self.name},
        )
        target_df = self.spark.table(self.name)
        validate_schema(target_df, self.schema, self.name)
        values_to_truncate = self._left_without_rows(df, values)
        dynamic_overwrite_conf = {
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
            "hive.exec.dynamic.partition.mode": "nonstrict",
        }
        with settings.overridden(df.sparkSession, dynamic_overwrite_conf):
            aligned_df = rebalance_for_write(
                df.select(target_df.columns), self.partition, values
            )
            aligned_df.write.insertInto(self.name, overwrite=True)
        for value in values_to_truncate:
            self.spark.sql(
                f"INSERT OVERWRITE IDENTIFIER(:name) PARTITION ({self.partition} = :value) "
                "SELECT * FROM {nothing}",
                {"name": self.name, "value": value},
                nothing=create_local_df(self.spark, [], dict(target_df.dtypes)).drop(
                    self.partition
                ),
            )
        self.spark.catalog.refreshTable(self.name)

    def _left_without_rows(self, df: DataFrame, values: Collection[str]) -> set[str]:
        existing_values = self.finished() & set(values)
        if not existing_values:
            return existing_values
        incoming_values_df = df.select(F.col(self.partition).cast("string")).distinct()
        return existing_values - {row[0] for row in incoming_values_df.collect()}


PartitionedTable = FolderTable | CatalogTable


def partitioned_table(
    spark: SparkSession, location: str, schema: Schema, partition_col: str = DAY
) -> PartitionedTable:
    """Return the catalog or file-based table at ``location``. See ``sources.locations``."""
    if name := catalog_name(location):
        return CatalogTable(spark, name, schema, partition_col)
    return FolderTable(spark, location, schema, partition_col, file_format(location))
