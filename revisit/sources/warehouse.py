"""Input tables, validated against their declared schemas on read."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession

from revisit import settings
from revisit.columns import DAY, LEGACY_COLUMN_NAMES
from revisit.models.linear import LinearModel, ModelError
from revisit.sources import absent_columns, schemas
from revisit.sources.locations import catalog_name, file_format

TABLES = {
    "user_features": schemas.FEATURES,
    "dim_user": schemas.USERS,
    "dim_subscriber_history": schemas.SUBSCRIPTIONS,
    "dim_rested_sub_history": schemas.PAUSES,
    "saved_models": schemas.SAVED_MODELS,
    "mail_log": schemas.MAILS,
    "user_orders": schemas.ORDERS,
}


@dataclass(frozen=True)
class Dimensions:
    """The three slowly changing dimensions that determine mailing eligibility."""

    users: DataFrame
    subscriptions: DataFrame
    rests: DataFrame


@dataclass(frozen=True)
class Warehouse:
    """Input tables, stored in ``folder`` as ``<name>.parquet`` unless set in ``locations``."""

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)

    def location(self, table_name: str) -> str:
        if table_name in self.locations:
            return self.locations[table_name]
        if self.folder is None:
            raise ValueError(f"no location is given for {table_name}")
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        df = _open(self.spark, self.location(table_name), TABLES[table_name])
        if not LEGACY_COLUMN_NAMES.keys().isdisjoint(df.columns):
            df = df.withColumnsRenamed(LEGACY_COLUMN_NAMES)
        return schemas.validate_schema(df, TABLES[table_name], table_name)

    def features(self) -> DataFrame:
        return self.read("user_features")

    def checked_features(self, day_filter: Column) -> DataFrame:
        """Return validated features matching a predicate on ``ds``, for jobs that write output.

        Raises ``SchemaError`` if any file with matching rows is missing a column. Catalog tables
        skip the per-file check, since the catalog is responsible for their schema.
        """
        features = self.features()
        location = self.location("user_features")
        if not catalog_name(location):
            sentinel_schema = absent_columns.with_sentinel_defaults(
                _open(self.spark, location, schemas.FEATURES).schema
            )
            sentinel_df = self.spark.read.load(
                location, file_format(location), sentinel_schema
            )
            sentinel_df = schemas.select_schema_columns(
                sentinel_df.withColumnsRenamed(LEGACY_COLUMN_NAMES), schemas.FEATURES
            )
            is_day_missing = absent_columns.is_missing(sentinel_df.schema[DAY])
            absent_columns.require_no_missing_columns(
                sentinel_df.filter(day_filter | is_day_missing), "user_features"
            )
        return features.filter(day_filter)

    def dimensions(self) -> Dimensions:
        return Dimensions(
            users=self.read("dim_user"),
            subscriptions=self.read("dim_subscriber_history"),
            rests=self.read("dim_rested_sub_history"),
        )

    def saved_models(self) -> list[LinearModel]:
        """Return all saved models, oldest first. Collects only one small row per retrain."""
        rows = self.read("saved_models").collect()
        models = (LinearModel.from_record(row.asDict()) for row in rows)
        return sorted(models, key=lambda model: model.retrain_date)

    def live_model(self) -> LinearModel:
        """Return the latest saved model."""
        latest_row = (
            self.read("saved_models").orderBy("retrain_date", ascending=False).first()
        )
        if latest_row is None:
            raise ModelError("saved_models holds no model")
        return LinearModel.from_record(latest_row.asDict())


def _open(spark: SparkSession, location: str, schema: schemas.Schema) -> DataFrame:
    if name := catalog_name(location):
        return spark.table(name)
    # Prevent Spark from inferring ``ds`` as a date when it is a partition column.
    no_inference_conf = {
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
    }
    with settings.overridden(spark, no_inference_conf):
        df = spark.read.load(location, file_format(location))
        if schema.keys() <= {
            LEGACY_COLUMN_NAMES.get(name, name) for name in df.columns
        }:
            return df
        # Spark infers the schema from a single file, which may predate a newly added column.
        return spark.read.load(location, file_format(location), mergeSchema=True)
