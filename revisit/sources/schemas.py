"""Schemas for all input and output tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from revisit.columns import AMOUNTS, MEASURES, OUTCOMES
from revisit.functions import sql

# Maps column names to Spark SQL types, in table order.
Schema = Mapping[str, str]

FEATURES: Schema = {
    "user_uuid": "string",
    "ds": "string",
    "nine_block_segment": "string",
    "sends_30d": "bigint",
    **{
        name: "double" if name in AMOUNTS else "bigint"
        for name in (*MEASURES, *OUTCOMES)
    },
    "loaded_at": "timestamp_ntz",
}

QUARANTINE: Schema = {**FEATURES, "disposition": "string", "delivery": "string"}

USERS: Schema = {
    "uuid": "string",
    "true_user_key": "bigint",
    "status": "string",
    "current_ind": "int",
    "user_brand_affiliation": "string",
}

SUBSCRIPTIONS: Schema = {
    "user_key": "bigint",
    "status": "string",
    "valid_date_start_key": "int",
    "valid_date_end_key": "int",
}

PAUSES: Schema = {
    "user_key": "bigint",
    "rested_ind": "int",
    "valid_date_start": "string",
    "valid_date_end": "string",
}

SAVED_MODELS: Schema = {
    "retrain_date": "date",
    "intercept": "double",
    "feats": "array<string>",
    "coefs": "array<double>",
    "mins": "array<double>",
    "maxs": "array<double>",
}

MAILS: Schema = {
    "mail_id": "bigint",
    "user_uuid": "string",
    "planned_at": "timestamp_ntz",
    "arm": "string",
    "opened": "boolean",
    "clicked": "boolean",
    "opted_out_at": "timestamp_ntz",
}

ORDERS: Schema = {
    "order_id": "bigint",
    "user_uuid": "string",
    "ordered_at": "timestamp_ntz",
    "purchases": "bigint",
    "net_bookings": "double",
    "gross_profit": "double",
}

SCORES: Schema = {
    "user_uuid": "string",
    "nine_block_segment": "string",
    "total_purchases_30d": "bigint",
    "total_gp_30d": "double",
    "next_7d_page_views": "bigint",
    "prediction": "double",
    "positive_probability": "double",
    "prob_decile": "bigint",
    "ds": "string",
}

SCORE_HISTORY: Schema = {
    "user_uuid": "string",
    "ds": "string",
    "retrain_date": "date",
    "prediction": "double",
    "positive_probability": "double",
    "prob_decile": "bigint",
}

CURRENT_SCORES: Schema = {
    "user_uuid": "string",
    "ds": "string",
    "positive_probability": "double",
    "prediction": "double",
    "prob_decile": "bigint",
}

UNRANKED_SCORES: Schema = {
    **{
        name: dtype
        for name, dtype in SCORES.items()
        if name not in ("prediction", "prob_decile")
    },
    "copies": "bigint",
    "batch": "bigint",
}

STREAM_SCORES: Schema = {
    "user_uuid": "string",
    "ds": "string",
    "loaded_at": "timestamp_ntz",
    "prediction": "double",
    "positive_probability": "double",
    "batch": "bigint",
}

RECENT_DAYS: Schema = {
    "user_uuid": "string",
    "ds": "string",
    "loaded_at": "timestamp_ntz",
    "positive_probability": "double",
}

ARRIVALS: Schema = {
    "ds": "string",
    "arrival_hour": "timestamp_ntz",
    "n_rows": "bigint",
    "n_mailed": "bigint",
    "n_blank": "bigint",
    "n_late": "bigint",
}

COEFFICIENTS: Schema = {
    "feats": "string",
    "coef": "double",
    "abs_coef": "double",
    "retrain_date": "date",
}

METRICS: Schema = {
    "n_train": "bigint",
    "n_holdout": "bigint",
    "area_under_roc": "double",
    "area_under_pr": "double",
    "retrain_date": "date",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"{sql.name(name)} {dtype}" for name, dtype in schema.items())


def validate_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the declared columns from ``df``, or raise ``SchemaError`` listing all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {dtype}"
        for name, dtype in schema.items()
        if actual_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaError(f"{table_name}: {'; '.join(mismatches)}")
    return select_schema_columns(df, schema)


def select_schema_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the declared columns from ``df`` in schema order."""
    return df.selectExpr(*map(sql.name, schema))
