"""Explicit schemas for the input and result tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return the schema with the given columns appended, skipping any that already exist."""
    return StructType(
        [
            *schema,
            *(field for field in table(**columns) if field.name not in schema.names),
        ]
    )


# Required output schema of a metric's extract: one row per scored event.
OBSERVATION = table(
    order_id=BIGINT, writer_id=BIGINT, date_observation=TIME, metrics_value=DOUBLE
)

SCORE = table(
    metrics_id=INT,
    writer_id=BIGINT,
    metrics_value=DOUBLE,
    top_quantile=DOUBLE,
    observation_count=BIGINT,
    std_error=DOUBLE,
    date_observation=TIME,
)

# A stored version of a score. For each metric and writer, the row with the highest id is current.
VERSION = StructType([*table(id=BIGINT), *SCORE])

SUMMARY = table(
    metrics_id=INT,
    metrics_name=STRING,
    median=DOUBLE,
    q20=DOUBLE,
    q80=DOUBLE,
    ban_threshold=DOUBLE,
    mean_std=DOUBLE,
    std_mean=DOUBLE,
    signal2noise_ratio=DOUBLE,
)

TABLES = {
    "work_orders": table(
        order_id=BIGINT,
        writer_id=BIGINT,
        order_date=TIME,
        date_state_change=TIME,
        state_id=INT,
        is_paid_order=INT,
        site_id=INT,
        test_order=INT,
        order_total_usd=MONEY,
        writer_total=MONEY,
    ),
    "site_users": table(
        user_id=BIGINT, user_type_id=INT, is_test_user=INT, is_active=INT
    ),
    "user_roles": table(user_id=BIGINT, role_id=INT),
    "ratings": table(rating_id=BIGINT, receiver_id=BIGINT, value_id=INT, date_upd=TIME),
    "rating_orders": table(rating_id=BIGINT, order_id=BIGINT),
    "reassignments": table(
        order_id=BIGINT, writer_id=BIGINT, reason_id=BIGINT, date_create=TIME
    ),
    "reasons": table(id=BIGINT, name=STRING),
    "products": table(product_id=BIGINT, order_id=BIGINT, pages=INT),
    "revisions": table(
        id=BIGINT, order_id=BIGINT, words_count=INT, upload_user_id=BIGINT
    ),
    "reports": table(revision_id=BIGINT, external_percent=DOUBLE, updated_at=TIME),
    "balance_transactions": table(
        order_id=BIGINT,
        user_id=BIGINT,
        state_id=INT,
        type=INT,
        value_usd=MONEY,
        date_state_change=TIME,
    ),
    "events": table(
        event_id=BIGINT, ts=TIME, user_id=BIGINT, event_type=STRING, value=DOUBLE
    ),
    "score_history": VERSION,
}

# Streaming source schemas: every input table, plus versioned order states.
FEEDS = {
    **TABLES,
    "order_versions": extend_schema(TABLES["work_orders"], version=BIGINT),
}

# Columns that an operational database stores in a separate table: main table -> (side table, column).
# The join key is the main table's key, which is the first column of both tables.
SIDE_TABLES = {
    "revisions": ("files", "upload_user_id"),
    "products": ("essays", "pages"),
}


class MissingColumnError(ValueError):
    """Raised when a table or extract is missing a required column."""


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``MissingColumnError`` listing any required columns missing from ``df`` (case-insensitive)."""
    existing_cols = {name.lower() for name in df.columns}
    if missing_cols := [
        name for name in required_cols if name.lower() not in existing_cols
    ]:
        raise MissingColumnError(
            f"{dataset_name} lacks required column(s): {', '.join(missing_cols)}"
        )


def conform_to_schema(
    df: DataFrame, schema: StructType, dataset_name: str
) -> DataFrame:
    """Select the schema's columns in order and cast them to its types. Other columns are dropped."""
    require_columns(df, schema.names, dataset_name)
    return df.selectExpr(*(_cast(f"`{field.name}`", field) for field in schema))


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1).selectExpr(*(_cast("NULL", field) for field in schema)).limit(0)
    )


def _cast(expression: str, field: StructField) -> str:
    return f"CAST({expression} AS {field.dataType.simpleString()}) AS `{field.name}`"
