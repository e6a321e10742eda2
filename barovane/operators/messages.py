"""Serialise readings to keyed JSON messages and deserialise them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json, struct, to_json, when

from barovane.functions.text import pushdown_barrier
from barovane.operators.parsing import route
from barovane.schemas import (
    FLOAT_FIELDS,
    MESSAGE_FIELDS,
    STORED_TYPES,
    build_schema_ddl,
)

UNDECODABLE = "undecodable"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}
# Default SQL literal for a null or missing field, by data type.
_DEFAULTS_BY_TYPE = {"bigint": "0", "string": "''", "float": "null"}


def encode(readings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Encode each reading as a message, retaining ``passthrough_columns``.

    Messages are keyed by sensor id so that a topic preserves per-sensor ordering. The value contains
    every message field, with explicit nulls for missing ones.
    """
    value = to_json(struct(*MESSAGE_FIELDS), {"ignoreNullFields": "false"})
    return readings.select(
        *passthrough_columns,
        col("sensor_id").cast("string").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def decode(messages: DataFrame) -> DataFrame:
    """Add a ``decoded`` flag and the message fields, which are all null if decoding failed.

    A value decodes if it is a single strict JSON object whose known fields have the expected type
    and range. Unknown fields are ignored.
    """
    schema = f"{build_schema_ddl(*MESSAGE_FIELDS)}, _malformed string"
    body = from_json(col("msg_value").cast("string"), schema, _STRICT_JSON_OPTIONS)
    abs_values_sql = ", ".join(f"abs(body.{name})" for name in FLOAT_FIELDS)
    is_decoded = expr(
        "body IS NOT NULL AND body._malformed IS NULL "
        f"AND greatest({abs_values_sql}, float(0)) < float('infinity')"
    )
    field_exprs = [
        f"if(decoded, coalesce(body.{name}, {_DEFAULTS_BY_TYPE[STORED_TYPES[name]]}), null) AS {name}"
        for name in MESSAGE_FIELDS
    ]
    return (
        messages.withColumn("body", pushdown_barrier(body))
        .withColumn("decoded", pushdown_barrier(is_decoded))
        .selectExpr("*", *field_exprs)
        .drop("body")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decode and route every message without dropping any.

    Only the quarantine needs the raw value downstream, so it is set to null for routed messages.
    """
    classified = route(decode(messages), when(~col("decoded"), UNDECODABLE))
    is_rejected = col("reject_reason").isNotNull()
    return classified.withColumn("msg_value", when(is_rejected, col("msg_value")))


def extract_routed_readings(messages: DataFrame) -> DataFrame:
    """Return the readings from decodable, routable messages, along with their envelope columns."""
    return classify_messages(messages).filter(col("reject_reason").isNull())
