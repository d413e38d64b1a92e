"""Telemetry messages as landed from the broker: parsing and validation.

A message is valid when its body is a UTF-8 JSON object whose
``timestamp_utc`` is ISO-8601 text with a UTC offset and whose ``machine_id``
is a JSON integer. Other fields are NULL when missing, NULL, NaN or of the
wrong JSON type; unknown fields are ignored. Invalid messages get the first
matching reason: 'empty', 'not_json', 'bad_timestamp', 'bad_machine_id'.

Parsing is Spark's JSON reader (``from_json``) with a declared body schema:
integer fields only accept JSON integers, so a quoted number does not parse.
The body is read as the only element of an array: then text behind the object
or a second object makes it invalid, and a mistyped field alone is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millguard.functions.numeric import nan_to_null
from millguard.functions.time import utc_date
from millguard.schemas import MESSAGE_BODY, TELEMETRY
from millguard.sources.tables import read_table, stream_table

# ISO-8601 date-time with an explicit offset (Z or +hh:mm / -hh:mm).
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

# Numbers would become text if these two were read as strings.
_TEXTS = ("product_id", "type")
_BODIES = T.ArrayType(T.StructType([T.StructField(f.name, T.VariantType() if f.name in _TEXTS else f.dataType) for f in MESSAGE_BODY.fields]))
_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

MESSAGE_COLUMNS = [
    "message_id", "publish_time", "timestamp_utc", "machine_id", "product_id", "type",
    "air_temperature_c", "process_temperature_c", "rotational_speed_rpm", "torque_nm",
    "tool_wear_min", "failure_target", "ml_failure_probability", "ml_prediction_lead",
]


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry", TELEMETRY)


def stream_telemetry(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, data_dir, "telemetry", TELEMETRY, max_files_per_trigger)


def _once(value: Column, name: str) -> Column:
    """Produce ``value`` as column ``name`` through a one-element generator.

    Catalyst pushes filters below projections by substituting expressions, so
    a filter on a parsed field would parse the JSON a second time. A filter is
    never pushed below the generator that produces the column it reads, so the
    expensive value is computed exactly once per row."""
    return F.inline(F.array(F.struct(value.alias(name))))


def parse(messages: DataFrame) -> DataFrame:
    """Adds the typed body fields and ``reason`` (NULL for a valid message).
    Works on batch and streaming DataFrames alike (no state)."""
    text = F.col("data").cast("string")
    bodies = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _BODIES, _OPTIONS)
    staged = messages.select("message_id", "publish_time", "data", _once(bodies, "_bodies")).select(
        "*", F.when(F.size("_bodies") == 1, F.get("_bodies", F.lit(0))).alias("_body")
    )
    not_object = ~F.is_valid_utf8(F.col("data")) | F.col("_body").isNull() | ~text.rlike(r"^\s*\{")
    ts_text = F.col("_body.timestamp_utc")
    ts = F.when(ts_text.rlike(ISO_WITH_OFFSET), F.try_to_timestamp(ts_text))
    checked = staged.select(
        "*",
        _once(
            F.struct(
                ts.alias("timestamp_utc"),
                F.when(F.length(F.col("data")) == 0, F.lit("empty"))
                .when(not_object, F.lit("not_json"))
                .when(ts.isNull(), F.lit("bad_timestamp"))
                .when(F.col("_body.machine_id").isNull(), F.lit("bad_machine_id"))
                .alias("reason"),
            ),
            "_check",
        ),
    )
    return checked.select(
        "message_id", "publish_time", "data",
        F.col("_check.timestamp_utc").alias("timestamp_utc"),
        body("machine_id").alias("machine_id"),
        body("product_id").alias("product_id"),
        body("type").alias("type"),
        nan_to_null(body("air_temperature_c")).alias("air_temperature_c"),
        nan_to_null(body("process_temperature_c")).alias("process_temperature_c"),
        body("rotational_speed_rpm").alias("rotational_speed_rpm"),
        nan_to_null(body("torque_nm")).alias("torque_nm"),
        body("tool_wear_min").alias("tool_wear_min"),
        body("failure_target").alias("failure_target"),
        nan_to_null(body("ml_failure_probability")).alias("ml_failure_probability"),
        body("ml_prediction_lead").alias("ml_prediction_lead"),
        F.col("_check.reason").alias("reason"),
    )


def body(name: str) -> Column:
    value = F.col(f"_body.{name}")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string")) if name in _TEXTS else value


def valid(parsed: DataFrame) -> DataFrame:
    """Valid messages with their typed fields."""
    return parsed.where(F.col("reason").isNull()).select(*MESSAGE_COLUMNS)


def invalid(parsed: DataFrame) -> DataFrame:
    """Invalid messages: id, broker time, reason and body size in bytes."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "message_id", "publish_time", "reason", F.length(F.col("data")).cast("int").alias("size")
    )


def event_date(ts: Column | None = None) -> Column:
    """UTC date of the message's own time (not of its publish time)."""
    return utc_date(ts if ts is not None else F.col("timestamp_utc"))
