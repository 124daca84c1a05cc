"""The wire format: decoding, validating and encoding JSON messages."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, NumericType, StringType, StructField, StructType

from lotpulse import schemas
from lotpulse.functions import strict_json
from lotpulse.functions.sharing import evaluated_once
from lotpulse.functions.times import format_event_time, parse_event_time
from lotpulse.functions.values import is_finite, all_not_null

_NUMBER_PATTERN = r"\A-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def decode_readings(messages: DataFrame, schema: str = schemas.PAYLOAD) -> DataFrame:
    """Decode each `payload` into a `reading` struct and a rejection `reason`.

    No message is dropped. `reading` has the fields of `schema` and the parsed `event_time`. It is
    null unless the payload is one complete UTF-8 JSON object. An unparseable field becomes null
    without affecting the others. `reason` is null for a valid message, and otherwise the first of:

    * `malformed`: the payload is not a valid object, or `value` is neither a number nor null;
    * `missing_type`: the sensor type is missing;
    * `bad_timestamp`: the timestamp is missing or is not a valid ISO timestamp;
    * `bad_value`: the value is missing or non-finite.

    Well-formed messages with a finite value take a fast path and are parsed once. Only the rest
    are reparsed field by field. Any `schema` that includes `BASE_PAYLOAD` gives the same reasons,
    and a narrower schema is faster.
    """
    text = F.col("_text")
    parsed = F.col("_parsed")
    record = F.col("_sent")
    is_fast_path = F.col("_is_healthy")
    members = F.col("_members")
    event_time = F.col("_event_time")
    # Spark also parses the string "NaN" as a number, so non-finite values need a JSON type check.
    has_finite_value = is_finite(record["value"]).eqNullSafe(True)
    parsed_messages = (
        messages.withColumn("_text", strict_json.decode_utf8(F.col("payload")))
        .withColumn(
            "_parsed",
            strict_json.parse_with_sentinel(text, f"struct<{schema}, seal string>"),
        )
        .withColumn("_sent", F.get(parsed["items"], 0))
        .withColumn(
            "_is_healthy", strict_json.is_valid_parse(parsed, text) & has_finite_value
        )
        .withColumn("_members", F.when(~is_fast_path, strict_json.parse_members(text)))
        .withColumn("_event_time", parse_event_time(record["timestamp"]))
    )

    def has_json_type(name: str, *json_types: str) -> Column:
        return is_fast_path | strict_json.get_member_type(members, name).isin(
            *json_types
        )

    def extract_field(field: StructField) -> Column:
        field_value = record[field.name]
        if isinstance(field.dataType, StringType):
            return field_value
        if isinstance(field.dataType, MapType):
            field_value = strict_json.last_per_name(field_value)
        json_type = "number" if isinstance(field.dataType, NumericType) else "object"
        return F.when(has_json_type(field.name, json_type), field_value)

    is_object = is_fast_path | members.isNotNull()
    fields = (
        extract_field(field).alias(field.name) for field in StructType.fromDDL(schema)
    )
    reading = F.when(is_object, F.struct(*fields, event_time.alias("event_time")))
    reason = (
        F.when(~is_object | ~has_json_type("value", "number", "null"), "malformed")
        .when(record["sensor_type"].isNull(), "missing_type")
        .when(event_time.isNull(), "bad_timestamp")
        .when(~has_finite_value, "bad_value")
    )
    decoded = parsed_messages.select(
        *messages.columns, reading.alias("reading"), reason.alias("reason")
    )
    return evaluated_once(decoded, "reading", "reason")


def flatten_readings(decoded: DataFrame) -> DataFrame:
    """Flatten the `reading` struct into top-level columns."""
    return decoded.select(
        *(name for name in decoded.columns if name != "reading"), "reading.*"
    )


def quarantine_bad_records(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split decoded messages into readings and rejects; each message is in exactly one output.

    Readings inherit the message ID and receive time. Rejects retain the raw payload.
    """
    readings = decoded.where(F.col("reason").isNull()).select(
        F.col("message_id").alias("reading_id"),
        "reading.*",
        "received_at",
        F.lit("sensor").alias("origin"),
    )
    rejects = decoded.where(F.col("reason").isNotNull()).select(
        "message_id", "received_at", "reason", "payload"
    )
    return readings.drop("timestamp"), rejects


def parse_valid_readings(
    messages: DataFrame, schema: str = schemas.PAYLOAD
) -> DataFrame:
    """Parse a batch or stream of raw messages into valid readings with the fields of `schema`."""
    readings, _ = quarantine_bad_records(
        decode_readings(with_received_at(messages), schema)
    )
    return readings


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, with the rejection reason."""
    decoded = decode_readings(with_received_at(messages), schemas.BASE_PAYLOAD)
    _, rejects = quarantine_bad_records(decoded)
    return rejects


def recover_quarantined_readings(rejects: DataFrame) -> DataFrame:
    """Recover readings from quarantined messages without imputing sensor values.

    Quoted numbers are cast to double (`was_quoted`), and missing or invalid timestamps fall back
    to `received_at` (`was_untimed`). All other rejects are dropped.
    """
    value_text = F.from_json(F.col("payload").cast("string"), "value string")["value"]
    numeric_value = F.regexp_substr(value_text, F.lit(_NUMBER_PATTERN)).try_cast(
        "double"
    )
    repaired = flatten_readings(decode_readings(rejects.drop("reason"))).withColumns(
        {
            "reading_id": F.col("message_id"),
            "value": F.coalesce("value", numeric_value),
            "event_time": F.coalesce("event_time", "received_at"),
            "origin": F.lit("sensor"),
            "was_quoted": ~all_not_null("value"),
            "was_untimed": ~all_not_null("event_time"),
        }
    )
    return repaired.where(all_not_null("sensor_type") & is_finite()).select(
        *StructType.fromDDL(schemas.READINGS).names, "was_quoted", "was_untimed"
    )


def prefilter_messages_by_keyword(messages: DataFrame, keyword: str) -> DataFrame:
    """Filter to messages that may contain an ASCII keyword, without parsing the JSON.

    JSON encodes a letter either literally or as a Unicode escape, so there are no false negatives.
    """
    text = F.col("payload").cast("string")
    escape_prefixes = sorted({f"\\u{ord(char):04x}"[:-1] for char in keyword})
    return messages.where(reduce(or_, map(text.contains, [keyword, *escape_prefixes])))


def with_received_at(df: DataFrame, default_time: Column | None = None) -> DataFrame:
    """Populate `received_at` from the broker timestamp, falling back to `default_time` or now."""
    default_time = F.current_timestamp() if default_time is None else default_time
    received_at = (
        F.coalesce("received_at", default_time)
        if "received_at" in df.columns
        else default_time
    )
    return df.withColumn("received_at", received_at)


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialize each reading as single-line JSON in the `value` column, at full precision."""
    message = F.struct(
        "reading_id",
        "sensor_id",
        "sensor_type",
        "value",
        format_event_time("event_time").alias("timestamp"),
        "location",
        "metadata",
    )
    return readings.select(F.to_json(message).alias("value"))


def decode_published(messages: DataFrame) -> DataFrame:
    """Decode a `payload` written by `encode_readings`. Internal messages need no validation."""
    reading = F.from_json("payload", schemas.PUBLISHED_PAYLOAD)
    flattened = flatten_readings(messages.withColumn("reading", reading))
    return flattened.withColumn("event_time", parse_event_time(F.col("timestamp")))
