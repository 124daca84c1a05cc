"""Explicit schemas for the tables and the wire format. Schema inference is never used."""

SECTION_KEY = ("parking_lot", "floor", "section")
SERIES_KEY = ("sensor_id", "sensor_type")
WINDOW_KEY = ("sensor_type", "window_start", "window_end")
WINDOW_VALUE_COLUMNS = ("avg_value", "min_value", "max_value")

# Sort keys: event time (device clock) and arrival time (broker clock). The id breaks ties.
EVENT_ORDER = ("event_time", "reading_id")
ARRIVAL_ORDER = ("received_at", "reading_id")

LOCATION_TYPE = "struct<parking_lot: string, floor: string, section: string>"

# The minimal schema needed to validate a message, and wider schemas for jobs that need more fields.
BASE_PAYLOAD = "sensor_type string, value double, timestamp string"
PAYLOAD_WITH_LOCATION = f"{BASE_PAYLOAD}, location {LOCATION_TYPE}"
PAYLOAD = f"sensor_id string, {PAYLOAD_WITH_LOCATION}, metadata map<string, string>"
PUBLISHED_PAYLOAD = f"reading_id bigint, {PAYLOAD}"

MESSAGES = (
    "message_id bigint, topic_partition int, topic_offset bigint, received_at timestamp, "
    "payload binary"
)
READINGS = (
    "reading_id bigint, sensor_id string, sensor_type string, value double, event_time timestamp, "
    f"received_at timestamp, location {LOCATION_TYPE}, metadata map<string, string>, origin string"
)
SAMPLES = (
    "reading_id bigint, sensor_id string, sensor_type string, value double, event_time timestamp, "
    f"location {LOCATION_TYPE}"
)
OVERRIDES = "reading_id bigint, sensor_type string, value double, event_time timestamp"
QUARANTINE = "message_id bigint, received_at timestamp, reason string, payload binary"
HEARTBEATS = "complete_until timestamp"

CATALOG = (
    "sensor_type string, unit string, description string, range_min double, range_max double, "
    "default_value double"
)
RULES = (
    "sensor_type string, direction string, warning double, critical double, "
    "warning_message string, critical_message string"
)
RULE_CHANGES = (
    "change_id bigint, parking_lot string, sensor_type string, warning double, critical double, "
    "changed_at timestamp"
)

ALARMS = (
    "alarm_id bigint, event_time timestamp, raised_at timestamp, sensor_type string, value double, "
    "severity string, message string, parking_lot string, floor string, section string, "
    "acknowledged boolean"
)
ACKS = "alarm_id bigint, acked_at timestamp"
OUTBOX = "reading_id bigint, event_time timestamp, body string"

AGGREGATES = (
    "sensor_type string, window_start timestamp, window_end timestamp, "
    "avg_value double, min_value double, max_value double"
)
COUNTED_AGGREGATES = (
    "sensor_type string, window_start timestamp, window_end timestamp, reading_count bigint, "
    "avg_value double, min_value double, max_value double"
)
AGGREGATE_WRITES = f"write_id bigint, written_at timestamp, {AGGREGATES}"

TABLES = {
    "sensor_messages": MESSAGES,
    "sensor_readings": READINGS,
    "sensor_samples": SAMPLES,
    "manual_overrides": OVERRIDES,
    "alarm_acks": ACKS,
    "rule_changes": RULE_CHANGES,
    "aggregate_writes": AGGREGATE_WRITES,
    "sensor_aggregates": AGGREGATES,
    "sensor_catalog": CATALOG,
    "alarm_rules": RULES,
}
