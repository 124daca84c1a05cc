"""Fuzz the decoder against Python's JSON parser using randomly mutated synthetic payloads."""

import json
import math
import re
from collections import Counter
from datetime import datetime
from random import Random

import pytest

from lotpulse.operators import wire
from lotpulse.operators.feed_health import profile_payload_fields
from tests.building import messages, make_payload
from tests.comparing import to_tuples

NUM_FUZZ_CASES = 5_000
SEED_PAYLOADS = [
    make_payload(21.5),
    make_payload(
        -3,
        sensor_id="é",
        metadata={"unit": "°C"},
        timestamp="2025-03-11T10:20:30.25+01:00",
    ),
    make_payload(math.nan, radio={"bands": [1, {"a": None}], "on": True}),
]
MUTATION_FRAGMENTS = [
    *(bytes([byte]) for byte in b'{}[]",:\\ \n\t-+.eE019Z\x00\xff'),
    *b'null true NaN Infinity -Infinity INF \\u0041 \\u12 "" {} [] /**/'.split(),
    *b'"value":1, "value":"1", "value":{},'.split(),
    *b'"sensor_type":null, "location":1, "metadata":[],'.split(),
]
ISO_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?"
)
JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@pytest.fixture(scope="module")
def bodies():
    rng = Random(8)

    def make_mutated_payload():
        body = rng.choice(SEED_PAYLOADS)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(body) + 1)
            end = start + rng.choice([0, 0, 1, 1, 4])
            body = body[:start] + rng.choice([b"", *MUTATION_FRAGMENTS]) + body[end:]
        return body

    return sorted({make_mutated_payload() for _ in range(NUM_FUZZ_CASES)})


def members_of(body):
    try:
        parsed = json.loads(body.decode())
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def get_json_type(value):
    return JSON_TYPE_NAMES.get(type(value), "number")


def is_valid_timestamp(text):
    try:
        return bool(
            ISO_TIMESTAMP_PATTERN.fullmatch(text) and datetime.fromisoformat(text)
        )
    except (TypeError, ValueError):
        return False


def get_expected_reject_reason(body):
    parsed = members_of(body)
    if parsed is None or get_json_type(parsed.get("value")) not in ("number", "null"):
        return "malformed"
    if parsed.get("sensor_type") is None:
        return "missing_type"
    if not is_valid_timestamp(parsed.get("timestamp")):
        return "bad_timestamp"
    return (
        None
        if parsed.get("value") is not None and math.isfinite(parsed["value"])
        else "bad_value"
    )


def test_reject_reasons_match_python_reference(spark, bodies):
    decoded_df = wire.decode_readings(messages(spark, bodies).repartition(4))
    actual = to_tuples(decoded_df.select("payload", "reason"))
    assert [
        (body, reason)
        for body, reason in actual
        if reason != get_expected_reject_reason(body)
    ] == []
    assert len({reason for _, reason in actual}) == 5


def test_field_profile_matches_python_reference(spark, bodies):
    expected = Counter()
    for parsed in filter(None, map(members_of, bodies)):
        fields = {(name, get_json_type(value)) for name, value in parsed.items()}
        for parent in (name for name in parsed if isinstance(parsed[name], dict)):
            fields |= {
                (f"{parent}.{name}", get_json_type(child))
                for name, child in parsed[parent].items()
            }
        expected.update(fields)
    profile_df = profile_payload_fields(messages(spark, bodies).repartition(4))
    assert {row[:2]: row[2] for row in to_tuples(profile_df)} == expected
