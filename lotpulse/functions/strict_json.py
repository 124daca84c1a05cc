"""Strict parsing of JSON objects with `from_json`.

By default, `from_json` ignores trailing content after the first value, keeps duplicate keys in a
map, and can't distinguish the string `"12"` from the number `12` once it is parsed as a string. The
expressions here work around those three limitations.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotpulse.functions.sharing import bind_once

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "rejected_text",
}
_STRING_MAP_TYPE = "map<string, string>"

# A complete JSON string. Possessive quantifiers avoid a regex stack overflow on long strings.
_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_TAG = "s"

# `to_json_skeleton` empties valid string values (not keys) and truncates numbers to one digit.
# Other strings are also matched, and preserved, so that a match never starts inside a string.
_VALID_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER_PATTERN = r"(?<=[:\s])-?([1-9]|0(?!\d))\d*+(?:\.\d++)?+(?=[\s,}])"
_SKELETON_PATTERN = (
    rf'("){_VALID_CONTENT_PATTERN}(")(?!\s*+:)|{_NUMBER_PATTERN}|({_STRING_PATTERN})'
)

# Infinity literals that Spark accepts as numbers but the wire format doesn't allow.
_NONSTANDARD_INFINITY_PATTERN = r"INF|\+Inf"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, or return null if they aren't valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_with_sentinel(text: Column, element_type: str) -> Column:
    """Parse `text`, followed by a sentinel, into `struct<items: array, rejected_text: string>`.

    The sentinel is an object containing the hash of `text`. It is the second of two items only if
    `text` is exactly one JSON value. `rejected_text` is set on a parse error or schema mismatch.
    """
    wrapped = F.concat(
        F.lit('{"items":['),
        text,
        F.lit(',{"seal":"'),
        _sentinel_hash(text),
        F.lit('"}]}'),
    )
    return F.from_json(
        wrapped, f"items array<{element_type}>, rejected_text string", _JSON_OPTIONS
    )


def is_valid_parse(parsed: Column, text: Column) -> Column:
    """True if `parse_with_sentinel` found exactly one object in `text`, matching the schema."""
    items = parsed["items"]
    return (
        parsed["rejected_text"].isNull()
        & F.get(items, 0).isNotNull()
        & F.get(items, 1)["seal"].eqNullSafe(_sentinel_hash(text))
        & ~_has_nonstandard_infinity(text)
    )


def to_json_skeleton(text: Column) -> Column:
    """Return the JSON text with string values emptied and numbers truncated to one digit.

    Keys, types and syntax errors are preserved, so messages of one structure share a few skeletons.
    """
    return F.regexp_replace(text, _SKELETON_PATTERN, "$1$2$3$4")


def parse_members(text: Column) -> Column:
    """Parse a single JSON object into a string map, or return null if `text` is anything else.

    Every key and string value is tagged before parsing, so that each member's type is recoverable.
    Read the map with `strip_tag`, `get_json_type`, `get_member_type` and `parse_nested_members`.
    """

    def parse_tagged(tagged: Column) -> Column:
        return bind_once(
            parse_with_sentinel(tagged, _STRING_MAP_TYPE),
            lambda parsed: F.when(
                is_valid_parse(parsed, tagged), last_per_name(F.get(parsed["items"], 0))
            ),
        )

    return bind_once(
        F.regexp_replace(text, _STRING_PATTERN, f'"{_STRING_TAG}$1"'), parse_tagged
    )


def parse_nested_members(member: Column) -> Column:
    """Parse a member of JSON type `object` into a string map."""
    return bind_once(F.from_json(member, _STRING_MAP_TYPE), last_per_name)


def strip_tag(key: Column) -> Column:
    """Remove the tag prefix to recover a member's original key."""
    return F.substr(key, F.lit(len(_STRING_TAG) + 1))


def get_json_type(member: Column) -> Column:
    """Return a tagged value's type: `string`, `number`, `boolean`, `null`, `object` or `array`."""
    return (
        F.when(member.isNull(), "null")
        .when(member.startswith(_STRING_TAG), "string")
        .when(member.startswith("{"), "object")
        .when(member.startswith("["), "array")
        .when(member.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def get_member_type(members: Column, key: str) -> Column:
    """Return the JSON type of the member at `key`, or `null` if it is missing."""
    return get_json_type(F.try_element_at(members, F.lit(_STRING_TAG + key)))


def last_per_name(members: Column) -> Column:
    """Deduplicate the keys of a parsed map, keeping the last entry for each."""
    keys = F.map_keys(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, idx: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - idx,
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(members)


def _sentinel_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _has_nonstandard_infinity(text: Column) -> Column:
    is_candidate = text.contains("INF") | text.contains("+Inf")
    return is_candidate & F.regexp_replace(text, _STRING_PATTERN, "").rlike(
        _NONSTANDARD_INFINITY_PATTERN
    )
