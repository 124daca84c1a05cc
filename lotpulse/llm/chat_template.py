"""Chat template for serializing a conversation to a single string and parsing it back.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi.</s>[ROLE]tool[/ROLE]42[/TURN]

Turn text is escaped by doubling backslashes and inserting a backslash after the first character of
each control string. Escaped text cannot open or close a turn, and `unescape_control_strings`
restores the original exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"

# Start and end markers for each standard role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

# Custom roles include the role name in the start marker.
ROLE_OPENER = "[ROLE]"
ROLE_CLOSER = "[/ROLE]"
OTHER_CLOSER = "[/TURN]"

_START_MARKERS = (*(start for start, _ in ROLE_MARKERS.values()), ROLE_CLOSER)
_END_MARKERS = (*(end for _, end in ROLE_MARKERS.values()), OTHER_CLOSER)
CONTROL_STRINGS = (BOS_TOKEN, ROLE_OPENER, *_START_MARKERS, *_END_MARKERS)


def escape_control_strings(text: Column) -> Column:
    """Escape the text so that it contains no control strings."""
    first_char_pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return F.regexp_replace(text, rf"(?=[\\<\[])(?:\\|{first_char_pattern})", r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Restore text that was escaped by `escape_control_strings`."""
    return F.regexp_replace(text, r"\\(.)", "$1")


def get_start_marker(role: Column) -> Column:
    """Return the marker that opens a turn with the given role."""
    custom = F.concat(
        F.lit(ROLE_OPENER), escape_control_strings(role), F.lit(ROLE_CLOSER)
    )
    return F.coalesce(
        *(F.when(role == name, pair[0]) for name, pair in ROLE_MARKERS.items()), custom
    )


def get_end_marker(role: Column) -> Column:
    """Return the marker that closes a turn with the given role."""
    standard = (F.when(role == name, pair[1]) for name, pair in ROLE_MARKERS.items())
    return F.coalesce(*standard, F.lit(OTHER_CLOSER))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of (`role`, `text`) structs, using only its markers."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, _build_marker_pattern(_START_MARKERS), 2)
        standard = (
            F.when(turn.startswith(pair[0]), name)
            for name, pair in ROLE_MARKERS.items()
        )
        role = F.coalesce(
            *standard, unescape_control_strings(_strip_prefix(ROLE_OPENER, parts[0]))
        )
        return F.struct(
            role.alias("role"), unescape_control_strings(parts[1]).alias("text")
        )

    turns = F.split(
        _strip_prefix(BOS_TOKEN, formatted), _build_marker_pattern(_END_MARKERS)
    )
    return F.transform(F.array_remove(turns, ""), parse_turn)


def extract_span_texts(formatted: Column, spans: Column) -> Column:
    """Extract and unescape each span of the formatted text."""

    def extract_span(span: Column) -> Column:
        start = span["start"] + 1
        length = span["end"] - span["start"]
        return unescape_control_strings(
            formatted.substr(start.cast("int"), length.cast("int"))
        )

    return F.transform(spans, extract_span)


def _build_marker_pattern(markers: Iterable[str]) -> str:
    return "|".join(map(re.escape, markers))


def _strip_prefix(prefix: str, text: Column) -> Column:
    return F.substr(text, F.lit(len(prefix) + 1))
