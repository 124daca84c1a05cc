"""A scan for credentials by known shapes and by entropy, with built-in functions only."""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.functions.sharing import bind_once
from lotpulse.llm.columns import find_all, null_to_empty


@dataclass(frozen=True)
class SecretPattern:
    """A kind of secret known by its form: a match of which `group` has at least `min_length`."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet of secrets: random text reaches `min_entropy` bits in a `window` of it."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)

# From the narrowest to the widest. About nineteen of twenty random windows reach each bound.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

ALLOW_LIST = (
    # Words and numbers, alone or joined into identifiers and paths
    r"^[-_/+]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|v?[0-9]++|[a-z])(?:[-_/+]++|$))++$",
    # UUIDs
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Integrity digests of web resources
    r"^sha(?:1|256|384|512)-",
    # Placeholders and spelled-out alphabets
    r"(?i:example|placeholder|xxxxxx|abcdefgh|01234567)",
)

# Sums of count * log2(count) are kept as integers of this scale, so that sliding never drifts.
_FIXED_POINT_SCALE = 2**32

# A long run is taken this many windows at a time, which bounds the arrays that it becomes.
_SCAN_CHUNK_CHARS = 4096


def find_secrets(
    documents: DataFrame,
    shapes: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """For each row: its `doc_id`, and the `spans` of its `text` that look like secrets.

    A span has a `kind`, a `start` and an excluded `end` in code points from 0, and an `entropy`.
    Spans are sorted by start, then in the order of `shapes` and `classes`; kinds may overlap.

    Every leftmost match of a shape is a span, without an entropy. Further candidates are the
    unbroken strings of the classes' characters, unless a pattern of `allow_list` is found in them.
    A run of one class within a candidate is a span if some window of it reaches the class's
    entropy, and is judged only by the first class that holds it.

    Null and empty texts have no spans, repeated rows each get theirs, other columns are ignored.
    The work is linear in a text's length, and nothing is shuffled.
    """
    text = F.col("text")
    by_kind = [
        _find_pattern_spans(text, shape, rank) for rank, shape in enumerate(shapes)
    ]
    if classes:
        by_kind.append(
            _find_entropy_spans(text, classes, allow_list, first_rank=len(shapes))
        )
    spans = F.transform(
        F.sort_array(F.concat(*by_kind)),
        lambda found: F.struct(
            *(found[x].alias(x) for x in ("kind", "start", "end", "entropy"))
        ),
    )
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    return texts.select("doc_id", spans.alias("spans"))


def max_window_entropy(run: Column, alphabet: str, window: int) -> Column:
    """The greatest Shannon entropy, in bits per character, of any `window` characters of `run`.

    One pass keeps a count for each character of `alphabet`, and the sum of count * log2(count),
    which each step changes only by the character that enters and the one that leaves. A run shorter
    than the window gives null.
    """
    weights = [
        round(count * math.log2(count or 1) * _FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    gains = F.lit([more - less for less, more in zip(weights, weights[1:])]).cast(
        "array<bigint>"
    )

    def state(counts: Column, total: Column, least: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), least.alias("least")
        )

    def least_total(symbols: Column) -> Column:
        def slide(last: Column, at: Column) -> Column:
            counts = last["counts"]
            entering = symbols[at]
            leaving = F.get(symbols, at - window)
            loss = F.coalesce(F.get(gains, F.get(counts, leaving) - 1), F.lit(0))
            total = last["total"] + F.get(gains, F.get(counts, entering)) - loss
            updated = F.transform(
                counts,
                lambda count, symbol: F.when(symbol == entering, count + 1)
                .when(symbol == leaving, count - 1)
                .otherwise(count),
            )
            least = F.least(last["least"], F.when(at >= window - 1, total))
            return F.when(entering == leaving, last).otherwise(
                state(updated, total, least)
            )

        zero = F.lit(0).cast("bigint")
        none = F.lit(None).cast("bigint")
        empty = state(F.array_repeat(F.lit(0), len(alphabet)), zero, none)
        return F.aggregate(F.transform(symbols, lambda _, at: at), empty, slide)[
            "least"
        ]

    def least_in(stretch: Column) -> Column:
        symbols = F.transform(
            F.split(stretch, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
        )
        return bind_once(symbols, least_total)

    overlapping = (
        f"(?=(.{{1,{_SCAN_CHUNK_CHARS + window - 1}}})).{{1,{_SCAN_CHUNK_CHARS}}}"
    )
    totals = F.transform(F.regexp_extract_all(run, F.lit(overlapping), 1), least_in)
    return math.log2(window) - F.array_min(totals) / float(window * _FIXED_POINT_SCALE)


def _find_pattern_spans(text: Column, shape: SecretPattern, rank: int) -> Column:
    def is_long_enough(match: Column) -> Column:
        secret = F.regexp_extract(match["value"], shape.pattern, shape.group)
        return F.length(secret) >= shape.min_length

    return F.transform(
        F.filter(find_all(text, shape.pattern), is_long_enough),
        lambda match: _build_finding(
            match["start"], match["end"], rank, shape.kind, F.lit(None)
        ),
    )


def _find_entropy_spans(
    text: Column,
    classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rank: int,
) -> Column:
    def runs_in(candidate: Column, at: int) -> Column:
        own, offset = classes[at], candidate["start"]
        narrower = [
            f"^{_build_run_pattern(other.alphabet, other.window)}$"
            for other in classes[:at]
        ]

        def measured(run: Column) -> Column:
            entropy = max_window_entropy(run["value"], own.alphabet, own.window)
            start = offset + run["start"]
            end = offset + run["end"]
            return _build_finding(start, end, first_rank + at, own.kind, entropy)

        runs = find_all(
            candidate["value"], _build_run_pattern(own.alphabet, own.window)
        )
        found = F.transform(_exclude_matches(runs, narrower), measured)
        return F.filter(found, lambda run: run["entropy"] >= own.min_entropy)

    def spans_in(candidate: Column) -> Column:
        return F.concat(*(runs_in(candidate, at) for at in range(len(classes))))

    alphabets = "".join(own.alphabet for own in classes)
    candidates = find_all(
        text, _build_run_pattern(alphabets, min(own.window for own in classes))
    )
    return F.flatten(F.transform(_exclude_matches(candidates, allow_list), spans_in))


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}+"


def _exclude_matches(matches: Column, patterns: Sequence[str]) -> Column:
    if not patterns:
        return matches
    any_of = "|".join(f"(?:{pattern})" for pattern in patterns)
    return F.filter(matches, lambda match: ~match["value"].rlike(any_of))


def _build_finding(
    start: Column, end: Column, rank: int, kind: str, entropy: Column
) -> Column:
    return F.struct(
        start.alias("start"),
        F.lit(rank).alias("rank"),
        end.alias("end"),
        F.lit(kind).alias("kind"),
        entropy.cast("double").alias("entropy"),
    )
