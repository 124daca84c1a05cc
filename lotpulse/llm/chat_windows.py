"""Conversations as training texts under a token budget, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotpulse.llm import chat_template
from lotpulse.llm.columns import int_range, null_to_empty, prefix_sums, span
from lotpulse.plans.ordered import build_ordered_groups

# Roughly what a subword tokenizer makes one token of: a few letters, or any other visible sign.
_TOKEN_PATTERN = r"\p{L}{1,4}|[^\s\p{L}]"
_MARKER_TOKEN_COUNT = 2
_BOS_TOKEN_COUNT = 1

_TURN_SORT_COLUMNS = ("is_unnumbered", "turn", "role", "text")


def format_conversations(
    turns: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    *,
    token_count: Column | None = None,
    segment_turns: int = 256,
) -> DataFrame:
    """Cut conversations (`conv_id`, `turn`, `role`, `text`) into formatted windows of whole turns.

    A window takes as many new turns as `budget` tokens allow. Before them it repeats, as context,
    the latest system turn and up to `history_turns` preceding turns, as far as they leave room for
    one new turn. Only new assistant turns are targets, so each is learned from exactly once.
    `token_count` gives a turn's exact tokens where they are known; otherwise they are estimated.

    One row per window: `conv_id`, `first_turn` (the position of its first new turn, from 0),
    `n_context` (repeated turns), `n_tokens`, `over_budget`, the `text` in the form of
    `chat_template`, and `loss_spans`, the targets in code points of that text.

    No turn is ever cut: one that can't fit gets a window that is `over_budget`. Null texts and
    roles are empty. Turns without a number come last, ties go by role and text, and repeated rows
    are separate turns. Null is an id like any other. Other columns are ignored.

    A new window also begins every `segment_turns` turns, which lets a conversation of any length
    be laid out by many tasks, in arrays of bounded size.
    """
    if budget < 1 or not 0 <= history_turns < segment_turns:
        raise ValueError(
            "The budget must be positive, and the history shorter than a segment"
        )
    segments = _segment_conversations(
        _annotate_turns(turns, token_count), segment_turns, history_turns
    )
    return _render_windows(_windows(segments, budget, history_turns), budget)


def _annotate_turns(turns: DataFrame, token_count: Column | None) -> DataFrame:
    """The turns with `tokens`, `position`, earlier `n_systems` and the latest such `system`."""
    estimate = F.regexp_count(null_to_empty("text"), F.lit(_TOKEN_PATTERN))
    tokens = estimate if token_count is None else F.coalesce(token_count, estimate)
    rows = turns.select(
        "conv_id",
        F.isnull("turn").alias("is_unnumbered"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        (tokens.cast("bigint") + _MARKER_TOKEN_COUNT).alias("tokens"),
    )
    is_system = F.col("role") == "system"
    counts = {"position": F.lit(1), "n_systems": is_system.cast("int")}
    latest = {"system": F.when(is_system, F.struct(*_TURN_SORT_COLUMNS, "tokens"))}
    return (
        build_ordered_groups(rows, ["conv_id"], _TURN_SORT_COLUMNS)
        .preceding(sums=counts, maxima=latest)
        .rows
    )


def _segment_conversations(
    numbered: DataFrame, segment_turns: int, history_turns: int
) -> DataFrame:
    """Arrays of consecutive `turns`, of which the first `n_lent` belong to the segment before.

    The system turn in force at the first of them is `inherited`. No turn holds a copy of one.
    """
    position = F.col("position")
    own, following = (
        F.floor((position + ahead) / segment_turns) for ahead in (0, history_turns)
    )
    needs_system = F.col("system").isNotNull() & (F.col("role") != "system")
    turn = F.struct(
        position,
        "tokens",
        F.struct("role", "text").alias("content"),
        "n_systems",
        needs_system.alias("needs_system"),
        F.when(needs_system, F.col("system.tokens"))
        .otherwise(0)
        .alias("system_tokens"),
    )
    is_first = position == F.col("segment") * segment_turns - history_turns
    inherited = F.when(is_first & needs_system, F.struct("system.role", "system.text"))
    return (
        numbered.withColumn("segment", F.explode(F.sequence(own, following)))
        .withColumns({"turn": turn, "inherited": inherited})
        .groupBy("conv_id", "segment")
        .agg(
            F.sort_array(F.collect_list("turn")).alias("turns"),
            F.max("inherited").alias("inherited"),
            F.count_if(own < F.col("segment")).cast("int").alias("n_lent"),
        )
    )


def _windows(segments: DataFrame, budget: int, history_turns: int) -> DataFrame:
    """One row per window, with the `contents` of all its turns."""
    turns = F.col("turns")
    before = F.col("before")
    cuts = F.col("cuts")

    def cost(start: Column, stop: Column) -> Column:
        return (
            _BOS_TOKEN_COUNT
            + turns[start]["system_tokens"]
            + before[stop]
            - before[start]
        )

    def place(earlier: Column, at: Column) -> Column:
        starts = int_range(F.greatest(at - history_turns, F.lit(0)), at)
        fitting = F.filter(starts, lambda start: cost(start, at + 1) <= budget)
        cut = F.struct(
            F.coalesce(F.get(fitting, 0), at).alias("start"), at.alias("first")
        )
        open_start = F.try_element_at(earlier, F.lit(-1))["start"]
        fits = cost(open_start, at + 1) <= budget
        return F.when(fits, earlier).otherwise(F.array_append(earlier, cut))

    def window(cut: Column, at: Column) -> Column:
        start, first = cut["start"], cut["first"]
        stop = F.coalesce(F.get(cuts, at + 1)["first"], F.size(turns))
        needs_system = turns[start]["needs_system"]
        system_at = turns[start]["n_systems"] - turns[0]["n_systems"]
        return F.struct(
            turns[first]["position"].alias("first_turn"),
            (needs_system.cast("int") + first - start).alias("n_context"),
            cost(start, stop).alias("n_tokens"),
            F.when(needs_system, system_at.cast("int")).alias("system_at"),
            F.slice(turns, start + 1, stop - start)["content"].alias("contents"),
        )

    no_cuts = F.array().cast("array<struct<start:int,first:int>>")
    own_systems = F.filter(turns["content"], lambda turn: turn["role"] == "system")
    systems = F.array_prepend(own_systems, F.col("inherited"))
    retained = F.array_compact(F.array(F.get("systems", "system_at")))
    return (
        segments.withColumn("before", F.array_prepend(prefix_sums(turns["tokens"]), 0))
        .withColumn(
            "cuts",
            F.aggregate(int_range(F.col("n_lent"), F.size(turns)), no_cuts, place),
        )
        .withColumn("systems", systems)
        .select("conv_id", "systems", F.inline(F.transform(cuts, window)))
        .withColumn("contents", F.concat(retained, "contents"))
    )


def _render_windows(windows: DataFrame, budget: int) -> DataFrame:
    """Lay each turn out as three `parts`, of which the middle one may be a target."""
    parts, ends = F.col("parts"), F.col("ends")

    def laid_out(turn: Column) -> Column:
        role = turn["role"]
        text = chat_template.escape_control_strings(turn["text"])
        return F.array(
            chat_template.get_start_marker(role),
            text,
            chat_template.get_end_marker(role),
        )

    def target(turn: Column, at: Column) -> Column:
        is_target = (turn["role"] == "assistant") & (at >= F.col("n_context"))
        return F.when(is_target, span(ends[3 * at + 1], ends[3 * at + 2]))

    all_parts = F.array_prepend(
        F.flatten(F.transform("contents", laid_out)), chat_template.BOS_TOKEN
    )
    return (
        windows.withColumn("parts", all_parts)
        .withColumn(
            "ends", prefix_sums(F.transform(parts, lambda part: F.length(part)))
        )
        .select(
            "conv_id",
            "first_turn",
            "n_context",
            "n_tokens",
            (F.col("n_tokens") > budget).alias("over_budget"),
            F.array_join(parts, "").alias("text"),
            F.array_compact(F.transform("contents", target)).alias("loss_spans"),
        )
    )
