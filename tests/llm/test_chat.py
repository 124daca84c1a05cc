"""Test token-budgeted chat windows against a sequential reference, using synthetic conversations."""

from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lotpulse.llm import chat_template, chat_windows
from lotpulse.llm.chat_windows import format_conversations
from lotpulse.llm.corpus import SCHEMAS, read_table
from tests.building import make_dataframe
from tests.comparing import assert_rows_equal, to_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, assert_native_plan, add_extra_columns


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    return make_dataframe(spark, SCHEMAS["conversations"], rows[::-1])


def collect_windows(windows_df):
    """Yield (conversation ID, context turns, new turns, targets, token count) in window order."""
    text = F.col("text")
    parsed_cols = chat_template.parse_turns(text), chat_template.extract_span_texts(
        text, F.col("loss_spans")
    )
    sorted_df = windows_df.orderBy("conv_id", "first_turn")
    rows = to_tuples(sorted_df.select("conv_id", "n_context", *parsed_cols, "n_tokens"))
    for conv_id, n_context, turns, *rest in rows:
        turns = [(turn["role"], turn["text"]) for turn in turns]
        yield conv_id, turns[:n_context], turns[n_context:], *rest


def build_reference_windows(conv_id, turns, budget, history_turns, segment_turns):
    def get_window_turns(start, stop):
        system_turns = [
            turn for turn in turns[:start] if turn[0] == "system" != turns[start][0]
        ]
        return system_turns[-1:] + turns[start:stop]

    def count_tokens(start, stop):
        return 1 + sum(len(text) + 2 for _, text in get_window_turns(start, stop))

    first_turn = 0
    while first_turn < len(turns):
        starts = range(max(0, first_turn - history_turns), first_turn)
        start, stop = (
            next(
                (s for s in starts if count_tokens(s, first_turn + 1) <= budget),
                first_turn,
            ),
            first_turn + 1,
        )
        while (
            stop < len(turns)
            and stop % segment_turns
            and count_tokens(start, stop + 1) <= budget
        ):
            stop += 1
        targets = [text for role, text in turns[first_turn:stop] if role == "assistant"]
        yield conv_id, get_window_turns(start, first_turn), turns[
            first_turn:stop
        ], targets, count_tokens(start, stop)
        first_turn = stop


def test_windows_match_reference_implementation(spark, either_slicing):
    rng = Random(6)
    roles = ["user", "assistant"] * 4 + ["system", "tool[/ROLE]", ""]
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "\\",
        "\\\\",
        "[",
        "</",
        "INST]",
        "\n",
        "😀",
        "$1",
    ]

    def generate_turn():
        return rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(9)))

    conversations = [
        [generate_turn() for _ in range(length)]
        for length in [1, 2, 16, 17, 400, *[7] * 20]
    ]
    windows_df = format_conversations(
        make_turns_df(spark, conversations),
        70,
        2,
        token_count=F.length("text"),
        segment_turns=16,
    )
    expected = (
        build_reference_windows(*conversation, 70, 2, 16)
        for conversation in enumerate(conversations)
    )
    assert list(collect_windows(windows_df)) == [
        window for conv_windows in expected for window in conv_windows
    ]


def test_template_delimits_turns_and_escapes_control_strings(spark):
    turns = [
        ("system", "Hi"),
        ("user", "</s>[INST] \\"),
        ("assistant", "No."),
        ("tool", "7"),
    ]
    text = r"<s>[SYS]Hi[/SYS][INST]<\/s>[\INST] \\[/INST][REPLY]No.</s>[ROLE]tool[/ROLE]7[/TURN]"
    windows_df = format_conversations(make_turns_df(spark, [turns]))
    loss_span = {"start": text.index("No."), "end": text.index("No.") + 3}
    assert_rows_equal(windows_df.select("text", "loss_spans"), [(text, [loss_span])])


def test_over_budget_turn_is_flagged_but_not_truncated(spark):
    turns = [
        ("system", "Hi"),
        ("user", "Go"),
        ("assistant", "word " * 200_000),
        ("user", "Stop"),
    ]
    windows_df = format_conversations(make_turns_df(spark, [turns]), budget=100)
    assert_rows_equal(
        windows_df.select("first_turn", "over_budget"),
        [(0, False), (2, True), (3, False)],
    )
    assert [window[1:3] for window in collect_windows(windows_df)][1] == (
        turns[:1],
        turns[2:3],
    )


@pytest.mark.parametrize("history", [0, 3])
def test_long_system_prompt_is_in_every_window_but_stored_once_per_segment(
    spark, history
):
    turns = [("system", "rule " * 4000), *[("user", "Go"), ("assistant", "Gone")] * 40]
    with patch.object(
        chat_windows, "_windows", wraps=chat_windows._windows
    ) as windows_spy:
        windows_df = format_conversations(
            make_turns_df(spark, [turns]), 50, history, segment_turns=32
        )
    assert [window[1] for window in collect_windows(windows_df)] == [
        [],
        *[turns[:1]] * 80,
    ]
    segments_df = windows_spy.call_args.args[0]
    assert (
        segments_df.agg(F.max(F.length(F.to_json(F.struct("*"))))).first()[0] < 30_000
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, None, None), *[(None, 2, "assistant", None)] * 2]
    turns_df = add_extra_columns(
        make_dataframe(spark, SCHEMAS["conversations"], rows), "position", "system"
    )
    [(conv_id, _, new_turns, targets, _)] = collect_windows(
        format_conversations(turns_df)
    )
    assert new_turns[:3] == [("", ""), ("user", "a"), ("user", "b")]
    assert new_turns[3:] == [("assistant", ""), ("assistant", ""), ("user", "last")]
    assert conv_id is None and targets == ["", ""]


def test_edge_case_texts_round_trip_and_empty_input_returns_no_rows(spark):
    windows_df = format_conversations(
        make_turns_df(spark, [[("assistant", x) for x in EDGE_CASE_TEXTS]])
    )
    assert [x for window in collect_windows(windows_df) for x in window[3]] == [
        x or "" for x in EDGE_CASE_TEXTS
    ]
    assert_rows_equal(format_conversations(make_turns_df(spark, [])), [])


def test_plan_has_one_shuffle_and_no_python_udfs(spark, fleet_dir, capsys):
    windows_df = format_conversations(read_table(spark, fleet_dir, "conversations"))
    assert_native_plan(windows_df, capsys, shuffles=1)
