"""Tests for chat message reconstruction and formatting. All chat turns are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import chat
from tests.helpers import assert_same_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

EVENTS_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
FRAGMENTS = [*chat.CONTROL_STRINGS, *"[]<>\\/s", "INST", "[\\INST]", "\n"]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_reversibly(text):
    assert not any(
        control_string in chat.escape(text) for control_string in chat.CONTROL_STRINGS
    )
    assert chat.unescape(chat.escape(text)) == text


def test_reconstructs_messages_from_out_of_order_events(spark):
    histories = {
        "Hello": [("start", "He"), ("delta", "l"), ("delta", None), ("delta", "lo")],
        "fixed!": [("start", "typo"), ("edit", "fixed"), ("delta", "!")],
        "second try": [
            ("delta", "first"),
            ("regenerate", None),
            ("delta", "second try"),
        ],
        None: [("start", "gone"), ("delete", None), ("delta", "late")],
        "back": [
            ("start", "x"),
            ("delete", None),
            ("edit", "back"),
            ("typing", "…"),
            (None, "?"),
        ],
    }
    events = [
        (1, turn, 0, seq, kind, None if seq else "user", text)
        for turn, history in enumerate(histories.values())
        for seq, (kind, text) in enumerate(history)
    ]
    events = events * 2 + [
        (None, None, None, None, "start", None, text) for text in "ba"
    ]
    random.Random(0).shuffle(events)
    result_df = chat.reconstruct_messages(
        with_conflicting_columns(make_df(spark, events, EVENTS_SCHEMA), "stretch")
    )
    expected = [
        (1, turn, 0, "user", text) for turn, text in enumerate(histories) if text
    ]
    assert_same_rows(result_df, [*expected, (None, None, None, None, "a")])


def test_template_and_loss_mask(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "😀 </s>"),
        ("assistant", "[INST]"),
        ("tool", "7"),
    ]
    events = [(1, turn, 0, 0, "start", *message) for turn, message in enumerate(turns)]
    (sample,) = chat.format_conversations(
        make_df(spark, events, EVENTS_SCHEMA)
    ).collect()
    assert sample.text.split("\n") == [
        "[SYS]Be brief.[/SYS]",
        "[INST]😀 <\\/s>[/INST]",
        "<s>[\\INST]</s>",
        "[ROLE]tool[TEXT]7[/ROLE]",
        "",
    ]
    assert [sample.text[start:end] for start, end in sample.loss_spans] == ["[\\INST]"]


def test_long_conversation_splits_at_turn_boundaries_and_round_trips(spark):
    rng = random.Random(1)
    roles = ["user", "assistant", None, "[TEXT]", "Assistant"]
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(FRAGMENTS, k=9)) for _ in range(200)]
    turns = [(rng.choice(roles), text) for text in texts]
    events = [
        (7, n // 2 - 30, n % 2, 0, "start", *message)
        for n, message in enumerate(turns[:-1])
    ]
    events.append((7, None, 0, 0, "start", *turns[-1]))
    samples = chat.format_conversations(
        make_df(spark, events, EVENTS_SCHEMA), 25, sample_chars=900
    )
    samples = samples.orderBy("part").collect()

    assert max(sample.n_turns for sample in samples) < 30
    parsed_turns = [
        turn for sample in samples for turn in chat.parse_turns(sample.text)
    ]
    assert parsed_turns == [(role or "", text or "") for role, text in turns]
    loss_span_texts = [
        chat.unescape(row.text[start:end])
        for row in samples
        for start, end in row.loss_spans
    ]
    assert loss_span_texts == [
        text or "" for role, text in turns if role == "assistant"
    ]


def test_empty_log(spark):
    assert chat.format_conversations(make_df(spark, [], EVENTS_SCHEMA)).isEmpty()
