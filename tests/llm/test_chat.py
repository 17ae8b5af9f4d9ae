"""Tests for chat event replay and conversation formatting. All turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fareflow.llm.chat import (
    audit_conversations,
    events_from_turns,
    format_conversations,
)
from fareflow.llm.chat_template import ChatTemplate, unescape
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpora import with_conflicting_columns

TEMPLATES = [ChatTemplate(), ChatTemplate("### ", ": ", "<|end|>", "")]
CONTROL_STRINGS = [
    "<turn>",
    "</turn>",
    "<",
    "#",
    "### ",
    ": ",
    "<|end|>",
    "\\",
    "u003c",
    "\n",
    "🚌",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(CONTROL_STRINGS), max_size=6).map("".join)
EVENT_SCHEMA = (
    "conv_id long, turn long, seq long, action string, role string, text string"
)


@pytest.mark.parametrize("template", TEMPLATES)
@settings(deadline=None, database=None, max_examples=300)
@given(
    turns=st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_adversarial_text_cannot_inject_turns_or_shift_loss_mask(template, turns):
    text, mask = template.render(turns)
    assert template.parse(text) == turns
    assert (
        text.count(template.turn_start) == text.count(template.turn_end) == len(turns)
    )
    assistant_texts = [content for role, content in turns if role == "assistant"]
    assert [unescape(text[start:end]) for start, end in mask] == assistant_texts


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError, match="could not be told"):
        ChatTemplate(turn_end="##")


def formatted(spark, events: list[tuple], **options):
    events_df = frame(spark, EVENT_SCHEMA, random.Random(5).sample(events, len(events)))
    events_df = with_conflicting_columns(events_df.selectExpr("*", "0 AS message_id"))
    return format_conversations(events_df.repartition(3), **options)


@pytest.mark.parametrize("options", [{}, {"block_turns": 2}, {"piece_chars": 1}])
def test_event_replay_yields_final_messages_regardless_of_chunking(spark, options):
    events = [
        (1, 0, 1, "message", "user", "What is 2+3?"),
        (1, 1, 2, "delta", "assistant", "Five"),
        (1, 2, 3, "message", "user", "Sure?"),
        (1, 5, 4, "delta", "assistant", "Yes"),
        (1, 0, 5, "edit", None, "What is 2+4?"),
        (1, 1, 6, "delta", "assistant", "Seven"),
        (1, 1, 7, "regenerate", None, None),
        (1, 1, 8, "delta", None, "Si"),
        (1, 1, 8, "delta", None, "Si"),
        (1, 1, 9, "delta", None, "x"),
        (1, 1, 10, "rating", None, "good"),
        (1, 2, 11, None, "user", "Thanks"),
        (1, 3, 12, "message", "user", "Oops"),
        (1, 3, 13, "delete", None, None),
        (2, 0, 1, "message", "user", "Withdrawn"),
        (2, 0, 2, "delete", None, None),
        (None, None, 1, "message", None, None),
        (None, 0, None, "message", "user", "a"),
        (None, 0, 1, "delta", "user", "c"),
        (None, 0, 1, "delta", "user", "b"),
    ]
    chunks = rows(formatted(spark, events, **options).drop("loss_spans"))
    turns = {}
    for conv_id, *_, text in chunks:
        turns.setdefault(conv_id, []).extend(ChatTemplate().parse(text))
    assert turns == {
        1: [("user", "What is 2+4?"), ("assistant", "Six"), ("user", "Thanks")],
        None: [("user", "abc"), ("", "")],
    }
    assert (sum(row[0] == 1 for row in chunks) > 1) == bool(options)


def test_audit_round_trips_long_and_duplicate_turns(spark):
    long_conversation = [
        (1, n, ("user", "assistant")[n % 2], f"\\ </turn> é{n}") for n in range(5000)
    ]
    edge_case_turns = [(2, 0, "user", None), *[(2, 1, "assistant", "🚌" * 500_000)] * 2]
    turns_df = frame(
        spark,
        "conv_id long, turn long, role string, text string",
        long_conversation + edge_case_turns,
    )

    def build_expected_row(turns: list[tuple]) -> tuple:
        full_text = "".join(f"{role}\n{text or ''}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
        ]
        length = len(
            ChatTemplate().render((role, text or "") for *_, role, text in turns)[0]
        )
        return turns[0][0], len(turns), digests[0], len(loss_text), digests[1], length

    events_df = events_from_turns(with_conflicting_columns(turns_df))
    audit_df = audit_conversations(format_conversations(events_df))
    assert rows(audit_df) == [
        build_expected_row(long_conversation),
        build_expected_row(edge_case_turns),
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert audit_conversations(formatted(spark, [])).count() == 0
