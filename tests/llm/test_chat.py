"""Tests for event log replay and chat template round trips. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowmend.llm.chat import (
    ChatTemplate,
    format_chats,
    turns_to_event_log,
    digest_formatted_chats,
)
from tests.llm.corpus import documents
from tests.support import assert_same_rows, to_tuples

SCHEMA = "conv_id long, turn long, seq long, kind string, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["<", "\\", "turn>", "/turn>", "says>", "\n", "😀", "assistant"])
).map("".join)


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4))
def test_template_round_trips_and_loss_mask_covers_assistant_text(messages):
    template = ChatTemplate()
    text, spans = template.render(messages)
    assert template.parse(text) == messages
    assert (
        text.count("<turn>")
        == text.count("<says>")
        == text.count("</turn>")
        == len(messages)
    )
    assert [template.unescape(text[start:end]) for start, end in spans] == [
        content for role, content in messages if role == "assistant"
    ]


def test_rejects_ambiguous_template():
    with pytest.raises(ValueError):
        ChatTemplate(begin="##", middle="#:", end="#.")


def test_replays_deltas_edits_regenerations_and_malformed_events_in_order(spark):
    events = [
        (1, 0, 1, "message", "user", "Helo"),
        (1, 1, 2, "message", "assistant", None),
        (1, 1, 3, "delta", None, "Wrong"),
        (1, 0, 4, "edit", None, "Hi </turn>"),
        (1, 1, 5, "regenerate", None, "H"),
        (1, 1, 6, "delta", None, "o"),
        (1, 1, 6, "delta", None, "o"),
        (1, 1, 7, "delta", None, "o"),
        (1, 1, None, "delta", None, "!"),
        (1, 1, 8, "reaction", None, "ignored"),
        (1, 2, 9, "message", "user", "Gone"),
        (1, 2, 10, "delete", None, None),
        (2, 0, 1, "delete", None, None),
        (None, None, None, "delta", None, "lost start"),
    ]
    random.Random(0).shuffle(events)
    first_chat = (
        "<turn>user<says>Hi <\\/turn></turn>\n<turn>assistant<says>Hoo!</turn>\n"
    )
    orphan_chat = "<turn><says>lost start</turn>\n"
    expected = [
        (1, 0, first_chat, [{"start": 56, "end": 60}]),
        (2, 0, "", []),
        (None, None, orphan_chat, []),
    ]
    assert_same_rows(format_chats(documents(spark, events, SCHEMA)), expected)


def reference_replay_events(events):
    """Return each conversation's messages by replaying its deduplicated events in order."""
    conversations, open_turn = {}, None
    for conv_id, turn, _, kind, role, text in sorted(set(events)):
        messages = conversations.setdefault(conv_id, [])
        is_open = open_turn == (conv_id, turn)
        if kind == "delete":
            del messages[len(messages) - is_open :]
        elif kind == "message" or not is_open:
            messages.append((role, text))
        else:
            messages[-1] = (messages[-1][0], messages[-1][1] * (kind == "delta") + text)
        open_turn = None if kind == "delete" else (conv_id, turn)
    return conversations


def test_random_logs_with_ties_and_duplicates_match_reference(spark):
    rng = random.Random(0)
    kinds = ["message", "delta", "delta", "edit", "regenerate", "delete"]
    choices = [
        range(60),
        range(4),
        range(6),
        kinds,
        ["user", "assistant"],
        ["", "a", "<", "/turn>", "\\", "😀"],
    ]
    events = [tuple(map(rng.choice, choices)) for _ in range(2000)]
    parts = to_tuples(
        format_chats(documents(spark, events + events[:300], SCHEMA)).select(
            "conv_id", "text"
        )
    )
    assert {
        conv_id: ChatTemplate().parse(text) for conv_id, text in parts
    } == reference_replay_events(events)


def test_turns_to_event_log_preserves_duplicate_null_and_long_turns(spark):
    long_text = "é<turn> " * 1_000_000
    turns = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (1, 1, "assistant", long_text),
    ]
    event_log = turns_to_event_log(
        documents(spark, turns, "conv_id long, turn int, role string, text string")
    )
    digests = digest_formatted_chats(format_chats(event_log))
    expected_digest = hashlib.sha256(
        f"user\nhi\nuser\nhi\nassistant\n{long_text}\n\n\n".encode()
    ).hexdigest()
    assert to_tuples(digests.select("n_turns", "turns_sha256", "loss_chars")) == [
        (4, expected_digest, len(long_text))
    ]


def test_large_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [
        (("user", "assistant")[i % 2], f"é<turn>{i}" * (100_000 if i == 7 else 1))
        for i in range(1000)
    ]
    parts = format_chats(
        documents(
            spark, [(9, i, 0, "message", *turn) for i, turn in enumerate(turns)], SCHEMA
        )
    )
    assert parts.count() == 4
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for role, text in turns if role == "assistant")
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    rendered, _ = ChatTemplate().render(turns)
    assert to_tuples(digest_formatted_chats(parts)) == [
        (9, 1000, digests[0], len(loss_text), digests[1], len(rendered))
    ]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        to_tuples(digest_formatted_chats(format_chats(documents(spark, [], SCHEMA))))
        == []
    )
