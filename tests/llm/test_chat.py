"""Tests for chat event replay and rendering. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from placemill.llm import chat
from placemill.llm.chat_audit import conversation_digests
from tests.llm.support import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support.plans import get_physical_plan
from tests.support.rows import read_table

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def make_events_df(spark, events):
    return with_conflicting_columns(
        table(spark, random.Random(0).sample(events, len(events)), EVENT_SCHEMA)
    )


def test_rendered_text_digests_match_source_turns(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_table(sample_dir, "conversations")]
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        chat.ChatTemplate().turn_end,
        "long " * 20_000,
    ]
    rows += [
        (-1, 100 * n, ["user", "assistant"][n % 2], text)
        for n, text in enumerate(texts)
    ]
    events = []
    lines = defaultdict(list)
    loss_texts = defaultdict(str)
    for conv_id, turn, role, text in sorted(rows, key=lambda row: row[:2]):
        text = text or ""
        steps = [("message", "draft"), ("edit", text[:9]), ("delta", text[9:])]
        events += [
            (conv_id, turn, 0, n, kind, role, part)
            for n, (kind, part) in enumerate(steps)
        ]
        lines[conv_id].append(f"{role}\n{text}\n")
        loss_texts[conv_id] += text * (role == "assistant")

    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    digests = conversation_digests(make_events_df(spark, events))
    assert not any(
        word in get_physical_plan(digests) for word in ("Python", "Arrow", "Pandas")
    )
    assert sorted(row[:5] for row in digests.collect()) == [
        (
            conv_id,
            len(turns),
            sha256("".join(turns)),
            len(loss_texts[conv_id]),
            sha256(loss_texts[conv_id]),
        )
        for conv_id, turns in lines.items()
    ]
    assert conversation_digests(make_events_df(spark, [])).count() == 0


def test_replay_events_produces_final_messages(spark):
    histories = {
        "Hello there": [
            (1, "message", "Hel"),
            (2, "delta", "lo"),
            (3, "delta", " there"),
        ],
        "fixed!": [(1, "message", "fxied"), (2, "edit", "fixed"), (3, "delta", "!")],
        "second": [
            (1, "delta", "first"),
            (2, "regenerate", None),
            (3, "delta", "second"),
        ],
        "haha": [(1, "delta", "ha"), (1, "delta", "ha"), (2, "delta", "ha")],
        "back": [(1, "message", "gone"), (2, "delete", None), (3, "edit", "back")],
        "tie ab": [(1, "delta", "b"), (1, "delta", "a"), (1, "message", "tie ")],
        "kept": [(None, "message", "kept"), (2, "typing", "x"), (3, None, "y")],
        "": [(1, "message", None)],
        None: [(1, "message", "gone"), (2, "delete", None), (3, "delta", "late")],
    }
    events = [
        (1, turn, turn, seq, kind, "user" if n == 0 else None, text)
        for turn, history in enumerate(histories.values())
        for n, (seq, kind, text) in enumerate(history)
    ]
    messages = (
        chat.replay_events(make_events_df(spark, events)).orderBy("turn").collect()
    )
    assert [(row.role, row.text) for row in messages] == [
        ("user", t) for t in list(histories)[:-1]
    ]


def test_renders_example_with_one_shuffle_and_no_python_udfs(spark):
    events = [
        (None, 0, 0, 0, "message", "user", "a<|end|>"),
        (None, 1, 1, 1, "message", "assistant", "😀\\</s>"),
    ]
    rendered = chat.render(chat.replay_events(make_events_df(spark, events)))
    assert get_physical_plan(rendered).count("Exchange") == 1
    assert not any(
        word in get_physical_plan(rendered) for word in ("Python", "Arrow", "Pandas")
    )
    (row,) = rendered.collect()
    assert row.formatted == (
        r"<|start|>user<|message|>a<\|end|><|end|><|start|>assistant<|message|>😀\\<\/s><|end|>"
    )
    assert row.loss_spans == [(69, 8)]


def test_arbitrary_text_round_trips_through_multipart_conversation(spark):
    rng = random.Random(1)
    template = chat.ChatTemplate()
    fragments = [
        *template.controls,
        "\\",
        "<",
        "<|",
        "|>",
        "end|>",
        "[",
        "s>",
        "\n",
        "$1",
        "😀",
    ]
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(400)]
    roles = rng.choices(["user", "assistant", "<|end|>", None], k=len(texts))
    turns = [*range(len(texts) - 1), None]
    events = [
        (7, turn, 0, 0, "message", *message)
        for turn, *message in zip(turns, roles, texts)
    ]

    parts = chat.render(
        chat.replay_events(make_events_df(spark, events), part_turns=16), template
    )
    formatted = col("formatted")
    (row,) = (
        chat.assemble_conversations(parts)
        .select(
            formatted,
            template.read_turns(formatted),
            template.read_masked(formatted, col("loss_spans")),
        )
        .collect()
    )
    assert row[1] == [(role or "", text or "") for role, text in zip(roles, texts)]
    assert row[2] == [
        text or "" for role, text in zip(roles, texts) if role == "assistant"
    ]
    assert not any(token in row[0] for token in template.reserved)


def test_keeps_all_messages_of_a_turn_in_deterministic_order(spark):
    events = [(1, 0, n, 0, "message", "user", text) for n, text in enumerate("bab")]
    rendered = chat.render(chat.replay_events(make_events_df(spark, events)))
    turns = rendered.select(chat.ChatTemplate().read_turns(col("formatted"))["text"])
    assert turns.first()[0] == ["a", "b", "b"]


def test_empty_event_log_returns_no_rows(spark):
    assert (
        chat.assemble_conversations(
            chat.render(chat.replay_events(make_events_df(spark, [])))
        ).count()
        == 0
    )


def test_rejects_template_that_cannot_be_escaped():
    with pytest.raises(ValueError, match="control string"):
        chat.ChatTemplate(turn_end="##")
