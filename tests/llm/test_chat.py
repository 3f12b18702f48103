"""Tests for merging chat events into messages and rendering them. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.llm.chat import ChatTemplate, audit_chats, format_chats
from tabkit.operators import lookup
from tests.llm.corpora import documents

SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"


def collect_turns(spark, events, template=ChatTemplate(), **options) -> dict:
    parts = format_chats(documents(spark, events, SCHEMA), template, **options)
    parsed_df = parts.select("conv_id", "part", template.turns(F.col("formatted")))
    turns_by_conv = {}
    for conv_id, _, turns in sorted(parsed_df.collect(), key=lambda row: row.part):
        turns_by_conv.setdefault(conv_id, []).extend(map(tuple, turns))
    return turns_by_conv


def test_merges_deltas_edits_and_regenerations_into_final_text(spark, many_tasks):
    events = [
        (1, 0, 10, 1, "create", "user", "Wat is 2+2?"),
        (1, 1, 11, 2, "create", "assistant", None),
        (1, 1, 11, 3, "delta", None, "Five"),
        (1, 0, 10, 4, "edit", None, "2+2?"),
        (1, 1, 11, 5, "regenerate", None, "F"),
        (1, 1, 11, 6, "delta", None, "ou"),
        (1, 1, 11, 6, "delta", None, "ou"),
        (1, 2, 12, 7, "create", "user", "Never mind"),
        (1, 1, 11, 8, "delta", None, "r </"),
        (1, 1, 11, 9, "delta", None, "s>"),
        (1, 2, 12, 10, "delete", None, None),
        (1, 2, 12, 11, "delta", None, "too late"),
        (1, 1, 11, 12, "thumbs_up", None, "no message"),
    ]
    (row,) = format_chats(documents(spark, events[::-1], SCHEMA)).collect()
    assert (
        row.formatted
        == "<|role|>user<|text|>2+2?</s><|role|>assistant<|text|>Four <␛/s></s>"
    )
    assert (row.n_turns, list(map(tuple, row.loss_spans))) == (2, [(53, 10)])


def test_handles_nulls_and_ties(spark):
    events = [
        (None, None, None, None, "create", None, None),
        (2, None, 1, 0, "create", "user", "no turn"),
        (2, 0, 2, 5, "create", "user", "b"),
        (2, 0, 3, 5, "create", "user", "a"),
        (2, -1, 4, 1, "delta", "user", " then this"),
        (2, -1, 4, 1, "edit", None, "this"),
        (2, 7, 5, None, "delta", "tool", "never created"),
        (2, 8, 6, 1, None, "user", "no kind"),
        (3, 0, 1, 1, "delete", "user", None),
        (3, 0, 1, 2, "edit", None, "restored"),
    ]
    assert collect_turns(spark, events) == {
        None: [("", "")],
        2: [
            ("user", "this then this"),
            ("user", "a"),
            ("user", "b"),
            ("tool", "never created"),
            ("user", "no turn"),
        ],
        3: [("user", "restored")],
    }


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", ":\n", "<|im_end|>", ("###",), "\\")],
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(0)
    tokens = [*template.controls, template.escape, *"<|/s>[#:$\\\n", "é", "\U0001f600"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(600)] + [
        "x" * 10**6
    ]
    turns = [(rng.choice(["assistant", "user", text[:20]]), text) for text in texts]
    events = [(1, n, n, n, "create", *turn) for n, turn in enumerate(turns)]
    assert collect_turns(spark, events, template, turns_per_part=50) == {1: turns}

    parts = format_chats(documents(spark, events, SCHEMA), template, turns_per_part=50)
    loss_text = template.loss_text(F.col("formatted"), F.col("loss_spans")).alias(
        "loss"
    )
    rows = sorted(parts.select("part", "formatted", loss_text).collect())
    assert len(rows) == 13
    assert "".join(row.loss for row in rows) == "".join(
        t for r, t in turns if r == "assistant"
    )
    assert not any(
        token in row.formatted for row in rows for token in template.reserved
    )


def test_audit_is_independent_of_part_boundaries(spark):
    events = [
        (1, n, n, n, "create", ("user", "assistant")[n % 2], f"{n:02}")
        for n in range(40)
    ]
    df = documents(spark, events, SCHEMA)
    unsplit, split = (
        audit_chats(format_chats(df, turns_per_part=n)).first() for n in (256, 3)
    )
    assert unsplit == split and (unsplit.n_turns, unsplit.loss_chars) == (40, 40)


@pytest.mark.parametrize("broadcast_bytes", [lookup.BROADCAST_BYTES, 0])
def test_audit_matches_reference_for_split_and_unsplit_chats(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    turns = {1: [0, 1], 2: range(9), 3: [5], 4: [-9, 1], 5: [0], None: [1, 7]}
    chats = {
        c: [(("user", "assistant")[n % 2], f"é{n}") for n in ns]
        for c, ns in turns.items()
    }
    events = [
        (c, n, n, n, "create", *turn)
        for c in turns
        for n, turn in zip(turns[c], chats[c])
    ]
    audit = audit_chats(
        format_chats(documents(spark, events, SCHEMA), turns_per_part=4)
    )

    def reference_audit(messages: list[tuple[str, str]]) -> tuple:
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return len(messages), digests[0], len(loss_text), digests[1]

    assert {row[0]: row[1:5] for row in audit.collect()} == {
        c: reference_audit(chats[c]) for c in chats
    }


def test_handles_empty_log_and_rejects_ambiguous_template(spark):
    assert audit_chats(format_chats(documents(spark, [], SCHEMA))).collect() == []
    with pytest.raises(InputError):
        ChatTemplate(end_mark="###")
