"""From the event log of a chat service to training texts with loss masks. Built-in functions only.

An event has conv_id, turn (its message's place in the conversation), message_id, seq (its place in
the log), kind, role and text. The kinds are:

- `create`, `edit` and `regenerate`: the message starts anew with this text;
- `delta`: this text is appended, as when an answer is streamed;
- `delete`: the message is gone, unless a later event starts it anew.

The log is shuffled once, by conversation. A long conversation is cut into parts by turn, which
are folded and rendered in tasks of their own; its text is that of its parts in order.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabkit.errors import InputError
from tabkit.operators.lookup import lookup

EVENT_TYPES = ("create", "edit", "regenerate", "delta", "delete")

_PART_KEYS = ["conv_id", "part"]
_MESSAGE_KEYS = [*_PART_KEYS, "turn", "message_id"]
_MAX_TURN = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is written as `role_mark`, the role, `text_mark`, the text and `end_mark`.

    The marks and the `reserved` strings are control strings. Inside a role or a text, each gets
    `escape` after its first character, and `escape` itself is doubled. So no text can forge a turn,
    and every text can be restored.
    """

    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    end_mark: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(c) < 2 or self.escape in c for c in self.controls
        ):
            raise InputError(
                "control strings need two characters, none of which is the escape"
            )
        if any(mark[0] in mark[1:] for mark in (self.text_mark, self.end_mark)):
            raise InputError(
                "a mark that repeats its first character may overlap with a text"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.role_mark, self.text_mark, self.end_mark, *self.reserved

    def escaped(self, text: Column) -> Column:
        starts = [f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls]
        pattern = "|".join([re.escape(self.escape), *starts])
        return F.regexp_replace(text, pattern, f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")

    def turns(self, formatted: Column) -> Column:
        """The (role, text) of each turn, read back from a formatted text."""

        def restored(halves: Column) -> Column:
            role = F.substr(halves[0], F.lit(len(self.role_mark) + 1))
            return F.struct(
                self.unescaped(role).alias("role"),
                self.unescaped(halves[1]).alias("text"),
            )

        turns = F.array_remove(F.split(formatted, re.escape(self.end_mark)), "")
        halves = F.transform(
            turns, lambda turn: F.split(turn, re.escape(self.text_mark))
        )
        return F.transform(halves, restored)

    def loss_text(self, formatted: Column, loss_spans: Column) -> Column:
        """All the text under the loss mask, restored."""
        texts = F.transform(
            loss_spans, lambda s: F.substr(formatted, s["start"] + 1, s["length"])
        )
        return self.unescaped(F.array_join(texts, ""))


def format_chats(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 256,
) -> DataFrame:
    """Per part of a conversation: conv_id, part, n_turns, formatted and loss_spans.

    loss_spans are the (start, length) of the texts of the trained roles in `formatted`, in code
    points from 0.

    An event that is delivered twice counts once. Of events with equal seq, deltas come last; a null
    seq comes first. Events of a null or unknown kind are not about messages and are passed over.
    Null texts are empty, and texts of any length are kept whole. A message has the last role that
    its events give, or the empty role. Messages without a turn come last; those of one turn go by
    first seq, role and text. A null id is an id like any other. An empty log gives no rows.
    """
    if turns_per_part < 1:
        raise InputError("turns_per_part must be positive")
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN))
    text = F.coalesce("text", F.lit(""))
    log = (
        events.filter(F.col("kind").isin(*EVENT_TYPES))
        .select("conv_id", "message_id", "seq", "kind", "role", "turn", "text")
        .withColumns({"turn": turn, "text": text})
        .withColumn("part", F.expr(f"turn DIV {turns_per_part:d}"))
        .repartition(*_PART_KEYS)
    )
    return _render_messages(_replay_events(log), template)


def _replay_events(log: DataFrame) -> DataFrame:
    """The final messages: each one's last fresh start, and the deltas that follow it."""
    is_delta = F.col("kind") == "delta"
    event = F.struct("seq", is_delta.alias("is_delta"), "kind", "text", "role")
    newest_first = Window.partitionBy(*_MESSAGE_KEYS).orderBy(event.desc())
    later_starts = F.count_if(~is_delta).over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        log.distinct()
        .withColumn("stands", later_starts == 0)
        .groupBy(*_MESSAGE_KEYS)
        .agg(
            F.min("seq").alias("first_seq"),
            F.max(F.when(F.col("role").isNotNull(), event))["role"].alias("role"),
            F.sort_array(F.collect_list(F.when(F.col("stands"), event))).alias(
                "events"
            ),
        )
        .filter("events[0].kind != 'delete'")
        .withColumns(
            {
                "role": F.coalesce("role", F.lit("")),
                "text": F.array_join("events.text", ""),
            }
        )
    )


def _render_messages(messages: DataFrame, template: ChatTemplate) -> DataFrame:
    role = template.escaped(F.col("role"))
    text = template.escaped(F.col("text"))
    head = F.concat(F.lit(template.role_mark), role, F.lit(template.text_mark))
    written = F.concat("head", "body", F.lit(template.end_mark))
    so_far = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", "first_seq", "role", "text")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = F.col("end") - len(template.end_mark) - F.length("body")
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    trained = F.col("role").isin(*template.trained_roles)
    turns = F.sort_array(F.collect_list(F.struct("end", written.alias("written"))))
    return (
        messages.withColumns({"head": head, "body": text})
        .withColumn("end", F.sum(F.length(written)).over(so_far))
        .groupBy(*_PART_KEYS)
        .agg(
            F.count("*").alias("n_turns"),
            F.array_join(turns["written"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(trained, span))).alias("loss_spans"),
        )
    )


def audit_chats(parts: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests by which to compare the output of `format_chats` with its source, per conversation.

    All are read back from the formatted text: n_turns, turns_sha256 (of each turn's role and text,
    a line feed after either), loss_chars, loss_sha256 and formatted_chars.

    A conversation that was not cut is digested where it lies. A SHA-256 cannot be put together from
    those of parts, so the texts of the others are shuffled, and each has to fit in one row.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    transcript = F.array_join(lines, "")
    loss = template.loss_text(formatted, F.col("loss_spans"))
    cut = parts.filter("part != 0").groupBy("conv_id").agg(F.count("*").alias("n_cuts"))
    is_cut = F.col("n_cuts").isNotNull()
    texts = F.struct("part", transcript.alias("transcript"), loss.alias("loss"))
    joined = (F.array_join(f"parts.{name}", "") for name in ("transcript", "loss"))
    return (
        lookup(
            parts.select(*_PART_KEYS, "formatted", "loss_spans"),
            cut,
            ["conv_id"],
            weight="n_cuts",
        )
        .withColumn("turns", template.turns(formatted))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sum(F.length(formatted)).alias("formatted_chars"),
            F.first(F.when(~is_cut, _compute_digests(transcript, loss))).alias(
                "digests"
            ),
            F.sort_array(F.collect_list(F.when(is_cut, texts))).alias("parts"),
        )
        .withColumn("digests", F.coalesce("digests", _compute_digests(*joined)))
        .select(
            "conv_id",
            "n_turns",
            F.lower(F.hex("digests.turns")).alias("turns_sha256"),
            "digests.loss_chars",
            F.lower(F.hex("digests.loss")).alias("loss_sha256"),
            "formatted_chars",
        )
    )


def _compute_digests(transcript: Column, loss: Column) -> Column:
    return F.struct(
        F.unhex(F.sha2(transcript, 256)).alias("turns"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.unhex(F.sha2(loss, 256)).alias("loss"),
    )
