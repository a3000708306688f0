"""Rebuild conversations from event logs and render them using only native Spark expressions.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The
first three form the message key, and ``seq`` orders the events within a message:

- "message" creates the message, while "edit" and "regenerate" discard its existing text. Each
  resets the message to the event's text.
- "delta" appends a streamed chunk of text.
- "delete" removes the message, unless it is later recreated, edited or regenerated.

Conversations are processed in *parts* of ``TURNS_PER_PART`` turns, so no task has to hold an entire
long conversation. Only unusually long conversations have more than one part.

An empty log produces empty DataFrames. Extra columns are ignored regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    floor,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

TURNS_PER_PART = 256

_RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: ``turn_start``, role, ``text_start``, text, ``turn_end``.

    These three delimiters and the tokenizer's ``reserved`` strings are the control strings. They
    are escaped in rendered roles and text, so message content cannot inject a turn.
    """

    turn_start: str = "<|start|>"
    text_start: str = "<|message|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<unk>", "[INST]", "[/INST]")

    def __post_init__(self):
        if any(
            len(token) < 2 or "\\" in token or token[0] in token[1:]
            for token in self.controls
        ):
            raise ValueError(
                "A control string needs two characters, no backslash, and its first only once"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Put a backslash after each backslash and each first character of a control string."""
        patterns = (
            f"{_escape_regex(token[0])}(?={_escape_regex(token[1:])})"
            for token in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse rendered text into the original ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            content = substr(turn, lit(len(self.turn_start) + 1))
            fields = split(content, _escape_regex(self.text_start))
            role = self.unescape(fields[0])
            text = self.unescape(fields[1])
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, _escape_regex(self.turn_end)), ""), parse_turn
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""
        return transform(
            loss_spans,
            lambda span: self.unescape(
                substring(formatted, span["start"] + 1, span["length"])
            ),
        )


def part_index(turn: Column, part_turns: int = TURNS_PER_PART) -> Column:
    return floor(turn / part_turns)


def replay_events(events_df: DataFrame, part_turns: int = TURNS_PER_PART) -> DataFrame:
    """Replay the event log to get the final state of each message.

    Returns ``conv_id``, ``part``, ``turn``, ``message_id``, ``role`` and ``text``. Each message
    takes its latest non-null role. Events are deduplicated, and those with an unknown or null kind
    are ignored. A null ``seq`` sorts first. Ties on ``seq`` put deltas last, then sort by kind and
    text. A null text or role becomes an empty string, and null IDs and turns are valid keys.
    """
    message_keys = [*_PART_KEYS, "turn", "message_id"]
    kind = col("kind")
    text = coalesce("text", lit("")).alias("text")
    log_df = (
        events_df.filter(kind.isin("delta", *_RESET_EVENT_TYPES))
        .select(
            "conv_id",
            part_index(col("turn"), part_turns).alias("part"),
            "turn",
            "message_id",
            "role",
            struct("seq", (kind == "delta").alias("is_delta"), "kind", text).alias(
                "event"
            ),
        )
        .repartition(*_PART_KEYS)
    )
    # Drop superseded events using a window, which can spill to disk, before collecting any arrays.
    event = col("event")
    message_window = Window.partitionBy(message_keys)
    role_by_seq = when(col("role").isNotNull(), struct("event.seq", "role"))
    current_df = log_df.withColumns(
        {
            "restart": F.max(when(~event["is_delta"], event)).over(message_window),
            "role": coalesce(F.max(role_by_seq).over(message_window)["role"], lit("")),
        }
    ).filter("restart IS NULL OR restart.kind != 'delete' AND event >= restart")
    final_text = array_join(sort_array(collect_set(event))["text"], "")
    return current_df.groupBy(*message_keys, "role").agg(final_text.alias("text"))


def render(
    messages_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_role: str = "assistant",
) -> DataFrame:
    """Render messages into ``formatted`` text and ``loss_spans`` per ``conv_id`` and ``part``.

    Each span gives the ``start`` and ``length``, in code points, of one ``loss_role`` message's
    text. Messages are ordered by turn (nulls last), then by role and text. No additional shuffle is
    needed after ``replay_events``.
    """
    turn = struct(isnull("turn").alias("is_last"), "turn", "role", "text")

    def render_message(message: Column) -> Column:
        role = template.escape(message["role"])
        return struct(
            concat(lit(template.turn_start), role, lit(template.text_start)).alias(
                "head"
            ),
            template.escape(message["text"]).alias("body"),
            (message["role"] == loss_role).alias("has_loss"),
        )

    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["head"])
        length = F.length(piece["body"])
        span = struct(start.alias("start"), length.alias("length"))
        appended = array_append(acc["spans"], span)
        spans = when(piece["has_loss"], appended).otherwise(acc["spans"])
        return struct(
            (start + length + len(template.turn_end)).alias("at"), spans.alias("spans")
        )

    empty_spans = array().cast("array<struct<start: int, length: int>>")
    initial_acc = struct(lit(0).alias("at"), empty_spans.alias("spans"))
    turn_end = lit(template.turn_end)
    turns = transform(
        "pieces", lambda piece: concat(piece["head"], piece["body"], turn_end)
    )
    pieces = transform(sort_array(collect_list(turn)), render_message).alias("pieces")
    return (
        messages_df.groupBy(_PART_KEYS)
        .agg(pieces)
        .select(
            *_PART_KEYS,
            array_join(turns, "").alias("formatted"),
            aggregate("pieces", initial_acc, accumulate_spans)["spans"].alias(
                "loss_spans"
            ),
        )
    )


def assemble_conversations(parts_df: DataFrame) -> DataFrame:
    """Concatenate rendered parts for consumers that need one row per conversation."""
    window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("part"))
    offset = F.sum(F.length("formatted")).over(window) - F.length("formatted")
    shifted_spans = transform(
        "loss_spans", lambda s: s.withField("start", s["start"] + col("offset"))
    )
    return (
        parts_df.withColumn("offset", offset)
        .groupBy("conv_id")
        .agg(
            array_join(collect_in_part_order(col("formatted")), "").alias("formatted"),
            flatten(collect_in_part_order(shifted_spans)).alias("loss_spans"),
        )
    )


def collect_in_part_order(value: Column) -> Column:
    """Aggregate ``value`` into an array ordered by ``part``, with the null part last."""
    entry = struct(isnull("part").alias("is_last"), "part", value.alias("value"))
    return sort_array(collect_list(entry))["value"]


def _escape_regex(text: str) -> str:
    return rf"\Q{text}\E"
