"""Round-trip digests of rendered conversations, for verifying that a chat template is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from placemill.llm import chat
from placemill.llm.corpus import stored


def conversation_digests(
    events_df: DataFrame, template: chat.ChatTemplate = chat.ChatTemplate()
) -> DataFrame:
    """Replay and render an event log, then compute per-conversation digests from the output alone.

    ``turns_sha256`` hashes the newline-terminated role and text of each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text of the loss spans, and
    ``formatted_chars`` is the total rendered length. See ``chat.replay_events`` for how irregular
    events are handled. An empty log produces an empty DataFrame. Extra columns are ignored
    regardless of their names.
    """
    events_df = events_df.select(
        "conv_id", "turn", "message_id", "seq", "kind", "role", "text"
    )
    return _parse_rendered_conversations(events_df, template).select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_rendered_parts(
    events_df: DataFrame, template: chat.ChatTemplate
) -> DataFrame:
    """Render each conversation part, then parse its turns and loss text from the result."""
    formatted = col("formatted")
    parts_df = chat.render(chat.replay_events(events_df), template)
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parts_df.withColumn("turns", template.read_turns(formatted)).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("lines"),
        array_join(template.read_masked(formatted, col("loss_spans")), "").alias(
            "loss"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )


def _parse_rendered_conversations(
    events_df: DataFrame, template: chat.ChatTemplate
) -> DataFrame:
    """Merge parsed parts into full texts for hashing, shuffling only multi-part conversations."""
    is_outside_first_part = ~chat.part_index(col("turn")).eqNullSafe(0)
    long_ids_df = (
        events_df.filter(is_outside_first_part).selectExpr("conv_id AS id").distinct()
    )
    long_ids_df = stored(long_ids_df, "long-conversations")
    if long_ids_df.isEmpty():
        return _parse_rendered_parts(events_df, template)
    join_condition = col("conv_id").eqNullSafe(col("id"))
    short_df, long_df = (
        _parse_rendered_parts(
            events_df.join(long_ids_df, join_condition, how), template
        )
        for how in ("anti", "semi")
    )
    merged_df = long_df.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            array_join(chat.collect_in_part_order(col(name)), "").alias(name)
            for name in ("lines", "loss")
        ),
    )
    return short_df.drop("part").unionByName(merged_df)
