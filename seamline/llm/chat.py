"""Convert chat event logs to training text with a loss mask, using only DataFrame functions.

Logs follow ``EVENT_SCHEMA``. Each event applies to the message at ``turn`` in its conversation, and ``seq``
defines the event order. The event ``kind`` is one of:

* ``message``, ``edit`` or ``regenerate``: overwrites the message with ``text``;
* ``delta``: appends ``text``, as in a streamed response;
* ``delete``: removes the message, including any late-arriving deltas, unless a later event recreates it.

Logs are partitioned by conversation and ``part``, a range of ``turns_per_part`` turns. Nearly all conversations
have only part 0; very long ones are split across tasks and rows, whose texts concatenate in part order.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seamline.llm.frames import sanitize_text

EVENT_SCHEMA = (
    "conv_id long, seq long, turn long, kind string, role string, text string"
)
MESSAGE, EDIT, REGENERATE, DELTA, DELETE = KINDS = (
    "message",
    "edit",
    "regenerate",
    "delta",
    "delete",
)

_PART_KEYS = ["conv_id", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``turn_start``, the percent-encoded role, a newline, the text, ``turn_end`` and a newline.

    Turn markers and ``reserved`` strings in message text are escaped with a backslash after their first character,
    in addition to any already there. This prevents turn injection and leaves all other text unchanged.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._control_starts(""), r"$0\\")

    def unescape(self, text: Column) -> Column:
        start_pattern = self._control_starts(r"\\")
        return F.regexp_replace(text, rf"({start_pattern})\\", "$1")

    def _control_starts(self, escape_pattern: str) -> str:
        """Build a regex for a control token's first character, if ``escape_pattern``, any backslashes and the rest follow."""
        control_tokens = (self.turn_start, self.turn_end, *self.reserved)
        first_chars = "".join(sorted({re.escape(token[0]) for token in control_tokens}))
        suffixes = (
            rf"(?<={re.escape(token[0])}){escape_pattern}\\*+{re.escape(token[1:])}"
            for token in control_tokens
        )
        return f"[{first_chars}](?={'|'.join(suffixes)})"


def format_chats(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 256,
) -> DataFrame:
    """Resolve and render an event log with one shuffle. See ``resolve_final_messages`` and ``render_chats``."""
    return render_chats(resolve_final_messages(events_df, turns_per_part), template)


def resolve_final_messages(
    events_df: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Return the final state of each message as ``conv_id``, ``part``, ``turn``, ``role`` and ``text``.

    Superseded events are excluded in a sorted pass, so only those contributing to a final message are collected.
    The role is the latest non-null role among all of the message's events, or an empty string.

    Null text is treated as empty and a null kind as ``message``; unknown kinds are ignored. A null ``seq`` sorts
    first. A null ``conv_id`` forms its own conversation, and a null turn sorts last in its conversation. Redelivered
    events are deduplicated. Ties on ``seq`` put deltas last, then sort by kind and text. Text is never truncated,
    and extra columns are ignored.
    """
    kind = F.coalesce("kind", F.lit(MESSAGE))
    turn = F.col("turn").cast("long")
    event = F.struct(
        "seq",
        (kind == DELTA).alias("is_delta"),
        kind.alias("kind"),
        sanitize_text().alias("text"),
    )
    part = F.try_divide(turn.cast("decimal(19, 0)"), F.lit(turns_per_part))
    valid_df = events_df.filter(kind.isin(*KINDS)).select(
        "conv_id",
        F.floor(part).cast("long").alias("part"),
        turn.alias("turn"),
        "role",
        event.alias("event"),
    )

    later_events_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("turn", F.desc("event"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    last_reset_turn = F.last(
        F.when(~F.col("event.is_delta"), F.struct("turn")), ignorenulls=True
    ).over(later_events_window)
    flagged_df = valid_df.withColumn(
        "superseded", last_reset_turn.eqNullSafe(F.struct("turn"))
    )

    role_by_seq = F.when(F.col("role").isNotNull(), F.struct("event.seq", "role"))
    messages_df = flagged_df.groupBy(*_PART_KEYS, "turn").agg(
        F.coalesce(F.max(role_by_seq)["role"], F.lit("")).alias("role"),
        F.sort_array(F.collect_set(F.when(~F.col("superseded"), F.col("event")))).alias(
            "live"
        ),
    )
    active_df = messages_df.filter(F.col("live")[0]["kind"] != DELETE)
    return active_df.select(
        *_PART_KEYS, "turn", "role", F.array_join("live.text", "").alias("text")
    )


def render_chats(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render messages into one row per ``conv_id`` and ``part``, with formatted ``text`` and ``loss_spans``.

    Each span holds the zero-based ``start`` and ``length``, in code points, of one message body from the trained
    role, excluding markers. Conversations whose messages were all deleted are omitted.
    """
    header = F.concat(F.lit(template.turn_start), F.url_encode("role"), F.lit("\n"))
    turns_df = messages_df.withColumns(
        {"header": header, "body": template.escape(F.col("text"))}
    )
    turns_df = turns_df.withColumn(
        "rendered", F.concat("header", "body", F.lit(template.turn_end + "\n"))
    )
    prior_turns_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy(F.asc_nulls_last("turn"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = turns_df.withColumn(
        "position",
        F.coalesce(F.sum(F.length("rendered")).over(prior_turns_window), F.lit(0)),
    )

    span = F.struct(
        (F.col("position") + F.length("header")).alias("start"),
        F.length("body").alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "rendered")))
    return offsets_df.groupBy(*_PART_KEYS).agg(
        F.array_join(sorted_turns["rendered"], "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == template.trained_role, span))
        ).alias("loss_spans"),
    )


def parse_rendered_chats(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rendered chats, adding unescaped ``turns`` (role and text) and ``loss_texts`` columns."""

    def parse_turn(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        text = F.substr(block, F.length(role) + 2)
        role = F.url_decode(F.substr(role, F.lit(len(template.turn_start) + 1)))
        return F.struct(role.alias("role"), template.unescape(text).alias("text"))

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            F.substr("text", (span["start"] + 1).cast("int"), span["length"])
        )

    blocks = F.array_remove(F.split("text", re.escape(template.turn_end) + r"\n"), "")
    parsed_cols = {
        "turns": F.transform(blocks, parse_turn),
        "loss_texts": F.transform("loss_spans", extract_loss_text),
    }
    return rendered_df.withColumns(parsed_cols)


def audit_chats(
    rendered_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute per-conversation sizes and SHA-256 digests of ``parse_rendered_chats`` output for source reconciliation.

    Digests cannot be combined across parts, so unlike formatting, this loads each whole conversation into one task.
    """
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    part = F.struct(
        F.col("part").isNull(),
        "part",
        F.array_join(transcript, "").alias("transcript"),
        F.array_join("loss_texts", "").alias("loss"),
    )
    sorted_parts = F.sort_array(F.collect_list(part))
    loss_text = F.array_join(sorted_parts["loss"], "")
    return (
        parse_rendered_chats(rendered_df, template)
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("turns")).alias("n_turns"),
            F.sha2(F.array_join(sorted_parts["transcript"], ""), 256).alias(
                "turns_sha256"
            ),
            F.length(loss_text).cast("long").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            F.sum(F.length("text")).alias("formatted_chars"),
        )
    )
