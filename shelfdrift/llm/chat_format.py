"""Build training texts from chat event logs using only built-in DataFrame functions.

A log has one row per event: ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and
``text``. :func:`resolve_messages` replays it into final messages, :func:`render_conversations`
formats those with the ChatML template and a loss mask, and :func:`parse_turns` and
:func:`extract_loss_text` parse the rendered output.

====================  ========================================================
kind                  effect on the message
====================  ========================================================
``start``, ``edit``   sets the text
``regenerate``        discards the text and restarts, usually with empty text
``delta``             appends a streamed chunk
``delete``            deletes the message, unless it is set again later
====================  ========================================================
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfdrift.operators.rows import with_pushdown_barrier

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
MESSAGE_KEY = ["conv_id", "turn", "message_id"]
RESET_EVENT_TYPES = ("start", "edit", "regenerate", "delete")


def resolve_messages(events_df: DataFrame) -> DataFrame:
    """Return the final ``role`` and ``text`` of each message, regardless of event arrival order.

    The log is partitioned by conversation and message, so a very large conversation is spread
    across all tasks. Each message's events are sorted by ``seq`` (nulls first, ties broken by kind,
    role and text) and replayed from the last reset, appending the deltas after it and taking the
    last non-null role.

    Duplicate events are dropped. Events with an unknown or null kind are ignored, null text is
    treated as empty, deltas without a start append to an empty string, and null is a valid key.
    Extra columns are ignored, and an empty log produces no messages. A message may have any length,
    but all its events are collected into one row.
    """
    is_delta = F.col("kind") == "delta"
    event = F.struct("seq", is_delta.alias("is_delta"), "kind", "role", "text")
    logs_df = (
        events_df.filter(F.col("kind").isin(*RESET_EVENT_TYPES, "delta"))
        .groupBy(*MESSAGE_KEY)
        .agg(F.sort_array(F.collect_set(event)).alias("log"))
    )
    reset_indices = F.transform(
        "log", lambda entry, index: F.when(entry["is_delta"], 0).otherwise(index)
    )
    live_df = logs_df.withColumn(
        "live", F.slice("log", F.array_max(reset_indices) + 1, F.size("log"))
    )
    return (
        with_pushdown_barrier(live_df, "live")
        .filter(F.col("live")[0]["kind"] != "delete")
        .select(
            *MESSAGE_KEY,
            F.try_element_at(F.array_compact("log.role"), F.lit(-1)).alias("role"),
            F.array_join("live.text", "").alias("text"),
        )
    )


def render_conversations(
    messages_df: DataFrame, trained_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Render conversations as ``formatted`` text, with ``loss_spans`` for ``trained_role``.

    To bound row size, a conversation is split into one row per ``part`` of ``turns_per_part`` turn
    numbers; concatenating the parts in order gives the full text. Each span has a 0-based ``start``
    and a ``length``, in code points within its part. Messages are ordered by ``turn`` and
    ``message_id``, then by role and text; those with a null turn form the last part, whose ``part``
    is null. A null role or text is rendered as empty, and duplicate rows are all rendered.
    """
    role = _escape_role(F.coalesce("role", F.lit("")))
    turns_df = messages_df.select(
        *MESSAGE_KEY,
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        (F.col("role") == trained_role).alias("trained"),
    ).withColumn("written", F.concat("head", "body", F.lit(TURN_END)))
    preceding_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy("turn", "message_id", "head", "body")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = turns_df.withColumn(
        "at", F.coalesce(F.sum(F.length("written")).over(preceding_window), F.lit(0))
    )
    body_start = F.col("at") + F.length("head")
    span = F.struct(
        body_start.cast("int").alias("start"), F.length("body").alias("length")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("at", "written")))
    return offsets_df.groupBy("conv_id", "part").agg(
        F.array_join(sorted_turns["written"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
            "loss_spans"
        ),
    )


def format_chats(events_df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Resolve an event log into messages and render its conversations."""
    return render_conversations(resolve_messages(events_df), trained_role)


def escape(text: Column) -> Column:
    r"""Escape ``<|``, the prefix of all special tokens, as ``<\|``.

    Sequences that already look escaped get an extra backslash, so escaping is reversible.
    """
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = _unescape_role(F.substr(header, F.lit(len(TURN_START) + 1)))
        text = unescape(F.substr(turn, F.length(header) + 2))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Unescape the text in each loss span and concatenate the results without a separator."""
    texts = F.transform(
        spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def _escape_role(role: Column) -> Column:
    """Escape a role, percent-encoding newlines because a newline terminates the role header."""
    encoded = F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")
    )
    return escape(encoded)


def _unescape_role(role: Column) -> Column:
    return F.replace(
        F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")
    )
