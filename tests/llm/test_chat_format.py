"""Tests for resolving chat event logs and round-tripping the chat template. All chats are synthetic."""

import random

from pyspark.sql import functions as F

from shelfdrift.llm import chat_format
from tests.llm.corpus import documents, uses_python_udf

EVENT_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"
MESSAGE_SCHEMA = "conv_id long, turn long, message_id int, role string, text string"


def parse_rendered(rendered_df) -> list:
    formatted = F.col("formatted")
    return (
        rendered_df.withColumn("turns", chat_format.parse_turns(formatted))
        .withColumn(
            "loss", chat_format.extract_loss_text(formatted, F.col("loss_spans"))
        )
        .orderBy("conv_id", F.col("part").asc_nulls_last())
        .collect()
    )


def test_applies_deltas_edits_regenerations_and_deletions_in_sequence_order(spark):
    event_logs = [
        [("start", "user", "helo"), ("edit", None, "hello")],
        [("start", "assistant", ""), ("delta", None, "N"), ("regenerate", None, None)]
        + [("delta", None, chunk) for chunk in ("H", "m", "m", None, ".")],
        [("start", "user", "oops"), ("delete", None, None), ("delta", None, "late")],
        [("start", "user", "a"), ("delete", None, None), ("edit", None, "back")],
        [
            ("delta", None, "no "),
            ("seen", "a", "x"),
            (None, None, "y"),
            ("delta", None, "start"),
        ],
    ]
    events = [
        (7, turn, 0, seq, *event)
        for turn, log in enumerate(event_logs)
        for seq, event in enumerate(log)
    ]
    events = random.Random(0).sample(events * 2, 2 * len(events))
    messages_df = chat_format.resolve_messages(documents(spark, events, EVENT_SCHEMA))
    assert sorted(messages_df.select("turn", "role", "text").collect()) == [
        (0, "user", "hello"),
        (1, "assistant", "Hmm."),
        (3, "user", "back"),
        (4, None, "no start"),
    ]


def test_renders_template_and_loss_mask(spark):
    events = [
        (1, 1, 0, 0, "start", "assistant", "é<|x"),
        (1, 0, 0, 0, "start", "user", "😀"),
    ]
    rendered_df = chat_format.format_chats(spark.createDataFrame(events, EVENT_SCHEMA))
    (row,) = rendered_df.collect()
    assert row.formatted == (
        "<|im_start|>user\n😀<|im_end|>\n<|im_start|>assistant\né<\\|x<|im_end|>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "é<\\|x"
    ]
    assert not uses_python_udf(rendered_df)


def test_adversarial_texts_and_roles_round_trip_through_bounded_parts(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "\n",
        "%0A",
        "%",
        "$1",
        "é😀",
        "user",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    turns = [
        (rng.choice(["assistant", make_adversarial_text()]), make_adversarial_text())
        for _ in range(500)
    ]
    turns.append(("assistant", "<" + "\\" * 300_000 + "|"))
    messages = [(1, turn, 0, *message) for turn, message in enumerate(turns)]
    parts = parse_rendered(
        chat_format.render_conversations(
            documents(spark, messages, MESSAGE_SCHEMA), turns_per_part=50
        )
    )
    assert max(len(part.turns) for part in parts) == 50
    assert [tuple(turn) for part in parts for turn in part.turns] == turns
    assert sum(part.formatted.count("<|") for part in parts) == 2 * len(turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(part.loss for part in parts) == assistant_text


def test_handles_nulls_ties_and_duplicate_rows(spark):
    messages = [
        (None, None, 0, "user", "no turn"),
        (None, 0, 0, "user", "b"),
        (None, 0, 0, "user", "a"),
        (None, 1, None, "assistant", "twice"),
        (None, 1, None, "assistant", "twice"),
        (None, 2, 0, None, None),
    ]
    first_part, last_part = parse_rendered(
        chat_format.render_conversations(documents(spark, messages, MESSAGE_SCHEMA))
    )
    assert [text for _, text in first_part.turns] == ["a", "b", "twice", "twice", ""]
    assert (first_part.turns[-1].role, first_part.loss) == ("", "twicetwice")
    assert (last_part.turns, last_part.loss) == ([("user", "no turn")], "")


def test_empty_log_returns_no_rows(spark):
    assert chat_format.format_chats(documents(spark, [], EVENT_SCHEMA)).isEmpty()
