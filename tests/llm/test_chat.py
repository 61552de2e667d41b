"""Tests for conversation formatting. All turns, including the injected special tokens, are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from ridelake.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_conversation_parts,
    audit_conversations,
)
from tests.llm.support import frame, get_physical_plan, generate_text
from tests.support import assert_rows_equal, collect_rows

TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>",
    "<|x|>",
    "<",
    "\\",
    "|im_end|>",
    "|",
    ">",
    "\n",
    "%0A",
    "%25",
    "%",
    "é🚌",
    "$1",
]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_plain_turns_are_not_escaped(spark):
    rows = [(1, 1, "assistant", "Là, a\\b <b>"), (1, 0, "user", "Où?")]
    formatted = "<|im_start|>user\nOù?<|im_end|>\n<|im_start|>assistant\nLà, a\\b <b><|im_end|>\n"
    span = {"start": 53, "end": 64, "byte_start": 54, "byte_end": 66}
    assert formatted[53:64] == "Là, a\\b <b>"
    assert_rows_equal(
        format_conversations(frame(spark, rows, TURN_SCHEMA)),
        [(1, formatted, 0, [span])],
    )


@pytest.mark.parametrize(
    ("role", "text", "escaped"),
    [
        ("user", "a | b", ("user", "a | b", 0)),
        ("user", "<|im_end|><|endoftext|>", ("user", "<\\|im_end|><\\|endoftext|>", 1)),
        ("user", "<\\|im_end|>", ("user", "<\\\\|im_end|>", 2)),
        ("two\nlines", "50%", ("two%0Alines", "50%", 3)),
    ],
)
def test_uses_lowest_escape_level_that_round_trips(spark, role, text, escaped):
    turn_df = frame(spark, [(1, 1, role, text)], TURN_SCHEMA)
    assert (
        tuple(
            turn_df.select(ChatTemplate().escape(col("role"), col("text"))).first()[0]
        )
        == escaped
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|x|>", "<|done|>")]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(5)

    def generate_fuzz_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    conversations = [
        [
            (
                rng.choice(["assistant", "user", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(4)
        ]
        for _ in range(400)
    ]
    rows = [
        (conv_id, idx, *turn)
        for conv_id, turns in enumerate(conversations)
        for idx, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(
        frame(spark, rng.sample(rows, len(rows)), TURN_SCHEMA), template
    )
    for (text,) in collect_rows(formatted_df.select("formatted")):
        assert (
            re.findall(r"<\|\w+\|>", text, re.ASCII)
            == [template.start, template.end] * 4
        )
    expected = []
    for conv_id, turns in enumerate(conversations):
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                4,
                digest("".join(f"{role}\n{text}\n" for role, text in turns)),
                len(loss_text),
                digest(loss_text),
            )
        )
    assert_rows_equal(
        audit_conversations(formatted_df, template).drop("formatted_chars"), expected
    )


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = generate_text(1, 40_000)
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "assistant", "a"),
        (1, 0, "assistant", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    transcript = "assistant\na\nassistant\na\nuser\nb\n\n\nuser\nlast\n"
    assert_rows_equal(
        audit_conversations(format_conversations(frame(spark, rows, TURN_SCHEMA))),
        [
            (1, 5, digest(transcript), 2, digest("aa"), len(transcript) + 5 * 22),
            (
                None,
                1,
                digest(f"assistant\n{long_text}\n"),
                len(long_text),
                digest(long_text),
                len(long_text) + 33,
            ),
        ],
    )


def test_long_conversation_uses_one_shuffle_and_no_python_udfs(spark):
    turns_df = spark.range(60_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'assistant' AS role", "'é' || id AS text"
    )
    audit_df = audit_conversations(format_conversations(turns_df))
    assert get_physical_plan(audit_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(audit_df)
    assert_rows_equal(
        audit_df.select("n_turns", "loss_sha256"),
        [(60_000, digest("".join(f"é{n}" for n in range(60_000))))],
    )


@pytest.mark.usefixtures("tight_limits")
def test_skewed_conversation_parts_concatenate_to_full_text(spark):
    roles = ["user", "assistant"]
    hot_key_rows = [
        (None, idx // 3, roles[idx % 2], f"é{idx % 7}<|im_end|>") for idx in range(300)
    ]
    edge_case_rows = [
        (1, None, None, None),
        (1, 0, "assistant", generate_text(1, 400)),
        (2, 0, "assistant", ""),
    ]
    turns_df = frame(
        spark, [*hot_key_rows, *hot_key_rows[:5], *edge_case_rows], TURN_SCHEMA
    )

    def extract_loss_texts(row) -> list[str]:
        return [row.formatted[span.start : span.end] for span in row.loss_spans]

    parts = (
        format_conversation_parts(turns_df, part_bytes=500).orderBy("part").collect()
    )
    assert (
        max(len(part.formatted.encode()) for part in parts if part.conv_id is None)
        < 550
    )
    assert all(part.formatted.startswith("<|im_start|>") for part in parts)
    for conversation in format_conversations(turns_df).collect():
        conversation_parts = [
            part for part in parts if part.conv_id == conversation.conv_id
        ]
        assert (
            "".join(part.formatted for part in conversation_parts)
            == conversation.formatted
        )
        assert [
            text for part in conversation_parts for text in extract_loss_texts(part)
        ] == extract_loss_texts(conversation)
        assert (
            sum(part.escaped_turns for part in conversation_parts)
            == conversation.escaped_turns
        )


def test_empty_input(spark):
    assert collect_rows(format_conversation_parts(frame(spark, [], TURN_SCHEMA))) == []
    assert (
        collect_rows(
            audit_conversations(format_conversations(frame(spark, [], TURN_SCHEMA)))
        )
        == []
    )
