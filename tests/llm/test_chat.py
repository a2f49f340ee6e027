"""Tests for prefix-target examples using hand-written cases and round trips. All conversations are synthetic."""

import hashlib
import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from landgauge.llm import chat
from landgauge.llm.queries import chat_examples
from landgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, bag, get_executed_plan, prose

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<",
    "|",
    ">",
    "/s>",
    "s>",
    "[",
    "INST]",
    "/",
    "\\",
    "\n",
    "$0",
    "😀",
    *chat.CONTROL_STRINGS,
]


def make_adversarial_text(rng):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 7)))


def test_builds_one_example_per_reply_with_preceding_turns(spark):
    turns = [
        (1, 3, "assistant", "a</s>b"),
        (1, 0, "user", "Hi"),
        (1, 1, "assistant", "😀"),
        (1, 4, "user", "Bye"),
    ]

    examples_df = chat.build_prefix_target_examples(
        spark.createDataFrame([*turns, (2, 0, "user", "Alone")], SCHEMA)
    )

    first_example = "<|user|>\nHi</s>\n<|assistant|>\n😀</s>\n"
    assert sorted(examples_df.collect()) == [
        (1, 0, first_example, 30, 1, False),
        (1, 1, first_example + "<|assistant|>\na<\\/s>b</s>\n", 50, 7, True),
    ]


def test_escape_removes_control_strings_and_is_reversible(spark):
    rng = random.Random(1)
    texts_df = spark.createDataFrame(
        [("C:\\dir [1] a<b",), *((make_adversarial_text(rng),) for _ in range(3000))],
        "text string",
    )

    rows = texts_df.select(
        "text", chat.escape(col("text")), chat.unescape(chat.escape(col("text")))
    ).collect()

    assert rows[0][0] == rows[0][1]
    for text, escaped, restored in rows:
        assert restored == text and not any(
            control in escaped for control in chat.CONTROL_STRINGS
        )


def test_edge_case_and_long_conversations_round_trip(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", None]
    rows = [
        *(
            (
                *map(rng.choice, ([None, *range(30)], [None, *range(6)], roles)),
                make_adversarial_text(rng),
            )
            for _ in range(200)
        ),
        *(
            (40, turn, make_adversarial_text(rng), make_adversarial_text(rng))
            for turn in range(40)
        ),
        *(
            (41, turn, "assistant", text)
            for turn, text in enumerate([*EDGE_CASE_TEXTS, prose(rng, 30_000)])
        ),
        *((42, turn, roles[turn % 2], f"turn {turn}") for turn in range(301)),
    ]
    rows += rows[::13]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS mask", "1 AS written", "1 AS example"
    )

    audit_df = chat.audit_examples(
        chat.build_prefix_target_examples(turns_df, keep_unanswered=True, chunk_size=4)
    )

    conversations = defaultdict(list)
    expected = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        replies = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_hash, replies_hash = (
            hashlib.sha256(text.encode()).hexdigest() for text in (transcript, replies)
        )
        expected[conv_id, len(turns), transcript_hash, len(replies), replies_hash] += 1
    assert bag(audit_df.drop("formatted_chars")) == expected
    assert (
        chat.audit_examples(
            chat.build_prefix_target_examples(turns_df.limit(0))
        ).collect()
        == []
    )


def test_formats_sample_without_python_udfs(spark, small_sample_dir):
    examples_df = chat_examples(spark, small_sample_dir)
    assert (
        examples_df.count()
        == read_table(spark, small_sample_dir, "conversations")
        .filter("role = 'assistant'")
        .count()
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "RDD")
        if keyword in get_executed_plan(chat.audit_examples(examples_df))
    ]
