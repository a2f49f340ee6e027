"""Turns conversations into prefix-target examples: one per assistant turn, with only that reply trainable.

A turn is written as ``<|role|>``, a line feed, its text, ``</s>`` and a line feed. A control string inside a role or
text gets a backslash after its first character, and one that already has backslashes there gets one more. So no
content can forge a turn, escaping can be undone, and all other text, backslashes included, stays as it is.

Everything is built-in expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    col,
    concat,
    expr,
    lead,
    length,
    lit,
    regexp_replace,
    sha2,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from landgauge.errors import require_positive
from landgauge.execution import spread

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
TRAINED_ROLE = "assistant"

# The markers of this template, and those that common tokenizers read as special tokens.
CONTROL_STRINGS = ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    """The text without any control string in it."""
    return regexp_replace(text, _control_start_pattern(r"\\*"), r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return regexp_replace(text, "(" + _control_start_pattern(r"\\+") + r")\\", "$1")


def build_prefix_target_examples(
    turns: DataFrame, *, keep_unanswered: bool = False, chunk_size: int = 32
) -> DataFrame:
    """One example per assistant turn of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    An example has ``conv_id``, its number ``example`` from 0, and the ``formatted`` text of all turns up to the reply.
    Its loss mask is the escaped reply: ``loss_length`` code points after the first ``loss_start``. ``is_last`` marks a
    conversation's longest example. With ``keep_unanswered``, a conversation that doesn't end in a reply gets a last
    example of all its turns with an empty mask, so that nothing is lost.

    Rows are ordered by ``turn``, nulls last, then by role and text. Every row is a turn, also a repeated one. A null
    role or text is empty, rows with a null ``conv_id`` form one conversation, and an empty table gives no rows.

    The last example holds its whole conversation, which must therefore fit in a row. The examples of one with more
    than ``chunk_size`` of them are made by many tasks, since their size grows with the square of its length.
    """
    require_positive(chunk_size=chunk_size)
    transcripts = _build_transcripts(turns, keep_unanswered).selectExpr(
        "*", "size(masks) AS examples"
    )
    short = transcripts.filter(f"examples <= {chunk_size}").selectExpr(
        "*", "0 AS first"
    )
    chunks = (
        transcripts.filter(f"examples > {chunk_size}")
        .selectExpr("*", f"explode(sequence(0, examples - 1, {chunk_size})) AS first")
        .withColumn("masks", expr(f"slice(masks, first + 1, {chunk_size})"))
        .withColumn(
            "transcript",
            expr("substring(transcript, 1, element_at(masks, -1).example_end)"),
        )
    )
    return (
        short.union(spread(chunks, "conv_id", "first"))
        .selectExpr("*", "posexplode(masks) AS (place, mask)")
        .selectExpr(
            "conv_id",
            "first + place AS example",
            "substring(transcript, 1, mask.example_end) AS formatted",
            "mask.loss_start",
            "mask.loss_length",
            "first + place + 1 = examples AS is_last",
        )
    )


def extract_masked_text(
    formatted: Column, loss_start: Column, loss_length: Column
) -> Column:
    """The original text under an example's loss mask."""
    return unescape(substring(formatted, loss_start + 1, loss_length))


def parse_turns(formatted: Column) -> Column:
    """The original ``role`` and ``text`` of every turn of a formatted text."""

    def parse(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(array_remove(split(formatted, re.escape(TURN_END)), ""), parse)


def audit_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples, to compare with the source.

    ``n_turns`` and ``turns_sha256`` (of role, line feed, text and line feed per turn) come from the last example.
    ``loss_chars`` and ``loss_sha256`` cover all masked text in order, and ``formatted_chars`` all examples.
    """
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return (
        examples.select(
            "conv_id",
            "example",
            length(formatted).alias("chars"),
            extract_masked_text(formatted, col("loss_start"), col("loss_length")).alias(
                "reply"
            ),
            when(col("is_last"), parse_turns(formatted)).alias("turns"),
        )
        .withColumns(
            {
                "n_turns": array_size("turns"),
                "turns_sha256": sha2(array_join(lines, ""), 256),
            }
        )
        .groupBy("conv_id")
        .agg(
            expr("bigint(max(n_turns)) AS n_turns"),
            expr("max(turns_sha256) AS turns_sha256"),
            expr(
                "array_join(sort_array(collect_list(struct(example, reply))).reply, '') AS replies"
            ),
            expr("sum(chars) AS formatted_chars"),
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "turns_sha256",
            "bigint(length(replies)) AS loss_chars",
            "sha2(replies, 256) AS loss_sha256",
            "formatted_chars",
        )
    )


def _build_transcripts(turns: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Each conversation formatted once, with the end and the mask of each example, which is a prefix of it."""
    in_order = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    written = concat(
        lit(ROLE_OPEN), escape(col("role")), lit(ROLE_CLOSE), "body", lit(TURN_END)
    )
    is_reply = col("role") == TRAINED_ROLE
    loss_length = when(is_reply, length("body")).otherwise(0)
    mask = struct(
        col("turn_end").alias("example_end"),
        (col("turn_end") - len(TURN_END) - loss_length).alias("loss_start"),
        loss_length.alias("loss_length"),
    )
    return (
        turns.selectExpr(
            "conv_id",
            "turn",
            "coalesce(role, '') AS role",
            "coalesce(text, '') AS text",
        )
        .withColumn("is_final", lead(lit(False), 1, True).over(in_order))
        .withColumn("body", escape(col("text")))
        .withColumn("written", written)
        .withColumn(
            "turn_end",
            F.sum(length("written"))
            .over(in_order.rowsBetween(Window.unboundedPreceding, 0))
            .cast("int"),
        )
        .withColumn("mask", when(is_reply | (col("is_final") & keep_unanswered), mask))
        .groupBy("conv_id")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(turn_end, written))).written, '') AS transcript"
            ),
            expr("sort_array(collect_list(mask)) AS masks"),
        )
    )


def _control_start_pattern(backslashes: str) -> str:
    """Matches the first character of a control string that has such backslashes after it."""
    return "|".join(
        f"{re.escape(marker[0])}(?={backslashes}{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
