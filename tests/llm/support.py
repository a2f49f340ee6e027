"""Helpers for building small test corpora. All text is synthetic: random syllables and deliberate noise."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

# Null, empty and blank texts, unusual whitespace and scripts, a special token literal, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\u00a0break\u2003here \x1cnor\x85here\u2028",
    "İstanbul ÉCOLE straße 漢字かな 👩‍👩‍👧 e\u0301",
    "it's  <|endoftext|>\n\n  they'll\n\tpay 1,024.50 \n",
    "z" * 5000,
]


def prose(
    rng: random.Random, words: int, syllables: str = "ka lo mi tu ren sa vo di ne pa"
) -> str:
    """Generate lines of random text from a skewed vocabulary of about a thousand words."""
    syllable_list = syllables.split()
    sampled_words = (
        "".join(
            rng.choices(
                syllable_list, range(len(syllable_list), 0, -1), k=rng.randint(1, 3)
            )
        )
        for _ in range(words)
    )
    return "".join(
        word + rng.choice([*" " * 10, ", ", ".\n"]) for word in sampled_words
    ).strip()


def junk(rng: random.Random, words: int) -> str:
    return " ".join(
        word + rng.choice(["###", "$$$", "&&&"]) for word in prose(rng, words).split()
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def documents(spark, texts, *extra_columns: str) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples or texts numbered from 0, plus any constant extra columns."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    ids = pa.array([row[0] for row in rows], pa.int64())
    values = pa.array([row[1] for row in rows], pa.string())
    df = spark.createDataFrame(pa.table({"doc_id": ids, "text": values}))
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in extra_columns))


def save_table(corpus_dir: Path, name: str, **columns) -> str:
    """Append a Parquet file to a table in the corpus directory and return that directory."""
    (table_dir := corpus_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns), table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(corpus_dir)


def min_component_labels(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, propagating labels until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def bag(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
