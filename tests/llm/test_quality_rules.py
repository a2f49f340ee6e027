"""Tests for quality rules against pure-Python reference counts and for the likelihood ratio on synthetic junk text."""

import math
import random
from collections import Counter

import pytest

from landgauge.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_rules,
    fit_log_ratios,
    filter_by_rules,
)
from landgauge.llm.queries import rule_verdicts
from landgauge.llm.tables import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    get_executed_plan,
    prose,
    words_of,
)


def counts_of(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    num_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for i in range(3)
        }
    )
    num_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def distinct_words(count):
    return " ".join(f"w{i}" for i in range(count))


def test_counts_and_thresholds_match_reference_on_edge_cases(spark):
    rng = random.Random(4)
    half_repeated = "a b c d e " * 5 + distinct_words(25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c x a b c",
        "same\n\n \nsame\nsame \n \nsame\r\nsame <#> |",
        distinct_words(49),
        distinct_words(50),
        half_repeated,
        half_repeated.replace("w0", "a"),
        prose(rng, 60_000) * 2,
        *(" ".join(rng.choices("abc", k=size)) for size in range(25)),
    ]

    result_df = apply_rules(
        documents(spark, texts * 2, "n_words", "verdict", "words"), [0.0]
    )

    actual = (
        result_df.orderBy("doc_id")
        .select(*COUNT_COLUMNS, "base_failed", "kept", "verdict", "words")
        .collect()
    )
    assert actual == [
        (*counts, not counts[-1], "extra", "extra")
        for counts in map(counts_of, texts * 2)
    ]
    assert [row.kept for row in actual[11:15]] == [False, True, True, False]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    corpus_df = documents(spark, ["a b", "a c", None])

    log_ratios = fit_log_ratios(
        corpus_df,
        spark.sql("VALUES 0L, 0L, 99L, NULL AS trusted(doc_id)"),
        smoothing=0.5,
    )

    # Half of all n-grams are trusted, so the ratio is 1 (neutral) for "a", 1.5 for "b" and "a b", and 0.5 for "c" and "a c".
    scores = [
        row.log_ratio
        for row in apply_rules(corpus_df, log_ratios).orderBy("doc_id").collect()
    ]
    assert scores == pytest.approx(
        [2 * math.log(1.5) / 3, 2 * math.log(0.5) / 3, 0], abs=1e-4
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_filter_drops_junk_and_keeps_trusted_and_untrusted_clean_text(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("landgauge.execution.MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(5)
    corpus_df = documents(
        spark, [(junk if i >= 100 else prose)(rng, 200) for i in range(130)], "kept"
    )

    filtered_df = filter_by_rules(
        corpus_df, fit_log_ratios(corpus_df, corpus_df.filter("doc_id < 40"))
    )

    assert filtered_df.columns == corpus_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(100))


def test_log_ratios_are_zero_for_empty_trusted_set_or_corpus(spark):
    corpus_df = documents(spark, ["a b c"])
    empty_df = documents(spark, [])
    assert (
        fit_log_ratios(corpus_df, empty_df, buckets=4)
        == fit_log_ratios(empty_df, corpus_df, buckets=4)
        == [0.0] * 4
    )
    assert apply_rules(empty_df, [0.0]).collect() == []


def test_evaluates_sample_without_python_udfs_or_shuffle(spark, small_sample_dir):
    result_df = rule_verdicts(spark, small_sample_dir)
    results_by_id = {row.doc_id: row for row in result_df.collect()}

    doc_rows = read_table(spark, small_sample_dir, "documents").collect()
    assert {row.doc_id: counts_of(row.text) for row in doc_rows} == {
        doc_id: (*row[1:6], row.base_failed) for doc_id, row in results_by_id.items()
    }
    positive_labels = (
        read_table(spark, small_sample_dir, "labels").filter("quality = 1").collect()
    )
    assert all(
        results_by_id[row.doc_id].kept != results_by_id[row.doc_id].base_failed
        for row in positive_labels
    )
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Exchange")
        if keyword in get_executed_plan(result_df)
    ]
