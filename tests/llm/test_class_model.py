"""Tests for the class-based language model using pure-Python reference counts and a synthetic grammar."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from landgauge.llm.bigrams import (
    Adjacency,
    count_partition_bigrams,
    merge_partial_counts,
)
from landgauge.llm.class_model import fit_class_model, score_documents
from landgauge.llm.exchange import BOUNDARY_ID, Exchange, cluster_units, log_likelihood
from landgauge.llm.queries import language_model_scores
from landgauge.llm.tables import read_table
from landgauge.llm.words import split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, words_of

END = None
GRAMMAR = [
    ["the", "a", "some"],
    ["cat", "dog", "owl", "fox"],
    ["runs", "sleeps", "hides"],
]


def tokenize_text(text):
    return [*words_of(text, lower=True), END]


def get_token_classes(model, tokens):
    vocab = sorted(set(tokens) - {END})
    words = split_words(pa.array(vocab, pa.large_binary()))
    return {END: BOUNDARY_ID} | dict(
        zip(
            vocab, model.class_of[model.lexicon.look_up(words)[2][words.codes]].tolist()
        )
    )


def test_exchange_step_selects_maximum_likelihood_class():
    rng = np.random.default_rng(1)
    sequence = np.concatenate([[BOUNDARY_ID], rng.integers(0, 12, 400), [BOUNDARY_ID]])
    counts = np.zeros((12, 12), np.int64)
    np.add.at(counts, (sequence[:-1], sequence[1:]), 1)

    def count_class_bigrams(assignments):
        return np.eye(4)[assignments].T @ counts @ np.eye(4)[assignments]

    initial_classes = np.append(BOUNDARY_ID, rng.integers(1, 4, 11))
    exchange = Exchange(initial_classes, count_class_bigrams(initial_classes))
    for unit in range(1, 12):
        exchange.sweep(
            *(
                Adjacency(np.full(12, unit), np.arange(12), matrix[unit])
                for matrix in (counts, counts.T)
            )
        )
        candidates = (
            count_class_bigrams(
                np.where(np.arange(12) == unit, class_id, exchange.class_of)
            )
            for class_id in (1, 2, 3)
        )
        assert np.array_equal(exchange.pairs, count_class_bigrams(exchange.class_of))
        assert log_likelihood(exchange.pairs) == pytest.approx(
            max(map(log_likelihood, candidates))
        )


def test_clustering_recovers_parts_of_speech(spark):
    rng = random.Random(2)
    corpus_df = documents(
        spark,
        [" ".join(rng.choice(words) for words in GRAMMAR * 5) for _ in range(100)],
    )

    model = fit_class_model(corpus_df, classes=4, sweeps=3)

    token_classes = get_token_classes(model, sum(GRAMMAR, []))
    assert sorted(
        len({token_classes[word] for word in words})
        for words in [*GRAMMAR, sum(GRAMMAR, [])]
    ) == [1, 1, 1, 3]
    grammatical, shuffled = sorted(
        score_documents(
            documents(spark, ["The owl hides", "hides owl The"]), model
        ).collect()
    )
    assert (
        grammatical.base_score == pytest.approx(shuffled.base_score)
        and grammatical.perplexity < shuffled.perplexity / 50
    )


def test_clustering_is_independent_of_partition_count(spark):
    rng = np.random.default_rng(4)
    # The sequence cycles through five synthetic parts of speech.
    sequence = np.concatenate(
        [
            [BOUNDARY_ID],
            1 + np.arange(3000) % 5 + 5 * rng.integers(0, 8, 3000),
            [BOUNDARY_ID],
        ]
    )
    counts_df = merge_partial_counts(
        spark.createDataFrame(
            pa.Table.from_batches(count_partition_bigrams([sequence]))
        )
    )

    (serial_classes, bigram_counts), (parallel_classes, _) = (
        cluster_units(counts_df.repartition(n), 41, 8, sweeps=1) for n in (1, 4)
    )

    assert np.array_equal(serial_classes, parallel_classes)
    assert np.array_equal(
        bigram_counts.ravel(),
        np.bincount(
            serial_classes[sequence[:-1]] * 8 + serial_classes[sequence[1:]],
            minlength=64,
        ),
    )


def test_scores_match_reference_for_frequent_rare_and_unknown_words(spark, monkeypatch):
    monkeypatch.setattr("landgauge.llm.bigrams._MAX_PENDING_KEYS", 20)
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(rng, 20_000),
        *(prose(rng, 50).title() for _ in range(40)),
    ]
    train_rows = [*enumerate(texts[:-5]), (9, texts[9])]
    eval_rows = [
        *train_rows,
        *enumerate(texts[-5:], 100),
        (None, "wholly unseen words"),
        (9, "same id, other text"),
    ]

    model = fit_class_model(
        documents(spark, train_rows).repartition(3),
        classes=6,
        own_units=20,
        sweeps=1,
        head_words=60,
    )
    actual = score_documents(
        documents(spark, eval_rows, "word", "variant", "score"), model
    ).collect()

    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    token_classes = get_token_classes(
        model, (token for _, text in eval_rows for token in tokenize_text(text))
    )
    bigram_counts = Counter(
        pairwise(
            [
                BOUNDARY_ID,
                *(
                    token_classes[token]
                    for _, text in train_rows
                    for token in tokenize_text(text)
                ),
            ]
        )
    )
    class_counts = Counter(map(token_classes.get, counts.elements()))
    class_vocab_sizes = Counter(map(token_classes.get, counts))
    successor_counts = Counter(prev_class for prev_class, _ in bigram_counts)

    def compute_probability(prev_token, token):
        prev_class = token_classes[prev_token]
        curr_class = token_classes[token]
        backoff_weight = max(successor_counts[prev_class], 1)
        backoff_prob = (class_counts[curr_class] + 1) / (class_counts.total() + 6)
        emission = (
            1
            if token is END
            else (counts[token] + 1)
            / (class_counts[curr_class] + class_vocab_sizes[curr_class] + 1)
        )
        return (
            (bigram_counts[prev_class, curr_class] + backoff_weight * backoff_prob)
            / (class_counts[prev_class] + backoff_weight)
            * emission
        )

    assert len(actual) == len(set(eval_rows)) and model.tail.count() > 500
    assert model.transitions().sum(axis=1) == pytest.approx(np.ones(6))
    for doc_id, text in set(eval_rows):
        tokens = tokenize_text(text)
        row = next(
            row for row in actual if (row.doc_id, row.n_tokens) == (doc_id, len(tokens))
        )
        assert row.n_known == sum(token in counts for token in tokens)
        assert row.score == pytest.approx(
            sum(
                math.log10(compute_probability(*bigram))
                for bigram in pairwise([END, *tokens])
            )
        )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_class_model(documents(spark, []), classes=2, sweeps=1)
    assert score_documents(documents(spark, []), model).collect() == []
    (row,) = score_documents(documents(spark, ["new"]), model).collect()
    assert tuple(row) == pytest.approx((0, 2, 0, 0.0, math.log10(1 / 4), 2.0))


def test_sample_unigram_baseline_is_exact_and_model_outperforms_it_on_held_out_text(
    spark, small_sample_dir
):
    actual = language_model_scores(spark, small_sample_dir).collect()

    tokens_by_doc = {
        row.doc_id: tokenize_text(row.text)
        for row in read_table(spark, small_sample_dir, "documents").collect()
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    assert len(actual) == len(tokens_by_doc)
    for row in actual:
        tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        probs = ((counts[token] + 1) / (total + len(counts) + 1) for token in tokens)
        assert row.base_score == pytest.approx(sum(map(math.log10, probs)))
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
