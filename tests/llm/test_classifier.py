"""Tests for the attention classifier's gradients, features, and accuracy on held-out documents."""

import random
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from landgauge.llm import attention, classifier
from landgauge.llm.passages import PASSAGE_BYTES, PassageBags, split_passages
from landgauge.llm.queries import quality_scores
from landgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, junk, prose, save_table


def bags_of(*texts):
    return split_passages(pa.array([text or "" for text in texts], pa.large_binary()))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    bags = bags_of("", prose(random.Random(0), 300), junk(random.Random(0), 90))
    untrained_model = attention.fit_attention([], labels, steps=1)
    weights = {
        name: rng.normal(0, 0.1, value.shape)
        for name, value in untrained_model.weights.items()
    }

    def compute_loss(overrides):
        probs, _ = replace(untrained_model, weights=weights | overrides).predict(bags)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in (
        attention.ForwardPass(replace(untrained_model, weights=weights), bags)
        .gradients(labels)
        .items()
    ):
        step = 1e-5 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-5, abs=0)


def test_passages_cover_full_text_and_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, "a b c", "a b c", prose(random.Random(1), 5000)]

    batched = bags_of(*texts)

    assert batched.sizes.tolist() == [
        max(-(-len((text or "").encode()) // PASSAGE_BYTES), 1) for text in texts
    ]
    for doc_bags in (
        map(bags_of, texts),
        map(PassageBags.unpacked, batched.packed(), batched.sizes),
    ):
        assert all(map(np.array_equal, batched, PassageBags.joined(doc_bags)))
    fractions = (bags_of("a b a b a b").features[0] / 255) ** 2
    assert fractions[[ord("a"), -4, -3, -2]] == pytest.approx(
        [3 / 11, 4 / 6, 2 / 6, 6 / 11], abs=0.005
    )


def test_attention_locates_junk_passage_using_only_document_labels():
    rng = random.Random(2)

    def make_document(junk_index):
        return "".join(
            (junk if i == junk_index else prose)(rng, 200)[:PASSAGE_BYTES]
            for i in range(12)
        )

    junk_indices = [rng.randrange(12) if i % 2 else None for i in range(80)]
    bags = [bags_of(make_document(index)) for index in junk_indices]
    model = attention.fit_attention(
        bags[:60], np.array([index is None for index in junk_indices[:60]], float), 100
    )

    for junk_index, held_out in zip(junk_indices[60:], bags[60:], strict=True):
        (prob,), weights = model.predict(held_out)
        assert (prob > 0.5) == (junk_index is None)
        assert junk_index in (None, weights.argmax())


def test_learns_discriminative_words_with_identical_character_counts():
    rng, labels = random.Random(4), np.arange(260) % 2
    texts = [
        f"{prose(rng, 60)} {'okal umit' if label else 'akol imut'} {prose(rng, 60)}"
        for label in labels
    ]

    model = attention.fit_attention(list(map(bags_of, texts[:200])), labels[:200], 100)

    assert np.array_equal(model.predict(bags_of(*texts[200:]))[0] > 0.5, labels[200:])


def test_classifier_respects_max_passages_and_scores_edge_case_rows(spark, monkeypatch):
    rng, fit_calls = random.Random(3), []
    texts = [
        *((junk if i % 3 == 0 else prose)(rng, 60) for i in range(60)),
        prose(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    corpus_df = documents(
        spark,
        [*enumerate(texts), (1, texts[1]), (None, texts[0])],
        "score",
        "label",
        "bag",
    )
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(45)] + [
        (60, 1),
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    original_fit = attention.fit_attention
    monkeypatch.setattr(
        classifier,
        "fit_attention",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )

    labels_df = spark.createDataFrame(label_rows, "doc_id bigint, quality int")
    model = classifier.fit_classifier(corpus_df, labels_df, max_passages=100, steps=60)

    assert (
        len(fit_calls[0][0]) == 45
        and PassageBags.joined(fit_calls[0][0]).sizes.sum() <= 100
    )
    rows = classifier.score_documents(corpus_df, model).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [scores[doc_id] > 0.5 for doc_id in range(45, 60)] == [
        doc_id % 3 > 0 for doc_id in range(45, 60)
    ]
    assert (scores[None], scores[61]) == pytest.approx((scores[0], scores[62]))
    filtered_df = classifier.filter_by_score(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns and filtered_df.count() == sum(
        row.score >= 0.5 for row in rows
    )
    assert classifier.score_documents(documents(spark, []), model).collect() == []


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(30) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    save_table(tmp_path, "labels", doc_id=held_out_ids, quality=[0] * len(held_out_ids))

    rows = quality_scores(
        spark,
        save_table(tmp_path, "documents", doc_id=range(30), text=["some text"] * 30),
    ).collect()

    assert sorted(rows) == [
        (doc_id, doc_id in held_out_ids, 0.5, 1) for doc_id in range(30)
    ]


def test_sample_held_out_accuracy_meets_thresholds(spark, sample_dir):
    scored_df = (
        quality_scores(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    hits_df = scored_df.selectExpr("quality", "int(predicted = quality) AS hit")
    accuracy_by_label = dict(hits_df.groupBy("quality").avg("hit").collect())
    assert accuracy_by_label[0] >= 0.9 and accuracy_by_label[1] >= 0.95
