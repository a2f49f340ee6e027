"""A quality classifier using attention-based multiple-instance learning, where each document is a bag of passages.

Passage features are extracted on the executors. A small network is trained on a bounded sample of labelled documents
and then scores every passage of every document without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, xxhash64

from landgauge.errors import require_positive
from landgauge.execution import broadcast_if_small, materialize
from landgauge.functions.expressions import is_in
from landgauge.llm.attention import AttentionModel, fit_attention
from landgauge.llm.batches import iter_text_slices
from landgauge.llm.passages import PassageBags, split_passages

MIN_SCORE = 0.5


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = 12_000,
    max_passages: int = 120_000,
    steps: int = 800,
) -> AttentionModel:
    """Train a model to predict ``labels.quality`` from the full text of sampled documents, joined on ``doc_id``.

    Documents are sampled in ``doc_id`` hash order, up to ``max_documents`` documents and ``max_passages`` passages in
    total (under 100 MB by default). Documents that exceed the remaining passage budget are skipped, never truncated.
    Labels other than 0 and 1 are ignored, and multiple labels for a document are averaged. Only one row is used per
    ID. With no labelled documents, the model always predicts 0.5.
    """
    require_positive(
        max_documents=max_documents, max_passages=max_passages, steps=steps
    )
    sampled_labels = materialize(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    features = materialize(
        documents.select("doc_id", "text")
        .join(broadcast_if_small(sampled_labels, max_documents), "doc_id")
        .select(
            xxhash64("doc_id").alias("draw"), "label", _extract_features().alias("bag")
        )
        .groupBy("draw", "label")
        .agg(F.max("bag").alias("bag"))
    )
    skipped_hashes, passage_budget = [], max_passages
    for id_hash, n_passages in sorted(features.select("draw", "bag.size").collect()):
        if n_passages <= passage_budget:
            passage_budget -= n_passages
        else:
            skipped_hashes.append(id_hash)
    sample = (
        features.filter(f"NOT {is_in('draw', skipped_hashes)}")
        .toArrow()
        .sort_by("draw")
    )
    bags = [
        PassageBags.unpacked(bag["data"].as_buffer(), bag["size"].as_py())
        for bag in sample["bag"]
    ]
    return fit_attention(bags, sample["label"].to_numpy(), steps)


def score_documents(
    documents: DataFrame, model: AttentionModel, into: str = "score"
) -> DataFrame:
    """Add or replace the column named by ``into`` with the probability that each full text is high quality.

    Null text is scored as empty text, which is a single empty passage. Scores depend only on the text, so duplicate
    rows get the same score. Empty input returns no rows.
    """
    return documents.withColumn(into, _predict_score(model))


def filter_by_score(
    documents: DataFrame, model: AttentionModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return documents.filter(_predict_score(model) >= min_score)


def _extract_features() -> Column:
    @arrow_udf("struct<size: bigint, data: binary>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                bags = split_passages(texts)
                yield pa.StructArray.from_arrays(
                    [bags.sizes, bags.packed()], ["size", "data"]
                )

    return featurize("text")


def _predict_score(model: AttentionModel) -> Column:
    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield pa.array(model.predict(split_passages(texts))[0])

    return score("text")
