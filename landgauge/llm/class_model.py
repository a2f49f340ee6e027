"""Training and scoring for a class-based bigram language model (Brown, Della Pietra, deSouza, Lai and Mercer, 1992).

A token's probability is P(class | previous class) * P(word | class). Tokens are ASCII-lowercased words, compared by a
64-bit hash, plus one end token per text.

Classes are learned by exchange clustering of *units*. Each frequent word is its own unit. Rare words are too sparse to
cluster individually and are grouped by suffix, which also assigns a class to out-of-vocabulary words. Every token in
the corpus is counted, and every word keeps its exact count for its emission probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from landgauge.errors import ParameterError, require_positive
from landgauge.execution import join_back, materialize
from landgauge.llm.batches import WorkerSingleton, to_byte_buffers, iter_text_slices
from landgauge.llm.bigrams import (
    MAX_UNITS,
    STRIPE_COLUMNS,
    count_partition_bigrams,
    merge_partial_counts,
)
from landgauge.llm.exchange import BOUNDARY_ID, cluster_units
from landgauge.llm.words import (
    Words,
    hash_values,
    offsets_to_segment_ids,
    sizes_to_offsets,
    split_words,
    window_hashes,
)

# Number of suffix hash buckets and suffix length in bytes. Suffix unit IDs directly follow the boundary unit.
ENDINGS, _ENDING_BYTES = 2047, 3

_MAX_PENDING_WORDS = 1 << 20


class Lexicon(NamedTuple):
    """The size-limited head of the vocabulary, sorted by hash. A unit of -1 means the word uses its suffix unit."""

    keys: np.ndarray
    counts: np.ndarray
    units: np.ndarray

    def look_up(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, count and unit of each distinct word. Words outside the head have a count of 0."""
        keys = hash_values(words.distinct).view(np.int64)
        units = _get_suffix_units(words.distinct)
        indices = np.searchsorted(self.keys, keys)
        found = np.flatnonzero(indices < len(self.keys))
        found = found[self.keys[indices[found]] == keys[found]]
        counts = np.zeros(len(keys), np.int64)
        counts[found], units[found] = self.counts[indices[found]], np.maximum(
            self.units[indices[found]], units[found]
        )
        return keys, counts, units


@dataclass(frozen=True)
class ClassModel:
    """A fitted model with bounded-size arrays. Words outside the ``lexicon`` stay in the ``tail`` DataFrame."""

    lexicon: Lexicon
    tail: DataFrame
    class_of: np.ndarray  # class ID per unit
    pairs: np.ndarray  # class bigram counts, indexed by [class, next class]
    class_words: np.ndarray  # distinct token count per class

    @property
    def train_tokens(self) -> int:
        """Total number of training tokens, including end tokens."""
        return int(self.pairs.sum())

    def transitions(self) -> np.ndarray:
        """Return class transition probabilities, using Witten-Bell interpolation with the class frequencies."""
        totals = self.pairs.sum(axis=1)
        n_successors = np.maximum((self.pairs > 0).sum(axis=1), 1)[:, None]
        return (
            self.pairs + n_successors * (totals + 1) / (totals.sum() + len(totals))
        ) / (totals[:, None] + n_successors)

    def emission_totals(self) -> np.ndarray:
        """Return each class's denominator for add-one emissions. Word classes reserve one count for unknown words."""
        totals = self.pairs.sum(axis=1) + self.class_words + 1
        totals[BOUNDARY_ID] = self.pairs[BOUNDARY_ID].sum() + 1
        return totals


def fit_class_model(
    documents: DataFrame,
    *,
    classes: int = 64,
    own_units: int = 1 << 14,
    min_count: int = 10,
    sweeps: int = 4,
    head_words: int = 1 << 19,
) -> ClassModel:
    """Fit the model on all words and bigrams in ``text``. Nulls are treated as empty; rows are not deduplicated.

    The ``own_units`` most frequent words are clustered individually if they occur at least ``min_count`` times. As long
    as ``head_words`` is well above ``own_units``, it only limits how many counts are broadcast rather than joined.
    """
    require_positive(
        own_units=own_units, min_count=min_count, sweeps=sweeps, head_words=head_words
    )
    if classes < 2 or own_units + ENDINGS >= MAX_UNITS:
        raise ParameterError(
            f"There must be at least 2 classes, and fewer than {MAX_UNITS - ENDINGS} own_units."
        )
    texts = documents.select("text")
    vocabulary = materialize(
        texts.mapInArrow(_count_words, "word bigint, ending int, count bigint")
        .groupBy("word", "ending")
        .agg(F.sum("count").alias("count"))
    )
    in_head = col("count") >= _find_head_count_threshold(vocabulary, head_words)
    head = (
        vocabulary.filter(in_head)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    keys, suffixes, counts = (
        head[name].to_numpy() for name in ("word", "ending", "count")
    )
    n_frequent = min(own_units, int((counts >= min_count).sum()))
    units = np.where(
        np.arange(len(head)) < n_frequent, ENDINGS + 1 + np.arange(len(head)), -1
    ).astype(np.int32)
    lexicon = Lexicon(*(values[np.argsort(keys)] for values in (keys, counts, units)))

    unit_classes, bigram_counts = cluster_units(
        _count_bigrams(texts, lexicon), ENDINGS + 1 + n_frequent, classes, sweeps
    )
    words_per_unit = np.append(
        -np.bincount(suffixes[:n_frequent], minlength=ENDINGS + 1),
        np.ones(n_frequent, np.int64),
    )
    words_per_unit[BOUNDARY_ID] = bigram_counts.any()
    for suffix, n_distinct in vocabulary.groupBy("ending").count().collect():
        words_per_unit[suffix] += n_distinct
    words_per_class = np.bincount(unit_classes, words_per_unit, classes).astype(
        np.int64
    )
    return ClassModel(
        lexicon,
        vocabulary.filter(~in_head).select("word", "count"),
        unit_classes,
        bigram_counts,
        words_per_class,
    )


def score_documents(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each document.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the add-one unigram baseline from
    the same counts. A null or empty text consists of only its end token. Rows are deduplicated by ID and text, with
    null treated as a regular ID. Other columns are ignored. Empty input returns no rows, and a model fitted on empty
    input still produces finite scores. Only tail words are shuffled, so frequent words don't become hot keys.
    """
    lexicon = WorkerSingleton(documents.sparkSession, Lexicon, *model.lexicon)
    unit_classes = model.class_of
    log_weights = np.log10(model.transitions() / model.emission_totals())
    n_end_tokens = int(model.pairs[BOUNDARY_ID].sum())

    def score_head_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                scores = _score_slice(
                    split_words(texts, lower=True),
                    lexicon.get(),
                    unit_classes,
                    log_weights,
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "variant": batch["variant"][rows],
                        **scores,
                    }
                )

    head_scores = materialize(
        documents.selectExpr(
            "bigint(doc_id) AS doc_id", "hash(coalesce(text, '')) AS variant", "text"
        ).mapInArrow(
            score_head_words,
            "doc_id bigint, variant int, n_words bigint, class_score double, known bigint, count_score double,"
            " words array<bigint>, times array<int>",
        )
    )
    rare_words = head_scores.selectExpr(
        "doc_id", "variant", "inline(arrays_zip(words, times)) AS (word, times)"
    )
    tail_scores = join_back(rare_words, model.tail, ["word"]).selectExpr(
        "doc_id",
        "variant",
        "bigint(times) AS known",
        "times * log10(count + 1) AS count_score",
    )
    unigram_total = model.train_tokens + int(model.class_words.sum()) + 1
    return (
        head_scores.drop("words", "times")
        .unionByName(tail_scores, allowMissingColumns=True)
        .groupBy("doc_id", "variant")
        .agg(
            expr("max(n_words) + 1 AS n_tokens"),
            expr(f"sum(known) div count(n_words) + {int(n_end_tokens > 0)} AS n_known"),
            expr(
                f"sum(count_score) / count(n_words) + log10({n_end_tokens + 1}) AS count_score"
            ),
            expr("max(class_score) AS class_score"),
        )
        .selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"count_score - n_tokens * log10({unigram_total}) AS base_score",
            "count_score + class_score AS score",
            "pow(10, -(count_score + class_score) / n_tokens) AS perplexity",
        )
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.table(pa.concat_batches(partial_counts)).group_by(
            ["word", "ending"], use_threads=False
        )
        return (
            grouped.aggregate([("count", "sum")])
            .rename_columns(["word", "ending", "count"])
            .to_batches()
        )

    pending = []
    for batch in batches:
        for _, texts in iter_text_slices(batch["text"]):
            words = split_words(texts, lower=True)
            columns = (
                hash_values(words.distinct).view(np.int64),
                _get_suffix_units(words.distinct),
                np.bincount(words.codes),
            )
            pending.append(pa.record_batch(list(columns), ["word", "ending", "count"]))
            if sum(map(len, pending)) >= _MAX_PENDING_WORDS:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)


def _find_head_count_threshold(vocabulary: DataFrame, head_words: int) -> int:
    """Find a count threshold met by at most ``head_words`` words, using a histogram of up to about 1,000 rows."""
    histogram = (
        vocabulary.groupBy(expr("floor(16 * log2(count))"))
        .agg(F.min("count"), count("*"))
        .collect()
    )
    threshold = np.iinfo(np.int64).max
    for _, min_count, n_words in sorted(histogram, reverse=True):
        if (head_words := head_words - n_words) < 0:
            break
        threshold = min_count
    return threshold


def _count_bigrams(texts: DataFrame, head: Lexicon) -> DataFrame:
    lexicon = WorkerSingleton(texts.sparkSession, Lexicon, *head)

    def iter_unit_sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"]):
                words = split_words(text_slice, lower=True)
                yield _add_boundary_tokens(words, lexicon.get().look_up(words)[2])

    partial_counts = texts.mapInArrow(
        lambda batches: count_partition_bigrams(iter_unit_sequences(batches)),
        STRIPE_COLUMNS,
    )
    return merge_partial_counts(partial_counts)


def _score_slice(
    words: Words, lexicon: Lexicon, unit_classes: np.ndarray, log_weights: np.ndarray
) -> dict:
    """Score each text except for the counts of words outside the head, and list those words for a later join."""
    keys, counts, units = lexicon.look_up(words)
    n_words = np.diff(words.bounds)
    text_ids = offsets_to_segment_ids(words.bounds)
    classes = unit_classes[_add_boundary_tokens(words, units)]
    is_rare = (counts == 0)[words.codes]
    rare_keys, rare_counts = np.unique(
        text_ids[is_rare] << 32 | words.codes[is_rare], return_counts=True
    )
    offsets = sizes_to_offsets(
        np.bincount(rare_keys >> 32, minlength=len(n_words))
    ).astype(np.int32)
    return {
        "n_words": n_words,
        "class_score": np.add.reduceat(
            log_weights[classes[:-1], classes[1:]], sizes_to_offsets(n_words + 1)[:-1]
        ),
        "known": np.bincount(text_ids[~is_rare], minlength=len(n_words)),
        "count_score": np.bincount(
            text_ids, np.log10(counts + 1)[words.codes], len(n_words)
        ).astype(np.float64),
        "words": pa.ListArray.from_arrays(offsets, keys[rare_keys & 0xFFFFFFFF]),
        "times": pa.ListArray.from_arrays(offsets, rare_counts.astype(np.int32)),
    }


def _add_boundary_tokens(words: Words, units: np.ndarray) -> np.ndarray:
    """Concatenate the units of all texts. One boundary token both ends a text and is the context for the next word."""
    return np.insert(units[words.codes], words.bounds, BOUNDARY_ID)


def _get_suffix_units(words: pa.LargeBinaryArray) -> np.ndarray:
    data, offsets = to_byte_buffers(words)
    indices = np.maximum(
        offsets[1:, None] - np.arange(1, _ENDING_BYTES + 1), offsets[:-1, None]
    )
    return 1 + (
        window_hashes(data[indices].astype(np.uint64), _ENDING_BYTES)[:, 0] % ENDINGS
    ).astype(np.int32)
