"""Split texts into passages and extract a bag of words and ratio features for each, using only the text."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from landgauge.llm.batches import to_byte_buffers
from landgauge.llm.words import (
    offsets_to_segment_ids,
    sizes_to_offsets,
    split_words,
    window_hashes,
)

PASSAGE_BYTES = 512
WORD_BUCKETS = 1 << 16

# Relative frequency of each byte value, two repetition ratios, words per byte, and length.
NUM_FEATURES = 256 + 4

_PHRASE_WORDS = 3


class PassageBags(NamedTuple):
    """Per-passage features and bags of words for a batch of texts, in input order."""

    sizes: np.ndarray  # number of passages per text
    features: (
        np.ndarray
    )  # square roots of the ``NUM_FEATURES`` ratios per passage, quantised to 0-255
    word_counts: np.ndarray  # number of distinct words starting in each passage
    words: np.ndarray  # hash bucket of each of those words

    @classmethod
    def joined(cls, batches: Iterable[PassageBags]) -> PassageBags:
        """Concatenate batches in order."""
        return cls(*map(np.concatenate, zip(*batches, strict=True)))

    @classmethod
    def unpacked(cls, data: bytes | pa.Buffer, n_passages: int) -> PassageBags:
        """Deserialise one text with ``n_passages`` passages from the output of ``packed``."""
        features, word_data = np.split(
            np.frombuffer(data, np.uint8), [n_passages * NUM_FEATURES]
        )
        return cls(
            np.array([n_passages]),
            features.reshape(n_passages, NUM_FEATURES),
            *np.split(word_data.view("<u2"), [n_passages]),
        )

    def packed(self) -> list[bytes]:
        """Serialise each text's passages, using at most 774 bytes per passage."""
        splits = sizes_to_offsets(self.sizes)[1:-1]
        word_splits = sizes_to_offsets(self.word_counts)[splits]
        fields = (
            np.split(self.features, splits),
            np.split(self.word_counts, splits),
            np.split(self.words, word_splits),
        )
        return [b"".join(text_fields) for text_fields in zip(*fields, strict=True)]


def split_passages(texts: pa.LargeBinaryArray) -> PassageBags:
    """Split each text evenly into the fewest passages (at least one) of at most ``PASSAGE_BYTES`` bytes."""
    data, offsets = to_byte_buffers(texts)
    text_lengths = np.diff(offsets)
    passage_counts = np.maximum(-(-text_lengths // PASSAGE_BYTES), 1)
    bounds = sizes_to_offsets(passage_counts)
    text_ids = offsets_to_segment_ids(bounds)
    starts = (
        offsets[text_ids]
        + (np.arange(bounds[-1]) - bounds[text_ids])
        * text_lengths[text_ids]
        // passage_counts[text_ids]
    )
    passage_lengths = np.diff(starts, append=len(data))

    words = split_words(texts)
    hashes = words.hashes()
    word_counts = np.diff(
        np.searchsorted(words.byte_starts, starts), append=len(hashes)
    )
    passage_ids = offsets_to_segment_ids(sizes_to_offsets(word_counts))
    is_first = ~_flag_duplicates(passage_ids, hashes)
    distinct_counts = np.bincount(passage_ids[is_first], minlength=len(starts))
    ngrams = window_hashes(hashes, _PHRASE_WORDS)
    valid_starts = np.flatnonzero(
        text_ids[passage_ids[: len(ngrams)]]
        == text_ids[passage_ids[_PHRASE_WORDS - 1 :]]
    )
    repeated_starts = valid_starts[
        _flag_duplicates(text_ids[passage_ids[valid_starts]], ngrams[valid_starts])
    ]

    per_byte = 1 / np.maximum(passage_lengths, 1)
    per_word = 1 / np.maximum(word_counts, 1)
    ratios = np.empty((len(starts), NUM_FEATURES), np.float32)
    byte_bins = np.repeat(np.arange(0, 256 * len(starts), 256), passage_lengths) + data
    ratios[:, :256] = (
        np.bincount(byte_bins, minlength=256 * len(starts)).reshape(-1, 256)
        * per_byte[:, None]
    )
    ratios[:, -4] = (word_counts - distinct_counts) * per_word
    ratios[:, -3] = (
        np.bincount(passage_ids[repeated_starts], minlength=len(starts)) * per_word
    )
    ratios[:, -2], ratios[:, -1] = (
        word_counts * per_byte,
        passage_lengths / PASSAGE_BYTES,
    )
    features = np.rint(255 * np.sqrt(ratios)).astype(np.uint8)
    return PassageBags(
        passage_counts,
        features,
        distinct_counts.astype("<u2"),
        (hashes[is_first] % WORD_BUCKETS).astype("<u2"),
    )


def _flag_duplicates(group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flag hashes already seen in their group. Relies on dictionary codes being assigned in first-occurrence order."""
    keys = hashes + group_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
