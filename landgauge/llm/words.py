"""Vectorized tokenization of text batches. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from landgauge.llm.batches import from_byte_buffers, to_byte_buffers


class Words(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in input order."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray  # index of each word in ``distinct``
    bounds: (
        np.ndarray
    )  # the words of text ``i`` are ``codes[bounds[i] : bounds[i + 1]]``
    byte_starts: np.ndarray  # byte offset of each word in the concatenated texts

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_values(self.distinct)[self.codes]


def split_words(texts: pa.LargeBinaryArray, lower: bool = False) -> Words:
    """Split non-null texts into words. ``lower`` lowercases ASCII letters only."""
    if lower:
        texts = pc.ascii_lower(texts.view(pa.large_string()))
    data, offsets = to_byte_buffers(texts)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    np.logical_and(in_word[:-1], in_word[1:], out=continues_word[1:-1])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = from_byte_buffers(
        data[in_word], sizes_to_offsets(ends + 1 - starts)
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
    )


def hash_values(values: pa.LargeBinaryArray) -> np.ndarray:
    """Return the XXH3 hash of each value as an unsigned 64-bit integer."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes along the last axis."""
    num_windows = max(hashes.shape[-1] - window_size + 1, 0)
    combined = np.zeros((*hashes.shape[:-1], num_windows), np.uint64)
    for offset in range(window_size):
        combined += hashes[..., offset : offset + num_windows]
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined ^= combined >> np.uint64(29)
    return combined


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Convert segment offsets to the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
