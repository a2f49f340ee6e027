"""Word shingling, MinHash signatures and odd sketches for estimating Jaccard similarity.

An odd sketch is a parity bitmap in which each MinHash sample flips the bit it hashes to. Samples common to two sets
cancel in the XOR of their sketches, so the Hamming distance depends only on the samples that differ. This makes the
estimate most accurate at high similarity (Mitzenmacher, Pagh and Pham, *Efficient estimation for high similarities
using odd sketches*, WWW 2014).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from landgauge.errors import ParameterError, require_positive
from landgauge.llm.words import split_words, window_hashes

# Permute shingles in fixed-size batches to bound memory use on long documents.
_SHINGLES_PER_BATCH = 256


def iter_shingle_sets(
    texts: pa.LargeBinaryArray, shingle_size: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's lowercased word shingles.

    A text with fewer than ``shingle_size`` words uses all of its words as a single shingle.
    """
    words = split_words(texts, lower=True)
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, shingle_size)
    for start, stop in pairwise(words.bounds.tolist()):
        if stop - start < shingle_size:
            yield window_hashes(word_hashes[start:stop], max(stop - start, 1)).view(
                np.int64
            )
        else:
            shingles = np.sort(
                shingle_hashes[start : stop - shingle_size + 1].view(np.int64)
            )
            yield shingles[np.append(True, shingles[1:] != shingles[:-1])]


class Sketcher:
    """Builds LSH band keys and odd sketches with a false negative rate of about ``miss`` at ``threshold``."""

    def __init__(
        self,
        threshold: float,
        miss: float = 1e-5,
        band_rows: int = 8,
        samples: int = 512,
        bits: int = 1024,
    ) -> None:
        require_positive(band_rows=band_rows, samples=samples, bits=bits)
        if not 0 < threshold <= 1 or not 0 < miss < 1 or bits % 64:
            raise ParameterError(
                "threshold and miss must lie between 0 and 1, and bits be a multiple of 64."
            )
        self.bands = required_hash_tables(threshold**band_rows, miss)
        if self.bands * band_rows > samples:
            raise ParameterError(
                f"A threshold of {threshold} needs fewer band_rows or more samples."
            )
        self.band_rows = band_rows
        self.samples = samples
        self.bits = bits
        self.max_distance = self._distance_limit(threshold)
        self._multipliers = np.random.default_rng(0).integers(
            0, 1 << 32, samples, np.uint32
        ) | np.uint32(1)

    def sample(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a shingle set: its minimum hash under each of ``samples`` permutations."""
        signature = np.full(self.samples, np.iinfo(np.uint32).max, np.uint32)
        hashes = shingles.astype(np.uint32)[:, None]
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                (hashes[start : start + _SHINGLES_PER_BATCH] * self._multipliers).min(
                    axis=0
                ),
                out=signature,
            )
        return signature

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band for each signature. Different bands produce different keys."""
        banded = _tag_with_permutation(signatures)[
            :, : self.bands * self.band_rows
        ].reshape(len(signatures), self.bands, -1)
        return window_hashes(banded, self.band_rows)[..., 0].view(np.int64)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return the parity bitmap of each signature, packed into 64-bit words."""
        bit_indices = (
            window_hashes(_tag_with_permutation(signatures), 1) >> np.uint64(32)
        ).astype(np.int64) % self.bits
        bit_indices += np.arange(len(signatures))[:, None] * self.bits
        parities = (
            np.bincount(bit_indices.ravel(), minlength=len(signatures) * self.bits) & 1
        )
        return (
            np.packbits(parities.astype(np.uint8))
            .view(np.int64)
            .reshape(len(signatures), -1)
        )

    def similarity(self, distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * distance / self.bits, np.finfo(float).tiny)
        return np.maximum(1 + self.bits / (4 * self.samples) * np.log(parity_bias), 0)

    def _distance_limit(self, threshold: float) -> int:
        """Return the mean Hamming distance at ``threshold`` plus five standard deviations.

        The variance accounts for both MinHash sampling and bit collisions in the sketch.
        """
        expected_difference = 2 * self.samples * (1 - threshold)
        slope = math.exp(-2 * expected_difference / self.bits)
        sampling_variance = slope**2 * 2 * expected_difference * threshold
        sketch_variance = (
            self.bits / 4 * (1 - slope**2 * (1 + 4 * expected_difference / self.bits))
        )
        return math.ceil(
            self.bits / 2 * (1 - slope)
            + 5 * math.sqrt(sampling_variance + sketch_variance)
        )


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the sketches in ``left`` and ``right``."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(
        left.view(np.uint64).T,
        np.ascontiguousarray(right.view(np.uint64).T),
        strict=True,
    ):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def required_hash_tables(collision_prob: float, miss_prob: float) -> int:
    """Return the number of hash tables needed to miss a pair with probability at most ``miss_prob``.

    ``collision_prob`` is the probability that the pair collides in a single table.
    """
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_prob) / math.log1p(-collision_prob))
    )


def _tag_with_permutation(signatures: np.ndarray) -> np.ndarray:
    """Pack each MinHash sample and its permutation index into a 64-bit integer."""
    return np.arange(signatures.shape[1], dtype=np.uint64) << np.uint64(32) | signatures
