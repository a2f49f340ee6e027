"""Batched byte-level BPE encoding, with a cache to avoid re-encoding repeated words.

Token IDs are stored as ``binary`` in the format that data loaders memory-map: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from landgauge.llm.batches import from_byte_buffers, to_byte_buffers

TOKEN_ID = np.dtype("<u4")

# A worker clears its entire cache once it exceeds this size.
MAX_CACHE_BYTES = 96 << 20
_ENTRY_OVERHEAD_BYTES = 130

# UTF-8 bytes that never start a whitespace character: visible ASCII and all lead bytes except C2 and E1 to E3.
_IS_VISIBLE_LEAD_BYTE = np.zeros(256, bool)
_IS_VISIBLE_LEAD_BYTE[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = (
    True
)
_IS_ASCII_LETTER = np.array([bytes((byte,)).isalpha() for byte in range(256)])


class CachedEncoder:
    """Caching wrapper for a batch encoder that uses the standard byte-level pre-tokenization pattern.

    Texts are split only where the pattern is guaranteed to start a new match, so concatenating the token IDs of the
    segments gives the same result as encoding the whole text.
    """

    def __init__(
        self, encode_batch: Callable[[list[str]], Iterable[list[int]]]
    ) -> None:
        self._encode = encode_batch
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    def encode(self, texts: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """Return the token IDs of each text. Invalid UTF-8 is decoded as U+FFFD."""
        data, offsets = to_byte_buffers(texts)
        split_points = _find_safe_split_points(data, offsets)
        segments = from_byte_buffers(data, split_points).dictionary_encode()
        encoded = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_ids, segment_offsets = to_byte_buffers(
            pa.array(encoded, pa.large_binary()).take(segments.indices)
        )
        return from_byte_buffers(
            token_ids, segment_offsets[np.searchsorted(split_points, offsets)]
        )

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if self._cache_bytes > MAX_CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        encoded = list(map(self._cache.get, segments))
        miss_indices = [
            index for index, token_ids in enumerate(encoded) if token_ids is None
        ]
        newly_encoded = self._encode(
            [segments[index].decode(errors="replace") for index in miss_indices]
        )
        for index, token_ids in zip(miss_indices, newly_encoded, strict=True):
            encoded[index] = self._cache[segments[index]] = np.array(
                token_ids, TOKEN_ID
            ).tobytes()
            self._cache_bytes += (
                len(segments[index]) + len(encoded[index]) + _ENTRY_OVERHEAD_BYTES
            )
        return encoded


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets where a pre-tokenizer match starts regardless of context.

    A space or line feed before a visible character always starts a match, and such a line feed is a complete match.
    A comma or period after a letter also starts a match.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[offsets] = True
    whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    whitespace = whitespace[
        _IS_VISIBLE_LEAD_BYTE[data[whitespace + 1]] & ~is_split_point[whitespace + 1]
    ]
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    is_split_point[whitespace] = True
    is_split_point[whitespace[data[whitespace] == ord("\n")] + 1] = True
    is_split_point[
        before_punctuation[_IS_ASCII_LETTER[data[before_punctuation]]] + 1
    ] = True
    return np.flatnonzero(is_split_point)
