"""Exact bigram counts over a bounded vocabulary of units, stored on the executors as packed adjacency lists.

Units are assigned round-robin to ``STRIPES`` stripes (shards), which spreads out the most frequent ones. A stripe is
one row holding the successor (``following``) and predecessor (``preceding``) counts of its units. Its size is bounded
by the number of units, regardless of corpus size or word frequency.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landgauge.execution import materialize, spread

STRIPE_COLUMNS = "stripe int, following binary, preceding binary"
_STRIPE_SCHEMA = pa.schema(
    {"stripe": pa.int32(), "following": pa.binary(), "preceding": pa.binary()}
)

# Bigram key layout: the high 32 bits hold the stripe; the low 32 (the cell) hold the unit's other bits and the neighbour.
_STRIPE_BITS, _UNIT_BITS = 9, 20
STRIPES = 1 << _STRIPE_BITS
MAX_UNITS = 1 << _UNIT_BITS

_MAX_PENDING_KEYS = 1 << 21


class Adjacency(NamedTuple):
    """Bigram counts sorted by unit and neighbour."""

    units: np.ndarray
    neighbours: np.ndarray
    counts: np.ndarray


def count_partition_bigrams(
    sequences: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams in one partition's unit sequences in bounded memory, yielding ``STRIPE_COLUMNS`` batches."""
    pending_keys: list[np.ndarray] = []
    for sequence in sequences:
        pending_keys.append(_encode_bigram_keys(sequence[:-1], sequence[1:]))
        if sum(map(len, pending_keys)) >= _MAX_PENDING_KEYS:
            yield _to_stripe_batch(
                "following",
                *np.unique(np.concatenate(pending_keys), return_counts=True),
            )
            pending_keys = []
    if pending_keys:
        yield _to_stripe_batch(
            "following", *np.unique(np.concatenate(pending_keys), return_counts=True)
        )


def merge_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the output of ``count_partition_bigrams`` and materialise one row per stripe, with both directions."""

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe in _merge_stripes(batches):
            yield pa.RecordBatch.from_pylist([stripe], _STRIPE_SCHEMA)

    def merge_and_transpose(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transposed: list[tuple[np.ndarray, np.ndarray]] = []
        for stripe in _merge_stripes(batches):
            yield pa.RecordBatch.from_pylist([stripe], _STRIPE_SCHEMA)
            following = unpack_adjacency(stripe, "following")
            transposed.append(
                (
                    _encode_bigram_keys(following.neighbours, following.units),
                    following.counts,
                )
            )
            if sum(len(keys) for keys, _ in transposed) >= _MAX_PENDING_KEYS:
                yield _to_stripe_batch("preceding", *_sum_counts_by_key(transposed))
                transposed = []
        if transposed:
            yield _to_stripe_batch("preceding", *_sum_counts_by_key(transposed))

    def partition_by_stripe(df: DataFrame) -> DataFrame:
        return spread(df, "stripe").sortWithinPartitions("stripe")

    bidirectional_counts = partition_by_stripe(partial_counts).mapInArrow(
        merge_and_transpose, STRIPE_COLUMNS
    )
    return materialize(
        partition_by_stripe(bidirectional_counts).mapInArrow(merge, STRIPE_COLUMNS)
    )


def iter_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each stripe row of a partition as a dict."""
    for batch in batches:
        for row_index in range(len(batch)):
            yield {name: batch[name][row_index].as_py() for name in batch.schema.names}


def unpack_adjacency(stripe: dict, direction: str) -> Adjacency:
    """Unpack the ``following`` or ``preceding`` counts of a stripe row."""
    cells, counts = _unpack_counts(stripe[direction])
    cells = cells.astype(np.int64)
    return Adjacency(
        cells >> _UNIT_BITS << _STRIPE_BITS | stripe["stripe"],
        cells & (MAX_UNITS - 1),
        counts,
    )


def _merge_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Merge sorted rows into one row per stripe, streaming so that memory doesn't grow with the row count."""
    for stripe_id, rows in groupby(iter_stripes(batches), itemgetter("stripe")):
        buffers: dict[str, list] = {"following": [], "preceding": []}
        num_pending = 0
        for row in rows:
            for direction, parts in buffers.items():
                if row[direction]:
                    parts.append(_unpack_counts(row[direction]))
                    num_pending += len(parts[-1][0])
            if num_pending >= _MAX_PENDING_KEYS:
                buffers, num_pending = {
                    direction: [_sum_counts_by_key(parts)] if parts else []
                    for direction, parts in buffers.items()
                }, 0
        yield {"stripe": stripe_id} | {
            name: _pack_counts(*_sum_counts_by_key(parts)) if parts else None
            for name, parts in buffers.items()
        }


def _encode_bigram_keys(units: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
    units = units.astype(np.int64)
    return (
        (units & (STRIPES - 1)) << 32 | units >> _STRIPE_BITS << _UNIT_BITS | neighbours
    )


def _sum_counts_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _to_stripe_batch(
    direction: str, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    offsets = np.searchsorted(keys, np.arange(STRIPES + 1) << 32).tolist()
    rows = [
        {
            "stripe": stripe_id,
            direction: _pack_counts(keys[start:stop], counts[start:stop]),
        }
        for stripe_id, (start, stop) in enumerate(pairwise(offsets))
        if stop > start
    ]
    return pa.RecordBatch.from_pylist(rows, _STRIPE_SCHEMA)


def _pack_counts(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialise the cells as uint32, then the counts in the narrowest unsigned type that fits, then its byte width."""
    width = np.min_scalar_type(counts.max()).itemsize
    return (
        cells.astype("<u4").tobytes()
        + counts.astype(f"<u{width}").tobytes()
        + bytes([width])
    )


def _unpack_counts(packed: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    packed = packed or bytes([1])
    size = (len(packed) - 1) // (4 + packed[-1])
    return np.frombuffer(packed, "<u4", size), np.frombuffer(
        packed, f"<u{packed[-1]}", size, 4 * size
    ).astype(np.int64)
