"""Helpers for the Arrow batches that Spark passes to Python tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from landgauge.execution import spread

# Texts are processed in slices of about this size to bound the memory used by a task's temporary arrays.
SLICE_BYTES = 1 << 21
_ROW_OVERHEAD_BYTES = 256


class WorkerSingleton:
    """An object built lazily once per Python worker and reused across tasks, along with any state it caches.

    The arguments are broadcast, so they must be of a fixed size (for example, a vocabulary).
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._slot.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.LargeBinaryArray]]:
    """Yield the row range and bytes of each slice of about ``SLICE_BYTES``. Texts aren't split; nulls become empty."""
    texts = texts.cast(pa.large_binary())
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, stop), texts[start:stop].fill_null(b"")


def to_byte_buffers(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, and the offsets of the values within it."""
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from a byte buffer and value offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. Groups must be bounded in size and keys must not be null.

    Unlike ``applyInArrow``, this sends many groups to Python at once, which matters when most have two or three rows.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, buffered_bytes = [], 0
        for group in _iter_sorted_groups(batches, keys):
            if (result := func(group)) is not None:
                results.append(result)
                buffered_bytes += result.get_total_buffer_size() + _ROW_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.concat_batches(results)
                results, buffered_bytes = [], 0
        if results:
            yield pa.concat_batches(results)

    return (
        spread(df, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def _iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group from input sorted by key. Groups that span batches are copied; the rest are views."""
    parts: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        continues_group = parts and all(
            parts[0][key][0] == batch[key][0] for key in keys
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist(), len(batch)]
        ):
            if parts and (start or not continues_group):
                yield _concat_batches(parts)
                parts = []
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield _concat_batches(parts)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
