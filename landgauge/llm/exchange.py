"""Exchange clustering: reassign each unit to the class that maximises the corpus's class-bigram likelihood.

The objective and update rule follow Martin, Liermann and Ney, *Algorithms for bigram and trigram word clustering*,
1998. As in Uszkoreit and Brants, *Distributed word clustering for large scale class-based language modeling*, ACL
2008, each stripe reassigns its units using a local copy of the class counts, only a subset of units is updated per
step, and exact counts are recomputed between steps. Only reassignments and class counts are collected to the driver,
and the result is independent of how stripes are partitioned across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from landgauge.llm.bigrams import Adjacency, unpack_adjacency, iter_stripes

# The unit that marks document boundaries. It is the only member of the class with the same ID.
BOUNDARY_ID = 0

# Initial and maximum number of stripe groups. Groups are updated one at a time and split when their updates conflict.
_TURNS, _MAX_TURNS = 2, 16


class Exchange:
    """Sequential exchange clustering on local copies of the class assignments and class bigram counts."""

    def __init__(self, unit_classes: np.ndarray, pairs: np.ndarray) -> None:
        self.class_of = unit_classes.copy()
        self.pairs = pairs.astype(np.float64)
        self._sizes = self.pairs.sum(axis=1)

    def sweep(self, following: Adjacency, preceding: Adjacency) -> None:
        """Assign each unit in a stripe to its best class, which may be its current one."""
        for unit in np.unique(following.units[following.units != BOUNDARY_ID]).tolist():
            next_counts, self_count = self._context(unit, following)
            prev_counts, _ = self._context(unit, preceding)
            self._add(self.class_of[unit], -next_counts, -prev_counts, -self_count)
            self.class_of[unit] = self._gains(
                next_counts, prev_counts, self_count
            ).argmax()
            self._add(self.class_of[unit], next_counts, prev_counts, self_count)

    def _context(self, unit: int, adjacency: Adjacency) -> tuple[np.ndarray, float]:
        """Return the unit's neighbour counts per class, with self-transitions counted separately."""
        span = slice(*np.searchsorted(adjacency.units, (unit, unit + 1)))
        classes = np.where(
            adjacency.neighbours[span] == unit,
            len(self.pairs),
            self.class_of[adjacency.neighbours[span]],
        )
        totals = np.bincount(classes, adjacency.counts[span], len(self.pairs) + 1)
        return totals[:-1], totals[-1]

    def _add(
        self,
        class_id: int,
        next_counts: np.ndarray,
        prev_counts: np.ndarray,
        self_count: float,
    ) -> None:
        self.pairs[class_id] += next_counts
        self.pairs[:, class_id] += prev_counts
        self.pairs[class_id, class_id] += self_count
        self._sizes[class_id] += next_counts.sum() + self_count

    def _gains(
        self, next_counts: np.ndarray, prev_counts: np.ndarray, self_count: float
    ) -> np.ndarray:
        """Return the log-likelihood gain of adding the unit to each class. Diagonal cells receive all three counts."""
        diagonal = self.pairs.diagonal()
        gains = (
            _x_log_x_delta(
                self.pairs[:, next_counts > 0], next_counts[next_counts > 0]
            ).sum(axis=1)
            + _x_log_x_delta(
                self.pairs[prev_counts > 0], prev_counts[prev_counts > 0, None]
            ).sum(axis=0)
            + _x_log_x_delta(diagonal + next_counts, prev_counts + self_count)
            - _x_log_x_delta(diagonal, prev_counts)
            - 2 * _x_log_x_delta(self._sizes, next_counts.sum() + self_count)
        )
        gains[BOUNDARY_ID] = -np.inf
        return gains


def cluster_units(
    stripes: DataFrame, n_units: int, n_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the exact class bigram counts. The likelihood never decreases between steps.

    Reassignments that improve the likelihood individually can lower it when combined, as when two frequent words move
    to the same class. Such a step is discarded and retried separately on each half of its stripes.
    """
    # There are many short steps, so coalesce to one wave of tasks per step. Each task streams through its stripes.
    stripes = stripes.coalesce(stripes.sparkSession.sparkContext.defaultParallelism)
    unit_classes = np.append(
        BOUNDARY_ID, 1 + np.arange(n_units - 1) % (n_classes - 1)
    ).astype(np.int32)
    pairs = count_class_bigrams(stripes, unit_classes, n_classes)
    pending = [(_TURNS, group) for group in range(_TURNS)] * sweeps
    while pending:
        n_groups, group = pending.pop(0)
        proposed_classes = _run_exchange_step(
            stripes.filter(f"stripe % {n_groups} = {group}"), unit_classes, pairs
        )
        if np.array_equal(proposed_classes, unit_classes):
            continue
        proposed_pairs = count_class_bigrams(stripes, proposed_classes, n_classes)
        if log_likelihood(proposed_pairs) > log_likelihood(pairs):
            unit_classes = proposed_classes
            pairs = proposed_pairs
        elif n_groups < _MAX_TURNS:
            pending[:0] = (2 * n_groups, group), (2 * n_groups, group + n_groups)
    return unit_classes, pairs


def count_class_bigrams(
    stripes: DataFrame, unit_classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Return the matrix of class bigram counts.

    Each unit belongs to one stripe, so the tasks return at most one cell per (unit, class) in total, without a shuffle.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_classes * n_classes)
        for stripe in iter_stripes(batches):
            units, next_units, counts = unpack_adjacency(stripe, "following")
            totals += np.bincount(
                unit_classes[units] * n_classes + unit_classes[next_units],
                counts,
                len(totals),
            )
        yield pa.record_batch(
            {
                "cell": np.flatnonzero(totals),
                "count": totals[totals > 0].astype(np.int64),
            }
        )

    partial_counts = (
        stripes.drop("preceding")
        .mapInArrow(count_partition, "cell bigint, count bigint")
        .toArrow()
    )
    pairs = np.zeros(n_classes * n_classes, np.int64)
    np.add.at(
        pairs, partial_counts["cell"].to_numpy(), partial_counts["count"].to_numpy()
    )
    return pairs.reshape(n_classes, n_classes)


def log_likelihood(pairs: np.ndarray) -> float:
    """Return the class-dependent term of the corpus log-likelihood."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum())


def _run_exchange_step(
    stripes: DataFrame, unit_classes: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    def sweep_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe in iter_stripes(batches):
            exchange = Exchange(unit_classes, pairs)
            exchange.sweep(
                unpack_adjacency(stripe, "following"),
                unpack_adjacency(stripe, "preceding"),
            )
            changed_units = np.flatnonzero(exchange.class_of != unit_classes)
            yield pa.record_batch(
                {"unit": changed_units, "target": exchange.class_of[changed_units]}
            )

    reassignments = stripes.mapInArrow(
        sweep_partition, "unit bigint, target int"
    ).toArrow()
    updated_classes = unit_classes.copy()
    updated_classes[reassignments["unit"].to_numpy()] = reassignments[
        "target"
    ].to_numpy()
    return updated_classes


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | float) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
