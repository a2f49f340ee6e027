"""Incremental maintenance of aggregates over an append-only fact table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from landgauge.sources.store import Commit, StoredTable

_COMMIT_LABEL_PREFIX = "after-"


def apply_pending_commits(
    facts: StoredTable,
    totals: StoredTable,
    compute_updates: Callable[[Commit, Sequence[Commit]], DataFrame],
) -> None:
    """Apply each commit of ``facts`` to ``totals`` exactly once, in order.

    ``compute_updates`` takes a commit and its prior commits, and returns the rows to upsert. Each write is labelled
    with the source commit number, so a later call can resume after a failure between the fact and totals writes.
    Compaction commits add no new data and are skipped, so ``facts`` can be compacted once ``totals`` has caught up.
    """
    last_applied = max(
        (
            int(commit.label.removeprefix(_COMMIT_LABEL_PREFIX))
            for commit in totals.commits()
        ),
        default=0,
    )
    commits = facts.commits()
    for index, commit in enumerate(commits):
        if commit.number > last_applied and commit.kind == "delta":
            totals.append(
                compute_updates(commit, commits[:index]),
                f"{_COMMIT_LABEL_PREFIX}{commit.number}",
            )


def find_totals_commit(fact_commit: Commit, totals: StoredTable) -> Commit | None:
    """Return the commit ``apply_pending_commits`` wrote for ``fact_commit``, or None if pending or compacted."""
    label = f"{_COMMIT_LABEL_PREFIX}{fact_commit.number}"
    return next(
        (
            commit
            for commit in totals.commits()
            if commit.kind == "delta" and commit.label == label
        ),
        None,
    )
