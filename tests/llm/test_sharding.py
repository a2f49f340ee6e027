"""Tests for min-cost flow against brute-force assignment and for resharding by reading the output files back."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from landgauge.errors import ParameterError
from landgauge.llm import sharding
from landgauge.llm.flow import min_cost_flow
from landgauge.llm.queries import balanced_shards
from tests.llm.support import EDGE_CASE_TEXTS, prose, save_table


@pytest.mark.parametrize("seed", range(30))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    supplies = rng.multinomial(6, [1 / 4] * 4)
    costs = rng.integers(0, 6, (4, 3))
    capacities = rng.multinomial(6 + seed % 3, [1 / 3] * 3)

    flow = min_cost_flow(supplies, capacities, costs)

    assert (
        flow.min() >= 0
        and (flow.sum(axis=1) == supplies).all()
        and (flow.sum(axis=0) <= capacities).all()
    )
    feasible = (
        sinks
        for sinks in product(range(3), repeat=6)
        if (np.bincount(sinks, minlength=3) <= capacities).all()
    )
    assert (flow * costs).sum() == min(
        costs[np.repeat(range(4), supplies), sinks].sum() for sinks in feasible
    )


def test_rejects_insufficient_capacity():
    with pytest.raises(ParameterError, match="cannot hold"):
        min_cost_flow([5], [2, 2], np.ones((1, 2), int))


def test_reshard_moves_only_excess_rows_and_rewrites_only_affected_files(
    spark, tmp_path
):
    data_dir = tmp_path / "with space"
    for start_id, count in ((0, 40), (100, 10), (200, 10)):
        save_table(
            data_dir,
            "documents",
            doc_id=list(range(start_id, start_id + count)),
            text=["123456789"] * count,
        )
    old_layout = sharding.build_initial_layout(
        spark, f"{data_dir}/documents.parquet", 3
    )

    new_layout = sharding.reshard(
        spark,
        old_layout,
        sharding.compute_equal_capacities(old_layout, 4),
        str(tmp_path / "moved [1]"),
    )

    moves = Counter(
        (row.doc_id // 100, row.shard)
        for row in sharding.read_shards(spark, new_layout).collect()
    )
    assert moves == {
        (0, 0): 15,
        (0, 1): 5,
        (0, 2): 5,
        (0, 3): 15,
        (1, 1): 10,
        (2, 2): 10,
    }
    assert set(old_layout.files) & set(new_layout.files) == set(old_layout.files[1:])

    sharding.save_layout(spark, new_layout, str(tmp_path / "layout"))
    assert sharding.load_layout(spark, str(tmp_path / "layout")) == new_layout
    assert set(
        sharding.reshard(spark, new_layout, [150] * 4, str(tmp_path / "unused")).files
    ) == set(new_layout.files)
    assert sharding.reshard(
        spark, new_layout, [450, 150], str(tmp_path / "shrunk")
    ).shard_sizes() == [450, 150]


def test_shards_are_balanced_with_contiguous_slots_for_edge_cases_and_duplicates(
    spark, tmp_path
):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a copy " * 30] * 400,
        *(prose(rng, rng.randint(1, 80)) for _ in range(800)),
    ]
    ids = [None, 7, 7, *range(3, len(texts))]
    conflicting_columns = dict.fromkeys(
        ["shard", "slot", "size", "row", "path", "position", "_metadata"],
        ["extra"] * len(ids),
    )

    rows = balanced_shards(
        spark,
        save_table(
            tmp_path, "documents", doc_id=ids, text=texts, **conflicting_columns
        ),
    ).collect()

    data = [(text or "").encode() for text in texts]
    assert Counter(row[:3] for row in rows) == Counter(
        zip(ids, (len(d) + 1 for d in data), map(zlib.crc32, data))
    )
    shard_slots = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        shard_slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert sorted(shard_slots) == list(range(16)) and all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    assert max(shard_sizes.values()) <= 1.01 * min(shard_sizes.values())


def test_empty_table_produces_empty_shards(spark, tmp_path):
    data_dir = save_table(
        tmp_path,
        "documents",
        doc_id=pa.array([], pa.int64()),
        text=pa.array([], pa.string()),
    )
    assert balanced_shards(spark, data_dir).collect() == []
