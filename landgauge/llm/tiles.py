"""Pairwise comparison within hash buckets of any size, using bounded tasks and without materializing pairs.

Each member is first compared with a central *anchor*, which resolves most of a large near-duplicate cluster in linear
time. For the remaining comparisons, each bucket is partitioned into blocks, and a *tile* compares one block with
another or with itself. Most buckets fit in one small tile, while skewed buckets are distributed across executors.
Bucket sizes are never capped.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from landgauge.execution import join_back

TILE_KEYS = ("row_block", "column_block")


def filter_shared_buckets(entries: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Drop singleton buckets and add ``others``, the number of other entries in the same bucket."""
    shared_buckets = (
        entries.groupBy(*bucket_cols)
        .agg(expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    return join_back(entries, shared_buckets, bucket_cols)


def choose_anchors(entries: DataFrame, bucket_cols: Sequence[str]) -> DataFrame:
    """Assign each ``node`` from ``filter_shared_buckets`` an ``anchor``, the most central node in any of its buckets.

    Centrality is the total collision count, since near-duplicates collide with their original more often than with
    each other.
    """
    scored_entries = entries.join(
        entries.groupBy("node").agg(F.sum("others").alias("meetings")), "node"
    )
    bucket_anchors = scored_entries.groupBy(*bucket_cols).agg(
        expr("max(struct(meetings, node)) AS hub")
    )
    return (
        join_back(entries, bucket_anchors, bucket_cols)
        .groupBy("node")
        .agg(expr("max(hub).node AS anchor"))
    )


def join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a two-column lookup table on ``node`` and ``anchor``, adding their values as ``own`` and ``other``."""
    return join_back(
        pairs.join(values.toDF("node", "own"), "node"),
        values.toDF("anchor", "other"),
        ["anchor"],
    )


def assign_to_tiles(
    members: DataFrame, bucket_cols: Sequence[str], payloads: DataFrame, block_size: int
) -> DataFrame:
    """Assign members to tiles so that each pair in a bucket with different sides is compared in exactly one tile.

    ``members`` must contain ``bucket_cols``, ``node``, ``side`` and ``weight``. Each block has a total weight of about
    ``block_size``. Members with the same ``side`` need no comparison, so blocks of a bucket's heaviest side are never
    paired with each other. The cost of a bucket dominated by one side is therefore linear rather than quadratic.

    The result contains ``bucket_cols``, ``TILE_KEYS``, the member's ``block``, ``node`` and ``side``, and the columns
    of ``payloads``.
    """
    block_plans = (
        members.groupBy(*bucket_cols, "side")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(*bucket_cols)
        .agg(expr("sum(weight) AS total"), expr("max(struct(weight, side)) AS main"))
        .filter("main.weight < total")
        .withColumn(
            "main_blocks",
            expr(
                f"if(main.weight < {block_size}, 0, ceil(main.weight / {block_size}))"
            ),
        )
        .selectExpr(
            *bucket_cols,
            "main_blocks",
            "if(main_blocks > 0, main.side, NULL) AS main_side",
            f"ceil((total - if(main_blocks > 0, main.weight, 0)) / {block_size}) AS mixed_blocks",
        )
    )
    block_assignments = join_back(members, block_plans, bucket_cols).selectExpr(
        *bucket_cols,
        "node",
        "side",
        "if(side = main_side, mixed_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), mixed_blocks))"
        " AS block",
        "if(side = main_side, mixed_blocks, mixed_blocks + main_blocks) AS blocks_to_meet",
    )
    return (
        block_assignments.join(payloads, "node")
        .withColumn("other", expr("explode(sequence(0L, blocks_to_meet - 1))"))
        .withColumns(
            {
                "row_block": least("block", "other"),
                "column_block": greatest("block", "other"),
            }
        )
        .drop("blocks_to_meet", "other")
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member indices of a tile's row and column blocks, and a mask selecting each candidate pair once."""
    blocks = tile["block"].to_numpy()
    sides = tile["side"].to_numpy()
    row_block, column_block = (tile[key][0].as_py() for key in TILE_KEYS)
    row_indices = np.flatnonzero(blocks == row_block)
    column_indices = np.flatnonzero(blocks == column_block)
    compare = np.less if row_block == column_block else np.not_equal
    return (
        row_indices,
        column_indices,
        compare(sides[row_indices, None], sides[column_indices]),
    )


def filter_first_collisions(
    keys: np.ndarray, bucket_key: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop a bucket's pairs that already collided in an earlier hash table. ``keys`` has one row per member."""
    for earlier_keys in keys.T[: np.argmax(keys[0] == bucket_key)]:
        if not len(left):
            break
        no_collision = earlier_keys[left] != earlier_keys[right]
        left = left[no_collision]
        right = right[no_collision]
    return left, right


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    A tile's nodes are numbered 0 to ``num_nodes - 1``, and ``src`` and ``dst`` hold the endpoints of its edges.
    """
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
