"""Connected components of graphs and rasters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from landgauge.execution import join_back, materialize
from landgauge.operators.tiles import SIDE_OFFSETS, TILE_SIZE, map_tiles, neighbour_rows

# Graphs with at most this many links are labelled in a single task, which takes about a second.
MAX_LINKS_PER_TASK = 250_000


def connected_components(
    links: DataFrame, max_links_per_task: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` is an edge list with columns ``a`` and ``b``; nodes are equal-length arrays of bigints. While the
    graph is too large for one task, each node is contracted into its lowest-hash neighbour. This shrinks both
    chains and hubs by a constant factor per pass (Bögeholz, Brand and Todor, *In-database connected component
    analysis*, ICDE 2020).
    """
    links = _deduplicate_links(links)
    contractions = []
    while links.count() > max_links_per_task:
        contraction = materialize(
            links.selectExpr("explode(array(a, b)) AS node", "array(a, b) AS ends")
            .selectExpr("node", "explode(ends) AS candidate")
            .groupBy("node")
            .agg(
                expr(
                    f"min_by(candidate, xxhash64({len(contractions)}, candidate)) AS target"
                )
            )
        )
        contractions.append(contraction)
        links = _deduplicate_links(
            _remap_nodes(_remap_nodes(links, "a", contraction), "b", contraction)
        )
    labels = links.groupBy().applyInArrow(
        _label_graph, "node array<bigint>, component array<bigint>"
    )
    if not contractions:
        return materialize(labels)
    for contraction in reversed(contractions):
        labels = materialize(
            _remap_nodes(contraction.toDF("node", "component"), "component", labels)
        )
    return _remap_nodes(
        labels, "component", labels.groupBy("component").agg(F.min("node"))
    )


def label_patches(
    pixels: DataFrame,
    by: Sequence[str] = (),
    through_corners: bool = False,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Add ``anchor_px`` and ``anchor_py``, the first pixel in row-major order of each pixel's connected patch.

    Also adds ``open_sides``, the number of the pixel's sides without a neighbour. Patches are labelled
    within tiles first, so only fragments that cross a tile border are added to the graph.
    """
    offsets = SIDE_OFFSETS + (((1, 1), (-1, 1)) if through_corners else ())

    def label_tile(tile: pa.Table) -> dict[str, np.ndarray]:
        neighbours = neighbour_rows(tile, offsets)
        rows, cols = np.nonzero(neighbours > np.arange(len(tile))[:, None])
        anchor_rows = _min_component_labels(len(tile), rows, neighbours[rows, cols])
        return {
            "anchor_px": tile["px"].to_numpy()[anchor_rows],
            "anchor_py": tile["py"].to_numpy()[anchor_rows],
            "open_sides": (neighbours[:, : len(SIDE_OFFSETS)] < 0).sum(axis=1),
        }

    label_schema = "anchor_px bigint, anchor_py bigint, open_sides bigint"
    fragments = materialize(
        map_tiles(pixels, label_tile, label_schema, 1, by, tile_size)
    )
    fragment_key = [*by, "anchor_py", "anchor_px"]
    links = (
        fragments.filter(
            f"pmod(px + 1, {tile_size}) < 2 OR pmod(py + 1, {tile_size}) < 2"
        )
        .groupBy(*by, "px", "py")
        .agg(expr(f"collect_set(array({', '.join(fragment_key)})) AS sharing"))
        .selectExpr("array_min(sharing) AS a", "explode(sharing) AS b")
    )
    merged_anchors = connected_components(links).selectExpr(
        *(f"node[{i}] AS {name}" for i, name in enumerate(fragment_key)),
        "element_at(component, -1) AS merged_px",
        "element_at(component, -2) AS merged_py",
    )
    return (
        fragments.filter("at_home")
        .join(merged_anchors, fragment_key, "left")
        .selectExpr(
            *pixels.columns,
            "coalesce(merged_px, anchor_px) AS anchor_px",
            "coalesce(merged_py, anchor_py) AS anchor_py",
            "open_sides",
        )
    )


def _deduplicate_links(links: DataFrame) -> DataFrame:
    return materialize(
        links.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _remap_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``node_col`` using a two-column mapping. Unmapped nodes are left unchanged."""
    joined = join_back(df, mapping.toDF(node_col, "moved_to"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("moved_to", node_col)).select(
        *df.columns
    )


def _label_graph(links: pa.Table) -> pa.Table:
    endpoints = pa.concat_arrays(
        [links[name].combine_chunks().cast(pa.list_(pa.int64())) for name in "ab"]
    )
    endpoint_matrix = endpoints.flatten().to_numpy().reshape(len(endpoints), -1)
    _, first_indices, node_ids = np.unique(
        endpoint_matrix, axis=0, return_index=True, return_inverse=True
    )
    nodes = endpoints.take(first_indices)
    return pa.table(
        {
            "node": nodes,
            "component": nodes.take(
                _min_component_labels(len(nodes), *node_ids.reshape(2, -1))
            ),
        }
    )


def _min_component_labels(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to ``num_nodes - 1`` with the smallest node in their component, given links from ``a`` to ``b``."""
    labels = np.arange(num_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels
