"""Near-duplicate detection with MinHash LSH, odd sketch prefiltering and exact Jaccard verification.

1. Compute band keys and an odd sketch for every document. Documents with identical shingle sets become one node.
2. Compare each node that shares a bucket with one *anchor*, the most central node in its buckets. This resolves a
   cluster of near duplicates with one comparison per member, regardless of cluster size.
3. In buckets that still contain nodes not known to be connected, compare all pairs of sketches, tile by tile.
   Full shingle sets are joined only for nodes in candidate pairs, and each tile returns a spanning forest.
4. Compute the connected components of the verified edges to get the duplicate clusters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, first, struct

from landgauge.errors import require_positive
from landgauge.execution import broadcast_if_small, materialize
from landgauge.llm.batches import (
    matrix_to_lists,
    lists_to_matrix,
    map_groups,
    iter_text_slices,
)
from landgauge.llm.components import with_connected_components
from landgauge.llm.sketches import Sketcher, iter_shingle_sets, sketch_distances
from landgauge.llm.tiles import (
    TILE_KEYS,
    choose_anchors,
    assign_to_tiles,
    filter_first_collisions,
    filter_shared_buckets,
    get_tile_pairs,
    join_pair_values,
)
from landgauge.llm.words import sizes_to_offsets
from landgauge.sources.folders import releases_scratch

# A document's weight in a block grows by 1 per this many shingles, which bounds the shingle data held by a tile.
_SHINGLES_PER_WEIGHT = 2048

_IS_MATCHABLE = "n_shingles > 0 AND doc_id IS NOT NULL"
_TILE_GROUP_KEYS = ("bucket", *TILE_KEYS)


@releases_scratch
def find_near_duplicates(
    documents: DataFrame,
    *,
    min_percent: int = 80,
    width: int = 5,
    band_rows: int = 8,
    block_size: int = 384,
) -> DataFrame:
    """Cluster near-duplicate documents.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the cluster) and ``kept`` per document.

    A document's shingle set is its distinct n-grams of ``width`` words, with ASCII letters lowercased. A shorter
    document has one shingle of all its words. Shingles are compared by 64-bit hash. Two documents match if their
    Jaccard similarity is at least ``min_percent`` percent. There are no false positives. The false negative rate is
    about 1e-5 at the threshold and falls steeply above it.

    Null texts and texts without words have no shingles and never match. Rows with a null id never match either.
    Duplicate rows count once. An id with several distinct shingle sets gets one row per set and can match through
    any of them. Only ``doc_id`` and ``text`` are read, and empty input returns no rows.
    """
    require_positive(min_percent=min_percent, width=width, block_size=block_size)
    sketcher = Sketcher(min_percent / 100, band_rows=band_rows)
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    signatures = materialize(_compute_signatures(texts, width, sketcher))
    nodes = materialize(
        signatures.filter(_IS_MATCHABLE)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            *(first(name).alias(name) for name in ("n_shingles", "keys", "sketch")),
        )
    )
    band_keys = nodes.selectExpr(
        "node",
        "explode(keys) AS bucket",
        f"1 + n_shingles div {_SHINGLES_PER_WEIGHT} AS weight",
    )
    bucket_entries = materialize(filter_shared_buckets(band_keys, ["bucket"]))
    anchors = materialize(choose_anchors(bucket_entries, ["bucket"]))
    candidates = texts.toDF("node", "text").join(
        broadcast_if_small(anchors, anchors.count()), "node", "left_semi"
    )
    shingle_sets = materialize(_compute_shingle_sets(candidates, width))
    anchor_edges = materialize(
        _verify_anchor_pairs(anchors, nodes, shingle_sets, sketcher, min_percent)
    )
    members = bucket_entries.join(anchor_edges, "node", "left").withColumn(
        "side", coalesce("anchor", "node")
    )
    tiles = assign_to_tiles(
        members, ["bucket"], nodes.select("node", "keys", "sketch"), block_size
    )
    tile_candidates = map_groups(
        tiles,
        _TILE_GROUP_KEYS,
        partial(_find_tile_candidates, sketcher.max_distance),
        "bucket bigint, row_block bigint, column_block bigint, node bigint, partners array<bigint>",
    )
    tile_edges = map_groups(
        tile_candidates.join(shingle_sets, "node"),
        _TILE_GROUP_KEYS,
        partial(_verify_tile_candidates, min_percent),
        "a bigint, b bigint",
    )
    doc_digests = signatures.select("doc_id", "n_shingles", "digest").distinct()
    components = with_connected_components(
        doc_digests.withColumn("digest", expr(f"if({_IS_MATCHABLE}, digest, NULL)")),
        nodes.selectExpr("digest", "node", "node AS first_id"),
        anchor_edges.toDF("a", "b").union(tile_edges),
        "doc_id",
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


@releases_scratch
def drop_near_duplicates(documents: DataFrame, **settings: int) -> DataFrame:
    """Keep the first document of each cluster found by ``find_near_duplicates``, with its columns unchanged.

    Rows that share an id are deduplicated to the one whose text sorts first. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicates(documents, **settings).filter("NOT kept").select("doc_id")
    )
    deduplicated = (
        documents.filter("doc_id IS NOT NULL")
        .select("doc_id", struct("*").alias("row"))
        .join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")
        .withColumn(
            "copy",
            expr(
                "row_number() OVER (PARTITION BY doc_id ORDER BY row.text NULLS LAST)"
            ),
        )
        .filter("copy = 1")
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def _compute_signatures(texts: DataFrame, width: int, sketcher: Sketcher) -> DataFrame:
    def compute_batch_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                shingle_sets = list(iter_shingle_sets(text_slice, width))
                samples = np.array(
                    [sketcher.sample(shingles) for shingles in shingle_sets]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice],
                        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                        "digest": pa.array(
                            map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                        ),
                        "keys": matrix_to_lists(sketcher.band_keys(samples)),
                        "sketch": matrix_to_lists(sketcher.odd_sketches(samples)),
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, digest binary, keys array<bigint>, sketch array<bigint>"
    return texts.mapInArrow(compute_batch_signatures, schema)


def _compute_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Recompute shingle sets for the few candidates. They are as large as the texts, so storing all is too costly."""

    def compute_batch_shingles(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, text_slice in iter_text_slices(batch["text"]):
                shingle_sets = pa.array(
                    list(iter_shingle_sets(text_slice, width)), pa.list_(pa.int64())
                )
                yield pa.record_batch(
                    {"node": batch["node"][row_slice], "shingles": shingle_sets}
                )

    return texts.mapInArrow(
        compute_batch_shingles, "node bigint, shingles array<bigint>"
    )


def _verify_anchor_pairs(
    anchors: DataFrame,
    nodes: DataFrame,
    shingle_sets: DataFrame,
    sketcher: Sketcher,
    min_percent: int,
) -> DataFrame:
    hamming_distance = "aggregate(zip_with(own, other, (x, y) -> bit_count(x ^ y)), 0, (total, bits) -> total + bits)"
    sketch_pairs = join_pair_values(
        anchors.filter("node != anchor"), nodes.select("node", "sketch")
    )
    candidates = sketch_pairs.filter(
        f"{hamming_distance} <= {sketcher.max_distance}"
    ).select("node", "anchor")
    overlap = expr("bigint(size(array_intersect(own, other)))")
    size_sum = expr("bigint(size(own)) + size(other)")
    verified = join_pair_values(candidates, shingle_sets).filter(
        _meets_jaccard_threshold(overlap, size_sum, min_percent)
    )
    return verified.select("node", "anchor").distinct()


def _find_tile_candidates(
    max_distance: int, tile: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return one row per node in any pair whose sketches are within ``max_distance``.

    Each pair is recorded once, in the ``partners`` list of one of its nodes.
    """
    rows, columns, pair_mask = get_tile_pairs(tile)
    sketches = lists_to_matrix(tile["sketch"])
    left, right = np.nonzero(
        pair_mask
        & (sketch_distances(sketches[rows], sketches[columns]) <= max_distance)
    )
    a, b = filter_first_collisions(
        lists_to_matrix(tile["keys"]),
        tile["bucket"][0].as_py(),
        rows[left],
        columns[right],
    )
    if not len(a):
        return None
    node_indices = np.union1d(a, b)
    offsets = np.append(np.searchsorted(a, node_indices), len(a)).astype(np.int32)
    partners = pa.ListArray.from_arrays(offsets, tile["node"].take(b))
    return (
        tile.select([*_TILE_GROUP_KEYS, "node"])
        .take(node_indices)
        .append_column("partners", partners)
    )


def _verify_tile_candidates(min_percent: int, tile: pa.RecordBatch) -> pa.RecordBatch:
    """Return a spanning forest of the pairs that meet the Jaccard threshold, skipping already connected pairs."""
    nodes = tile["node"].to_numpy()
    shingle_sets = tile["shingles"]
    sizes = shingle_sets.value_lengths().to_numpy().astype(np.int64)
    roots = nodes.copy()
    for index in np.flatnonzero(tile["partners"].value_lengths().to_numpy()):
        needs_comparison = np.isin(nodes, tile["partners"][index].values.to_numpy()) & (
            roots != roots[index]
        )
        if len(partners := np.flatnonzero(needs_comparison)):
            shingles = shingle_sets[index].values.to_numpy()
            partner_shingles = shingle_sets.take(partners).flatten().to_numpy()
            is_shared = (
                shingles.take(np.searchsorted(shingles, partner_shingles), mode="clip")
                == partner_shingles
            )
            overlaps = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[partners])[:-1], dtype=np.int64
            )
            matches = partners[
                _meets_jaccard_threshold(
                    overlaps, sizes[index] + sizes[partners], min_percent
                )
            ]
            roots[np.isin(roots, roots[matches])] = roots[index]
    return pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _meets_jaccard_threshold(overlap, size_sum, min_percent: int):
    """Test exact Jaccard similarity from the intersection size and summed set sizes. Accepts columns or arrays."""
    return (100 + min_percent) * overlap >= min_percent * size_sum
