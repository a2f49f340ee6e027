"""Find near-duplicate vectors using random-hyperplane LSH, exact cosine similarity and distributed connected components.

A random hyperplane separates two vectors with probability angle / pi (Charikar, *Similarity estimation techniques from
rounding algorithms*, STOC 2002). Each hash table keys a vector by its signs against several hyperplanes. Vectors that
share a key are compared exactly, one tile at a time, and each pair is counted only in the first table where it
collides. Tiles return edge counts and a spanning forest rather than all matching pairs.

Dense clusters have linear cost. Identical vectors are deduplicated into one node. By the triangle inequality, vectors
within half the threshold angle of a common anchor form a clique, so their edges are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    first,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from landgauge.errors import ParameterError, require_positive
from landgauge.execution import join_back, materialize
from landgauge.functions.expressions import is_finite
from landgauge.llm.batches import matrix_to_lists, lists_to_matrix, map_groups
from landgauge.llm.components import with_connected_components
from landgauge.llm.sketches import required_hash_tables
from landgauge.llm.tiles import (
    TILE_KEYS,
    choose_anchors,
    assign_to_tiles,
    filter_first_collisions,
    filter_shared_buckets,
    find_component_roots,
    get_tile_pairs,
    join_pair_values,
)
from landgauge.sources.folders import releases_scratch

MAX_TABLES = 128

# Each LSH key stores its table index in the high bits, above the sign bits.
_MAX_SIGN_BITS = 48
_VECTORS_PER_BATCH = 2048
_BUCKET_KEYS = ("label", "dimensions", "bucket")


@releases_scratch
def find_duplicate_vectors(
    embeddings: DataFrame,
    *,
    min_cosine: float = 0.98,
    miss: float = 1e-6,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the component's minimum ID) and ``kept`` for each vector.

    Two ``embedding`` values match if they have the same ``label`` and dimension and a double-precision cosine
    similarity of at least ``min_cosine``. ``n_links`` counts direct matches with other vectors, including exact
    duplicates. There are no false positives, and the false-negative probability for a pair exactly at the threshold is
    at most ``miss``, regardless of input size.

    A row never matches if its ID or label is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Duplicate rows count once. An ID with several distinct vectors gets one row per vector, each
    matched independently. Other columns are ignored, and empty input returns no rows.
    """
    require_positive(block_size=block_size)
    if not 0 < min_cosine < 1 or not 0 < miss < 1:
        raise ParameterError("min_cosine and miss must lie between 0 and 1.")
    hashed = materialize(_with_digest(embeddings))
    distinct_rows = materialize(hashed.select("vec_id", "digest", "variant").distinct())
    nodes = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first_id"),
            *(first(name).alias(name) for name in ("label", "embedding")),
        )
        .join(distinct_rows.groupBy("digest").agg(count("*").alias("copies")), "digest")
        .withColumn(
            "keys",
            _compute_lsh_keys(
                *choose_lsh_parameters(distinct_rows.count(), min_cosine, miss)
            ),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    lsh_keys = nodes.selectExpr(
        "label", "size(embedding) AS dimensions", "explode(keys) AS bucket", "node"
    )
    candidates = materialize(filter_shared_buckets(lsh_keys, _BUCKET_KEYS))
    cliques = materialize(
        join_pair_values(
            choose_anchors(candidates, _BUCKET_KEYS), nodes.select("node", "embedding")
        ).select(
            "node",
            when(_is_within_half_angle(min_cosine), col("anchor"))
            .otherwise(col("node"))
            .alias("side"),
        )
    )
    members = candidates.join(cliques, "node").withColumn("weight", lit(1))
    matches = materialize(
        map_groups(
            assign_to_tiles(
                members,
                _BUCKET_KEYS,
                nodes.select("node", "embedding", "keys", "copies"),
                block_size,
            ),
            (*_BUCKET_KEYS, *TILE_KEYS),
            partial(_compare_tile, min_cosine),
            "node bigint, root bigint, links bigint",
        )
    )
    clique_sizes = (
        cliques.join(nodes, "node")
        .groupBy("side")
        .agg(F.sum("copies").alias("on_side"))
    )
    representatives = materialize(
        nodes.join(join_back(cliques, clique_sizes, ["side"]), "node", "left")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("across")), "node", "left"
        )
        .selectExpr(
            "digest",
            "node",
            "first_id",
            "coalesce(on_side, copies) - 1 + coalesce(across, 0) AS n_links",
        )
    )
    grouped = with_connected_components(
        distinct_rows,
        representatives,
        cliques.toDF("a", "b").union(matches.drop("links")),
        "vec_id",
    )
    return grouped.selectExpr(
        "vec_id", "coalesce(n_links, 0) AS n_links", "component_id", "kept"
    )


def choose_lsh_parameters(
    n_vectors: int, min_cosine: float, miss: float
) -> tuple[int, int]:
    """Return sign bits per table and the table count. Larger inputs use longer keys and more tables to keep recall."""
    collision_prob = 1 - math.acos(min_cosine) / math.pi
    n_bits = min(n_vectors.bit_length() + 3, _MAX_SIGN_BITS)
    while (
        n_bits > 1 and required_hash_tables(collision_prob**n_bits, miss) > MAX_TABLES
    ):
        n_bits -= 1
    return n_bits, required_hash_tables(collision_prob**n_bits, miss)


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit ``digest`` of the label and vector (null for invalid rows) and a ``variant`` hash."""

    @arrow_udf("binary")
    def compute_digest(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        digests = (
            (
                xxhash.xxh3_128_digest(vector.values.to_numpy(), label % (1 << 64))
                if vector.is_valid
                else None
            )
            for label, vector in zip(labels.to_pylist(), vectors, strict=True)
        )
        return pa.array(digests, pa.binary())

    is_valid = f"forall(embedding, x -> x IS NOT NULL AND {is_finite('x')}) AND exists(embedding, x -> x != 0)"
    return embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "xxhash64(label, embedding) AS variant",
        f"if(vec_id IS NOT NULL AND label IS NOT NULL AND {is_valid}, embedding, NULL) AS embedding",
    ).withColumn("digest", compute_digest(xxhash64("label"), "embedding"))


def _compute_lsh_keys(n_bits: int, n_tables: int) -> Column:
    bit_weights = 1 << np.arange(n_bits, dtype=np.int64)
    table_prefixes = np.arange(n_tables, dtype=np.int64) << _MAX_SIGN_BITS

    @arrow_udf("array<bigint>")
    def hash_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hyperplanes: dict[int, np.ndarray] = {}
        for vectors in _iter_vector_batches(batches):
            dims = vectors.value_lengths().to_numpy()
            keys = np.empty((len(vectors), n_tables), np.int64)
            for dim in np.unique(dims).tolist():
                if dim not in hyperplanes:
                    hyperplanes = {
                        dim: np.random.default_rng(dim).standard_normal(
                            (dim, n_tables * n_bits)
                        )
                    }
                signs = (
                    _normalise_rows(vectors.filter(dims == dim)) @ hyperplanes[dim] > 0
                )
                keys[dims == dim] = (
                    signs.reshape(-1, n_tables, n_bits) @ bit_weights | table_prefixes
                )
            yield matrix_to_lists(keys)

    return hash_vectors("embedding")


def _is_within_half_angle(min_cosine: float) -> Column:
    """Check if ``own`` is within half the threshold angle of ``other``, with a margin well above rounding error."""
    threshold = math.cos(math.acos(min_cosine) / 2) + 1e-9

    @arrow_udf("boolean")
    def meets_threshold(vectors: pa.Array, anchors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        cosines = np.empty(len(vectors))
        for mask in dims == np.unique(dims)[:, None]:
            cosines[mask] = (
                _normalise_rows(vectors.filter(mask))
                * _normalise_rows(anchors.filter(mask))
            ).sum(axis=1)
        return pa.array(cosines >= threshold)

    return meets_threshold("own", "other")


def _iter_vector_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BATCH):
            yield batch.slice(start, _VECTORS_PER_BATCH)


def _normalise_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalise each vector, first scaling by its largest absolute value to avoid overflow and underflow."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compare_tile(min_cosine: float, tile: pa.RecordBatch) -> pa.RecordBatch | None:
    rows, columns, candidate_mask = get_tile_pairs(tile)
    unit_vectors = _normalise_rows(tile["embedding"])
    left, right = np.nonzero(
        candidate_mask & (unit_vectors[rows] @ unit_vectors[columns].T >= min_cosine)
    )
    a, b = filter_first_collisions(
        lists_to_matrix(tile["keys"]),
        tile["bucket"][0].as_py(),
        rows[left],
        columns[right],
    )
    if not len(a):
        return None
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    roots = nodes[find_component_roots(len(nodes), a, b)]
    return pa.record_batch(
        {
            "node": nodes[degrees > 0],
            "root": roots[degrees > 0],
            "links": degrees[degrees > 0],
        }
    )
