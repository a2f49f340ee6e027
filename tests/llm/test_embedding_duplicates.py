"""Tests for near-duplicate vector grouping against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from landgauge.llm.embedding_duplicates import (
    MAX_TABLES,
    find_duplicate_vectors,
    choose_lsh_parameters,
)
from landgauge.llm.queries import near_duplicate_vectors
from tests.llm.support import bag, min_component_labels, save_table

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_cosine_duplicates(rows):
    normalized = {
        vec_id: ((label, len(vector)), np.array(vector) / math.hypot(*vector))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and np.isfinite(vector).all()
        and any(vector)
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][0] == normalized[b][0]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if normalized[a][1] @ normalized[b][1] >= 0.98
    ]
    component_ids = min_component_labels([row[0] for row in rows], edges)
    degrees = Counter(node for edge in edges for node in edge)
    return Counter(
        (vec_id, degrees[vec_id], min_id, vec_id == min_id)
        for vec_id, min_id in component_ids.items()
    )


def test_degrees_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(10)
    centroid, duplicate = rng.normal(size=(2, 16))
    max_angle = math.acos(0.98)
    vectors = [
        *((centroid + rng.normal(0, 0.13, 16), i % 7 // 6) for i in range(150)),
        *[(duplicate, 0)] * 100,
        *(
            (duplicate + rng.normal(0, rng.uniform(0.01, 0.16), 16), 0)
            for _ in range(150)
        ),
        *((duplicate * scale, 0) for scale in (1e-200, 1e200, -1)),
        *((duplicate, label) for label in (None, None, 1)),
        *(
            ([math.cos(angle), math.sin(angle)], 2)
            for angle in np.cumsum([0, *[max_angle - 1e-9] * 8, max_angle + 1e-9])
        ),
        *(
            (edge_case, 2)
            for edge_case in [
                None,
                [],
                [0, 0],
                [1, None],
                [1, math.nan],
                [1, math.inf],
                [1, 0, 0],
            ]
            * 2
        ),
        *((vector, 0) for vector in rng.normal(size=(50, 16))),
    ]
    rows = [
        (
            int(vec_id),
            (
                vector
                if vector is None
                else [x if x is None else float(x) for x in vector]
            ),
            label,
        )
        for vec_id, (vector, label) in zip(
            rng.permutation(len(vectors)), vectors, strict=True
        )
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, *rows[::11], (None, duplicate.tolist(), 0)], SCHEMA
    )

    result_df = find_duplicate_vectors(
        embeddings_df.selectExpr("*", "0 AS node", "0 AS keys", "0 AS n_links"),
        block_size=16,
    )

    assert bag(result_df) == brute_force_cosine_duplicates(rows) + Counter(
        [(None, 0, None, True)]
    )


def test_query_handles_float32_and_multiple_vectors_per_id(spark, tmp_path):
    vectors = pa.array(
        [[1, 0], [1, 0.1], [0, 1, 0], [0, 2, 0], [1, 0.5]], pa.list_(pa.float32())
    )
    data_dir = save_table(
        tmp_path, "embeddings", vec_id=[1, 2, 2, 3, 4], embedding=vectors, label=[0] * 5
    )

    rows = sorted(bag(near_duplicate_vectors(spark, data_dir)).elements())

    assert rows == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (2, 1, 2, True),
        (3, 1, 2, False),
        (4, 0, 4, True),
    ]
    assert find_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("count", [0, 10**3, 10**7, 10**12])
def test_lsh_parameters_meet_recall_target_across_dataset_sizes(count):
    num_bits, num_tables = choose_lsh_parameters(count, 0.98, 1e-6)
    assert (
        num_tables <= MAX_TABLES
        and (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables <= 1e-6
    )
