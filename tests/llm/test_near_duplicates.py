"""Tests for near-duplicate document grouping against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from landgauge.llm.components import connected_components
from landgauge.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from landgauge.llm.queries import near_duplicate_documents
from landgauge.llm.sketches import Sketcher, sketch_distances
from landgauge.llm.tables import read_table
from landgauge.llm.tiles import assign_to_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    bag,
    documents,
    min_component_labels,
    prose,
    words_of,
)


def brute_force_near_duplicates(rows, min_percent):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= min_percent * len(shingles[a] | shingles[b])
    ]
    component_ids = min_component_labels(shingles, edges)
    return Counter(
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in shingles
    )


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randint(0, 2)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("min_percent", "at", "under"),
    [(85, (21, 24), (88, 103)), (80, (20, 24), (83, 103))],
)
def test_groups_match_brute_force_for_chains_threshold_cases_and_large_clusters(
    spark, setting, min_percent, at, under
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    rng = random.Random(7)
    base_text = prose(rng, 130)
    long_text = prose(rng, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("ONE", "one two", "One\n\tTWO ", "É", "é"),
        *(make_numbered_words("at", 0, num_words) for num_words in at),
        *(make_numbered_words("under", 0, num_words) for num_words in under),
        *(make_numbered_words("chain", 7 * step, 7 * step + 100) for step in range(12)),
        *(
            long_text,
            apply_random_edits(rng, long_text, 250),
            apply_random_edits(rng, long_text, 500),
        ),
        *(apply_random_edits(rng, base_text, rng.randint(1, 3)) for _ in range(120)),
        *[prose(rng, 40)] * 100,
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))
    corpus_df = documents(spark, rows + rows[::9], "node", "digest", "kept")

    result_df = find_near_duplicates(corpus_df, min_percent=min_percent, block_size=16)

    expected = brute_force_near_duplicates(rows, min_percent)
    assert bag(result_df) == expected
    retained_by_prefix = Counter(
        (text or "")[:2]
        for (_, text), row in zip(rows, expected, strict=True)
        if row[-1]
    )
    assert (
        retained_by_prefix["at"],
        retained_by_prefix["un"],
        retained_by_prefix["ch"],
    ) == (1, 2, 1)


def test_sample_groups_match_brute_force(spark, small_sample_dir):
    rows = (
        read_table(spark, small_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert bag(
        near_duplicate_documents(spark, small_sample_dir)
    ) == brute_force_near_duplicates(rows, 85)


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    text_a = make_numbered_words("a", 0, 60)
    text_b = make_numbered_words("b", 0, 60)
    rows = [
        (1, text_a),
        (1, text_a),
        (2, f"{text_a} more"),
        (2, text_b),
        (3, f"{text_b} more"),
        (None, text_a),
        (4, None),
    ]

    deduplicated_df = drop_near_duplicates(documents(spark, rows, "row", "copy"))

    assert bag(deduplicated_df) == Counter(
        (*row, "extra", "extra") for row in [(1, text_a), (None, text_a), (4, None)]
    )
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("similarity", "standard_error"),
    [(0.6, 0.034), (0.85, 0.018), (0.95, 0.010), (1.0, 0.0)],
)
def test_odd_sketches_estimate_similarity_without_false_negatives(
    similarity, standard_error
):
    sketcher = Sketcher(0.85)
    rng = np.random.default_rng(8)
    num_exclusive = round(200 * (1 - similarity) / 2)
    unions = rng.integers(0, 2**63, (300, 200))
    left, right = (
        sketcher.odd_sketches(
            np.array([sketcher.sample(shingles) for shingles in shingle_sets])
        )
        for shingle_sets in (
            unions[:, num_exclusive:],
            unions[:, : 200 - num_exclusive],
        )
    )

    distances = sketch_distances(left, right).diagonal()

    estimates = sketcher.similarity(distances)
    assert estimates.mean() == pytest.approx(similarity, abs=0.005)
    assert estimates.std() == pytest.approx(standard_error, rel=0.15)
    assert (distances <= sketcher.max_distance).mean() == (similarity >= 0.85)


def test_tiling_cost_is_linear_for_mostly_connected_bucket(spark):
    members_df = spark.range(3000).selectExpr(
        "0L AS bucket", "id AS node", "if(id < 5, id, 5) AS side", "1L AS weight"
    )

    tiles_df = assign_to_tiles(
        members_df, ["bucket"], members_df.select("node"), block_size=50
    )

    tile_sizes = [
        row["count"]
        for row in tiles_df.groupBy("row_block", "column_block").count().collect()
    ]
    assert sum(tile_sizes) == 2995 + 5 * 61 and max(tile_sizes) < 100


def test_connected_components_handles_chains_hubs_nulls_and_self_loops(spark):
    chain = random.Random(9).sample(range(100), 60)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(200, 900)),
        (2000, 2001),
        (2001, 2000),
    ]

    components_df = connected_components(
        spark.createDataFrame([*edges, (None, 1), (5000, 5000)], "a bigint, b bigint")
    )

    roots = dict(components_df.collect())
    min_node_by_root = {
        root: node for node, root in sorted(roots.items(), reverse=True)
    }
    expected = min_component_labels({node for edge in edges for node in edge}, edges)
    assert {node: min_node_by_root[root] for node, root in roots.items()} == expected
