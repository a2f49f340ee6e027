"""Tests for sequence packing against the reference tokenizer and list-based best-fit bin packing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from landgauge.errors import ParameterError
from landgauge.llm.packing import OpenBins, assemble_sequences, pack_documents
from landgauge.llm.queries import packed_pieces
from landgauge.llm.tables import read_table, tokenizer_file
from tests.llm.support import EDGE_CASE_TEXTS, bag, documents, get_executed_plan, prose


@pytest.fixture(scope="module")
def pieces_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    tokenizer.encode_special_tokens = True

    def split_into_pieces(doc_id, text, max_length):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, stop in enumerate(range(len(ids), 0, -max_length)[::-1]):
            start = max(stop - max_length, 0)
            yield doc_id, piece_index, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()

    return split_into_pieces


def assert_gapless(rows, max_length):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= max_length
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bitset_placement_matches_list_based_best_fit(sizes, max_open_bins):
    bins, loads, load_by_bin = OpenBins(20, max_open_bins), [], Counter()
    for size in sizes:
        load = max((load for load in loads if load + size <= 20), default=0)
        if load:
            loads.remove(load)
        loads = sorted(bin_load for bin_load in [*loads, load + size] if bin_load < 20)[
            :max_open_bins
        ]
        bin_id, offset = bins.place(size)
        assert offset == load == load_by_bin[bin_id]
        load_by_bin[bin_id] += size


def test_packs_each_token_exactly_once_for_edge_case_rows(spark, pieces_of):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(rng, 30_000),
        *(prose(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    corpus_df = documents(spark, rows, "piece", "length", "offset").repartition(
        3, "doc_id"
    )

    pieces_df = pack_documents(
        corpus_df,
        tokenizer_file("byte_bpe_50k.json"),
        end_id=0,
        max_length=64,
        open_bins=4,
    )

    actual = pieces_df.collect()
    expected = Counter(piece for row in rows for piece in pieces_of(*row, 64))
    assert Counter((*row[:4], row.token_ids) for row in actual) == expected
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert len(sequences) == assert_gapless(actual, 64)
    for row in actual:
        sequence = sequences[row.sequence_id]
        assert sequence.token_ids[4 * row.offset :].startswith(row.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = list(enumerate(prose(random.Random(size), size) for size in range(30)))
    forward_result, reversed_result, empty_result = (
        bag(
            pack_documents(
                documents(spark, input_rows).coalesce(1),
                tokenizer_file("byte_bpe_50k.json"),
                end_id=0,
            )
        )
        for input_rows in (rows, rows[::-1], [])
    )
    assert forward_result == reversed_result and not empty_result


def test_packs_sample_densely_without_shuffle(spark, small_sample_dir, pieces_of):
    result_df = packed_pieces(spark, small_sample_dir)
    actual = result_df.collect()

    doc_rows = (
        read_table(spark, small_sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for row in doc_rows
        for piece in pieces_of(*row, 2048)
    ]
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert assert_gapless(actual, 2048) <= 2 + sum(row.length for row in actual) / 2048
    assert "Exchange" not in get_executed_plan(result_df)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ParameterError, match="byte-level"):
        pack_documents(
            documents(spark, []), tokenizer_file("word_bpe_49k.json"), end_id=0
        )
