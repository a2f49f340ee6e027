"""Tests for the BPE transducer against tiktoken and the UTF-8 state machine against Python's decoder."""

import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st

from landgauge.errors import ParameterError
from landgauge.llm.bpe import (
    SPLIT_PATTERN,
    StreamDecoder,
    decode_tokens,
    encode_texts,
    read_ranks,
)
from landgauge.llm.queries import token_round_trip
from landgauge.llm.tables import tokenizer_file
from landgauge.llm.token_cache import CachedEncoder
from landgauge.llm.transducer import MergeTransducer
from landgauge.llm.utf8 import Utf8StateMachine
from tests.llm.support import EDGE_CASE_TEXTS, bag, documents, prose, save_table

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return make_tiktoken_encoding(ranks)


@pytest.mark.parametrize("seed", range(12))
def test_transducer_matches_tiktoken_on_overlapping_merges(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"][: 2 + seed % 2]
    while len(tokens) < 40:
        if (token := rng.choice(tokens) + rng.choice(tokens)) not in tokens and len(
            token
        ) < 8:
            tokens.append(token)
    ranks = BYTE_RANKS | {
        token: 256 + i for i, token in enumerate(tokens) if len(token) > 1
    }
    transducer = MergeTransducer(ranks, max_arcs=50 if seed % 3 else 10**6)
    reference = make_tiktoken_encoding(ranks, ".+")
    for _ in range(150):
        data = b"".join(rng.choices(tokens, k=rng.randint(8, 16)))
        assert transducer.encode(data) == reference.encode_ordinary(data.decode())


def test_transducer_emits_tokens_with_bounded_lookahead(ranks):
    transducer = MergeTransducer(ranks)
    token_lengths = {rank: len(token) for token, rank in ranks.items()}
    word = (
        "".join(filter(str.isalpha, prose(random.Random(2), 800)))
        + "a" * 1001
        + "-" * 1003
    )
    tokens = []
    state = 0
    emitted_bytes = 0
    max_token_length = max(token_lengths.values())
    for bytes_read, byte in enumerate(word.encode(), start=1):
        emitted, state = transducer.feed(bytes([byte]), state)
        tokens += emitted
        emitted_bytes += sum(token_lengths[token] for token in emitted)
        assert bytes_read - emitted_bytes <= 2 * max_token_length
    assert [*tokens, *transducer.held_back(state)] == make_tiktoken_encoding(
        ranks, ".+"
    ).encode_ordinary(word)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ParameterError, match="256 bytes"):
        MergeTransducer({b"a": 0})


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text(" \n\t\r.,'stAé1\u00a0\u2003\x85\x1c漢", max_size=16), max_size=4)
)
@example(texts=["\n\n", "1"])
def test_cached_encoder_matches_uncached_token_ids(library, texts):
    encoder = CachedEncoder(lambda segments: map(library.encode_ordinary, segments))
    encoded = encoder.encode(pa.array(texts, pa.large_binary())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == list(
        map(library.encode_ordinary, texts)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_invalid_utf8_replacement_matches_python_across_chunk_boundaries(chunks):
    state_machine = Utf8StateMachine()
    output = [*map(state_machine.feed, chunks), state_machine.finish()]
    assert "".join(part.decode() for part in output) == b"".join(chunks).decode(
        errors="replace"
    )


def test_stream_decoder_emits_only_complete_characters(ranks, library):
    decoder = StreamDecoder(ranks)
    text = "naïve 漢字 👩‍👩‍👧!"
    parts = [decoder.feed([token]).decode() for token in library.encode_ordinary(text)]
    assert "".join(parts) == text and "" in parts
    assert (
        decoder.feed([ranks[b"\xe6"], 10**9, ranks[b"\xe6"]]) + decoder.finish()
    ).decode() == "\ufffd" * 3


def test_edge_case_documents_round_trip(spark, tmp_path, library):
    rng = random.Random(3)
    chars = [
        chr(code)
        for code in range(0x20, 0x3100)
        if chr(code).isprintable() or chr(code).isspace()
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "one",
        prose(rng, 400_000),
        *("".join(rng.sample(chars, 300)) for _ in range(20)),
    ]
    ids = [3 if text == "one" else i for i, text in enumerate(texts)]

    result_df = token_round_trip(
        spark, save_table(tmp_path, "documents", doc_id=ids, text=texts, token_ids=ids)
    )

    def build_expected_row(doc_id, text):
        tokens = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(tokens),
            hashlib.sha256(tokens).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert sorted(bag(result_df).elements()) == sorted(
        map(build_expected_row, ids, (text or "" for text in texts))
    )


def test_round_trip_adds_or_replaces_columns_and_handles_empty_input(spark):
    ranks = BYTE_RANKS | {
        first + second: 256 + i
        for i, (first, second) in enumerate(pairwise([b"a", b"b", b"c"]))
    }

    def round_trip(texts):
        return decode_tokens(
            encode_texts(documents(spark, texts, "token_ids", "lang"), ranks),
            ranks,
            into="back",
        )

    assert round_trip(["abc"]).collect() == [
        (0, "abc", np.array([256, 99], "<u4").tobytes(), "extra", "abc")
    ]
    assert round_trip([]).collect() == []
