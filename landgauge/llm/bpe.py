"""Byte-level BPE encoding and decoding of text columns, using the merge ranks from a ``.tiktoken`` file.

Both directions work row by row without a shuffle. Only the driver needs the file.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from landgauge.llm.batches import WorkerSingleton, to_byte_buffers, iter_text_slices
from landgauge.llm.token_cache import TOKEN_ID, CachedEncoder
from landgauge.llm.transducer import MergeTransducer
from landgauge.llm.utf8 import REPLACEMENT, Utf8StateMachine

# The standard pre-tokenisation pattern for byte-level BPE. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class StreamDecoder:
    """Incrementally decodes token ids to text, handling characters that span multiple tokens.

    Out-of-vocabulary ids and invalid UTF-8 sequences are replaced with U+FFFD.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [REPLACEMENT] * (max(ranks.values()) + 2)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())
        self._is_whole = np.array(
            [Utf8StateMachine().feed(token) == token for token in tokens]
        )
        self._machine = Utf8StateMachine()

    def feed(self, ids: Sequence[int] | np.ndarray) -> bytes:
        """Consume token ids and return the UTF-8 bytes of the characters they complete."""
        ids = np.minimum(np.asarray(ids, TOKEN_ID), len(self._tokens) - 1)
        data = to_byte_buffers(self._tokens.take(ids))[0].tobytes()
        # Fast path: at a character boundary, tokens that are complete UTF-8 leave the state machine unchanged.
        return (
            data
            if self._machine.between_characters and self._is_whole[ids].all()
            else self._machine.feed(data)
        )

    def finish(self) -> bytes:
        """End the stream and reset the decoder, returning U+FFFD if the last character is incomplete."""
        return self._machine.finish()

    def decode(self, id_lists: pa.LargeBinaryArray) -> pa.StringArray:
        """Decode each value as an independent stream. A truncated token id is also replaced with U+FFFD."""
        texts = []
        for data in id_lists.to_pylist():
            num_ids, trailing_bytes = divmod(len(data), TOKEN_ID.itemsize)
            text = self.feed(np.frombuffer(data, TOKEN_ID, num_ids)) + self.finish()
            texts.append(text + REPLACEMENT if trailing_bytes else text)
        return pa.array(texts, pa.binary()).view(pa.string())


def encode_texts(
    df: DataFrame,
    ranks: dict[bytes, int],
    text_column: str = "text",
    into: str = "token_ids",
) -> DataFrame:
    """Add or replace column ``into`` with the token ids of each full text, packed as little-endian uint32.

    There are no special tokens. Null or empty text produces no ids. Rows are encoded independently, so duplicates
    are preserved and empty input gives empty output. Runtime is linear in text length, even for one very long word.
    """
    encoder = WorkerSingleton(df.sparkSession, _load_encoder, ranks)

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield encoder.get().encode(texts).cast(pa.binary())

    return df.withColumn(into, encode(text_column))


def decode_tokens(
    df: DataFrame,
    ranks: dict[bytes, int],
    ids_column: str = "token_ids",
    into: str = "text",
) -> DataFrame:
    """Add or replace column ``into`` with each row's decoded text. Null or empty ids decode to an empty string.

    Unknown ids, invalid UTF-8 sequences and truncated ids are replaced with U+FFFD.
    """
    decoder = WorkerSingleton(df.sparkSession, StreamDecoder, ranks)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, id_lists in iter_text_slices(batch):
                yield decoder.get().decode(id_lists)

    return df.withColumn(into, decode(ids_column))


def encode_and_decode(
    df: DataFrame, ranks: dict[bytes, int], text_column: str = "text"
) -> DataFrame:
    """Add ``token_ids`` and the text ``decoded`` from them, for round-trip validation during encoding.

    Equivalent to ``encode_texts`` followed by ``decode_tokens``, but uses one Python worker per task instead of two.
    """
    codec = WorkerSingleton(
        df.sparkSession,
        lambda token_ranks: (_load_encoder(token_ranks), StreamDecoder(token_ranks)),
        ranks,
    )

    @arrow_udf("struct<token_ids: binary, decoded: string>")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = codec.get()
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                ids = encoder.encode(texts)
                yield pa.StructArray.from_arrays(
                    [ids.cast(pa.binary()), decoder.decode(ids)],
                    ["token_ids", "decoded"],
                )

    result = round_trip(text_column)
    return df.withColumns({"token_ids": result.token_ids, "decoded": result.decoded})


def _load_encoder(ranks: dict[bytes, int]) -> CachedEncoder:
    transducer = MergeTransducer(ranks)
    split = regex.compile(SPLIT_PATTERN).findall

    def encode(text: str) -> list[int]:
        ids = []
        for piece in map(str.encode, split(text)):
            # By tiktoken convention, a piece in the vocabulary is emitted as one token, even if no merges produce it.
            ids += (ranks[piece],) if piece in ranks else transducer.encode(piece)
        return ids

    return CachedEncoder(lambda parts: map(encode, parts))
