"""Pack tokenised documents into training sequences using bounded-space online best-fit bin packing.

Each task streams through its partition and never reassigns a piece, so no shuffle is needed. It keeps a fixed number
of sequences open and closes the fullest when it needs another (Csirik and Johnson, *Bounded space on-line
bin packing: best is better than first*, Algorithmica 2001). Texts are tokenised in 2 MB slices, and the pieces of
each slice are packed longest first, which greatly reduces unused space at no extra cost.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from landgauge.errors import ParameterError, require_positive
from landgauge.llm.batches import WorkerSingleton, iter_text_slices
from landgauge.llm.token_cache import TOKEN_ID, CachedEncoder

PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "token_ids": pa.binary(),
    }
)

# Number of low bits in a sequence id used for the per-partition counter. The upper bits hold the partition id.
_SEQUENCE_BITS = 33


class OpenBins:
    """Best-fit packer with at most ``max_open`` open bins. Bit ``f`` of a bitset is set if a bin has ``f`` free."""

    def __init__(self, capacity: int, max_open: int, first_number: int = 0) -> None:
        self._capacity, self._limit = capacity, max_open
        self._free_spaces = 0
        self._bins_with: dict[int, list[int]] = {}
        self._open, self._next_number = 0, first_number

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to the fullest bin it fits in, or a new one. Return the bin id and the item's offset."""
        if fit_mask := self._free_spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_number
            self._next_number += 1
        if free_space > size:
            self._put(bin_id, free_space - size)
        if self._open > self._limit:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self._capacity - free_space

    def _put(self, bin_id: int, free_space: int) -> None:
        self._bins_with.setdefault(free_space, []).append(bin_id)
        self._free_spaces |= 1 << free_space
        self._open += 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_with[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._open -= 1
        return bins.pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    max_length: int = 2048,
    open_bins: int = 4096,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece with schema ``PIECES_SCHEMA``.

    Each text is encoded with a byte-level BPE file from the ``tokenizers`` library and ``end_id`` is appended, so a
    null or empty text yields one token. Special token strings are encoded as ordinary text. Only documents longer
    than ``max_length`` are split: the first piece holds the remainder and the rest are full length. ``start`` is the
    piece's token offset in its document, and ``offset`` is its token offset in its sequence.

    Only ``doc_id`` and ``text`` are read. Every row is packed, including duplicates and rows with a null id, and
    empty input returns no rows. Each partition is sorted by ``doc_id`` and text, so task retries are deterministic.
    """
    require_positive(max_length=max_length, open_bins=open_bins)
    encoder = WorkerSingleton(
        documents.sparkSession,
        _load_encoder,
        _load_tokenizer_definition(tokenizer_path),
    )
    end_bytes = np.array([end_id], TOKEN_ID).tobytes()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(
            max_length,
            open_bins,
            first_number=TaskContext.get().partitionId() << _SEQUENCE_BITS,
        )
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"]):
                encoded = (
                    np.frombuffer(ids + end_bytes, TOKEN_ID)
                    for ids in encoder.get().encode(texts).to_pylist()
                )
                pieces = list(
                    _split_into_pieces(
                        batch["doc_id"][row_slice].to_pylist(), encoded, max_length
                    )
                )
                for piece in sorted(pieces, key=lambda piece: -piece["length"]):
                    piece["sequence_id"], piece["offset"] = bins.place(piece["length"])
                yield pa.RecordBatch.from_pylist(pieces, PIECES_SCHEMA)

    sorted_docs = documents.selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    return (
        pieces.groupBy("sequence_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(offset, doc_id, token_ids))) AS pieces"
            )
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, X'', (ids, piece) -> concat(ids, piece.token_ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _split_into_pieces(
    doc_ids: list[int | None], encoded: Iterable[np.ndarray], max_length: int
) -> Iterator[dict]:
    for doc_id, token_ids in zip(doc_ids, encoded, strict=True):
        end_offsets = range(
            len(token_ids) % max_length or max_length, len(token_ids) + 1, max_length
        )
        for index, (start, stop) in enumerate(pairwise([0, *end_offsets])):
            piece = token_ids[start:stop]
            yield {
                "doc_id": doc_id,
                "piece": index,
                "start": start,
                "length": len(piece),
                "token_ids": piece.tobytes(),
            }


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _load_tokenizer_definition(path: str | Path) -> str:
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_custom_tokens = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    if (
        not uses_byte_level_regex
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_custom_tokens
    ):
        raise ParameterError(
            f"{path} must be a plain byte-level BPE, without normaliser, prefix or added words."
        )
    return definition


def _load_encoder(definition: str) -> CachedEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = True
    return CachedEncoder(
        lambda parts: (
            tokenizer.encode(part, add_special_tokens=False).ids for part in parts
        )
    )
