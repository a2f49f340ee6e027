"""The ``warc`` data source: ``spark.read.format("warc").load(path)`` and ``df.write.format("warc")``.

The reader packs whole files into partitions of roughly equal size. Predicates on header columns are pushed down and
evaluated before a record's content block is read. Blocks are skipped for filtered-out records, and for all records if
the schema has neither ``http_headers`` nor ``payload``. Any additional string column in a custom schema maps to the
header of the same name, with underscores replaced by hyphens, so predicates on ``warc_ip_address`` are pushed down too.

Spark 4.1 reuses the filters last pushed into a loaded Python data source for every later scan of that DataFrame. Reload
the path for each predicate, or use ``warc.read_records``, which guards against this.

Paths are opened with ``pyarrow.fs``, which supports local or mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import heapq
import io
import math
import operator
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession, datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landgauge.errors import DataQualityError, ParameterError
from landgauge.llm.warc_format import RecordReader, compress_record, split_http

# Maps column names to the most common standard WARC headers.
HEADER_NAMES = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{column} string" for column in HEADER_NAMES) + (
    ", content_length bigint, headers map<string,string>, http_headers binary, payload binary"
)

_MANDATORY = ("record_type", "record_id", "date")
_BLOCK_COLUMNS = ("http_headers", "payload")
_BATCH_BYTES = 1 << 22
_READ_BUFFER_BYTES = 1 << 20

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
}
_NULL_PREDICATES = {
    datasource.IsNull: lambda value, _: value is None,
    datasource.IsNotNull: lambda value, _: value is not None,
    datasource.EqualNullSafe: lambda value, predicate: value == predicate.value,
}


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable Python data source filter pushdown, which it requires."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(datasource.DataSource):
    """WARC data source. Read option: ``partition_bytes``. Write options: ``file_bytes`` and ``compression_level``."""

    @classmethod
    def name(cls) -> str:
        """Return the short name to pass to ``format``."""
        return "warc"

    def schema(self) -> str:
        """Return the default read schema."""
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        """Create a reader for a single file, or for all ``.warc`` and ``.warc.gz`` files under a directory."""
        return WarcReader(
            self.options["path"],
            schema,
            int(self.options.get("partition_bytes", 32 << 20)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        """Create a writer that appends WARC files to a directory."""
        if overwrite:
            raise ParameterError(
                "Archives are never overwritten. Append, or write to a new folder."
            )
        file_bytes = self.options.get("file_bytes", 256 << 20)
        level = self.options.get("compression_level", 3)
        return WarcWriter(self.options["path"], int(file_bytes), int(level))


class WarcReader(datasource.DataSourceReader):
    """Reads WARC records as rows. Missing headers become null, and a corrupt archive fails the read."""

    def __init__(self, path: str, schema: StructType, partition_bytes: int) -> None:
        self._path = path
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = partition_bytes
        self._conditions: list[datasource.Filter] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        """Push down predicates on individual header columns and return the rest for Spark to evaluate."""
        self._conditions = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[datasource.InputPartition]:
        """Balance partitions by assigning each file, largest first, to the currently smallest partition."""
        files = sorted(
            _list_archives(self._path), key=lambda file: (-file.size, file.path)
        )
        num_partitions = min(
            len(files),
            math.ceil(sum(file.size for file in files) / self._partition_bytes),
        )
        partition_heap = [
            (0, partition_id, []) for partition_id in range(max(num_partitions, 1))
        ]
        for file in files:
            size, partition_id, paths = partition_heap[0]
            paths.append(file.path)
            heapq.heapreplace(partition_heap, (size + file.size, partition_id, paths))
        return [
            datasource.InputPartition(paths)
            for _, _, paths in sorted(partition_heap, reverse=True)
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        """Yield the partition's records that match the pushed filters, in batches of a few megabytes."""
        rows, batch_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + sum(
                map(len, row["headers"].values())
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, paths: list[str]) -> Iterator[dict]:
        file_system, _ = _resolve_filesystem(self._path)
        header_cols = list(filter(_is_header_column, self._schema.names))
        needs_block = any(column in self._schema.names for column in _BLOCK_COLUMNS)
        for path in paths:
            with io.BufferedReader(
                file_system.open_input_file(path), _READ_BUFFER_BYTES
            ) as file:
                for headers in (reader := RecordReader(file, path)):
                    if all(
                        _evaluate_filter(predicate, headers)
                        for predicate in self._conditions
                    ):
                        row = {"headers": headers} | {
                            column: _get_header_value(headers, column)
                            for column in header_cols
                        }
                        if needs_block:
                            parts = split_http(
                                headers.get("content-type"), reader.block()
                            )
                            row.update(zip(_BLOCK_COLUMNS, parts, strict=True))
                        yield row


@dataclass
class WarcCommitMessage(datasource.WriterCommitMessage):
    """Commit message listing the final names of the files written by one task attempt."""

    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one WARC record per row.

    ``http_headers`` and ``payload`` form the content block, and other non-null columns become headers.

    Each task attempt writes its own hidden staging files, which are renamed only after the whole job succeeds. A lost
    executor or speculative task therefore never produces duplicate records.
    """

    def __init__(self, path: str, file_bytes: int, level: int) -> None:
        self._path = path
        self._file_bytes = file_bytes
        self._level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        """Write one task's rows, rolling over to a new file when the current one reaches ``file_bytes``."""
        file_system, output_dir = _resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        attempt_prefix = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        )
        records = map(self._record, _iter_rows(iterator))
        file_names = []
        for first_record in records:
            file_names.append(f"{attempt_prefix}-{len(file_names):03d}.warc.gz")
            with file_system.open_output_stream(
                f"{output_dir}/.{file_names[-1]}", None, _READ_BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        """Rename the staging files of committed task attempts to their final names."""
        file_system, output_dir = _resolve_filesystem(self._path)
        file_system.create_dir(output_dir)
        for file_name in _get_written_files(messages):
            file_system.move(f"{output_dir}/.{file_name}", f"{output_dir}/{file_name}")

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        """Delete the staging files written by this job's completed tasks."""
        file_system, output_dir = _resolve_filesystem(self._path)
        for file_name in _get_written_files(messages):
            file_system.delete_file(f"{output_dir}/.{file_name}")

    def _record(self, row: dict) -> bytes:
        if any(row.get(column) is None for column in _MANDATORY):
            raise DataQualityError(f"Every WARC record needs {', '.join(_MANDATORY)}.")
        column_headers = (
            (_header_name(column), row[column])
            for column in filter(_is_header_column, row)
        )
        header_items = chain(row.get("headers") or (), column_headers)
        headers = {
            name.lower(): (name, value)
            for name, value in header_items
            if value is not None
        }
        headers.pop("content-length", None)
        block = b"".join(row.get(column) or b"" for column in _BLOCK_COLUMNS)
        return compress_record(headers.values(), block, self._level)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _get_written_files(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [file_name for message in messages if message for file_name in message.names]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        (fs.LocalFileSystem(), path)
        if ":/" not in path
        else fs.FileSystem.from_uri(path)
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_filesystem(path)
    if (info := file_system.get_file_info(root)).is_file:
        return [info]
    return [
        file
        for file in file_system.get_file_info(fs.FileSelector(root, recursive=True))
        if file.is_file
        and file.base_name.endswith((".warc", ".warc.gz"))
        and not file.base_name.startswith((".", "_"))
    ]


def _is_header_column(column: str) -> bool:
    return column != "headers" and column not in _BLOCK_COLUMNS


def _header_name(column: str) -> str:
    return HEADER_NAMES.get(column) or column.replace("_", "-").title().replace(
        "Warc-", "WARC-"
    )


def _get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(_header_name(column).lower())
    return int(value) if column == "content_length" else value


def _is_header_filter(predicate: datasource.Filter) -> bool:
    if isinstance(predicate, datasource.Not):
        return _is_header_filter(predicate.child)
    is_supported = (
        type(predicate) in _COMPARISONS or type(predicate) in _NULL_PREDICATES
    )
    return (
        is_supported
        and len(predicate.attribute) == 1
        and _is_header_column(predicate.attribute[0])
    )


def _evaluate_filter(
    predicate: datasource.Filter, headers: dict[str, str]
) -> bool | None:
    """Evaluate a pushed-down predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, datasource.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, predicate.attribute[0])
    if type(predicate) in _NULL_PREDICATES:
        return _NULL_PREDICATES[type(predicate)](value, predicate)
    return (
        None
        if value is None or predicate.value is None
        else _COMPARISONS[type(predicate)](value, predicate.value)
    )
