"""Reshard a corpus of Parquet files with minimal data movement.

A layout lists the files in each shard. Given the current sizes and new capacities, a minimum-cost flow determines how
many bytes each source shard sends to each target shard. Transfers use whole files where they fit and blocks of rows
otherwise. Only files with rows that move are rewritten, without a shuffle; the new layout references all other files
in place. Existing files are never modified, so the old layout remains readable.

A document's size is the UTF-8 byte length of its text plus 1, so a null or empty text has size 1.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct
from pyspark.sql.types import StructType

from landgauge.errors import ParameterError, require_positive
from landgauge.execution import broadcast_if_small
from landgauge.llm.flow import min_cost_flow
from landgauge.sources.folders import escape_globs

ROW_SIZE_EXPR = "bigint(coalesce(octet_length(row.text), 0)) + 1"

_MANIFEST_SCHEMA = pa.schema(
    {"shard": pa.int32(), "path": pa.string(), "rows": pa.int64(), "size": pa.int64()}
)
_ADDED_COLUMNS = ("shard", "slot", "size")


class ShardFile(NamedTuple):
    """A file in a shard, with its row count and total document size."""

    shard: int
    path: str
    rows: int
    size: int


@dataclass(frozen=True)
class ShardLayout:
    """The schema of a corpus and the files in its shards. Like any file listing, it holds one entry per file."""

    schema: StructType
    files: tuple[ShardFile, ...]

    def shard_sizes(self) -> list[int]:
        """Return the size of each shard, up to the last non-empty one."""
        sizes = [0] * (max((file.shard for file in self.files), default=-1) + 1)
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes


def build_initial_layout(
    spark: SparkSession, path: str, shard_count: int
) -> ShardLayout:
    """Build a layout by assigning a plain Parquet table's files to shards round-robin. Some shards may be empty."""
    require_positive(shard_count=shard_count)
    source_schema = spark.read.option("recursiveFileLookup", True).parquet(path).schema
    schema = StructType(
        [field for field in source_schema if field.name.lower() not in _ADDED_COLUMNS]
    )
    file_stats = _measure_files(_scan(spark, schema, [path]))
    return ShardLayout(
        schema,
        tuple(
            ShardFile(index % shard_count, *file)
            for index, file in enumerate(file_stats)
        ),
    )


def compute_equal_capacities(layout: ShardLayout, shard_count: int) -> list[int]:
    """Return shard capacities that sum to the corpus size and differ by at most one byte."""
    require_positive(shard_count=shard_count)
    base_capacity, remainder = divmod(sum(layout.shard_sizes()), shard_count)
    return [base_capacity + (shard < remainder) for shard in range(shard_count)]


def plan_transfers(
    layout: ShardLayout, capacities: Sequence[int], costs: np.ndarray | None = None
) -> np.ndarray:
    """Return the number of bytes to transfer from each source shard to each target shard.

    By default, a byte costs 1 to move and 0 to keep in its shard.
    """
    sizes = layout.shard_sizes()
    if costs is None:
        costs = 1 - np.eye(len(sizes), len(capacities), dtype=np.int64)
    if costs.shape != (len(sizes), len(capacities)) or min(capacities, default=-1) < 0:
        raise ParameterError(
            "Give a capacity of at least 0 per new shard, and a cost per old and new shard."
        )
    return min_cost_flow(sizes, capacities, costs)


def reshard(
    spark: SparkSession,
    layout: ShardLayout,
    capacities: Sequence[int],
    output_dir: str,
    *,
    costs: np.ndarray | None = None,
    blocks_per_file: int = 1024,
) -> ShardLayout:
    """Reshard to ``capacities`` at minimum cost and return the new layout. Rewritten files go to ``output_dir``.

    When a file must be split, its rows are assigned round-robin to ``blocks_per_file`` blocks regardless of content,
    so neither a hot source nor many duplicate texts cause skew. Any excess over a shard's capacity is less than one
    block per contributing source shard. All rows are preserved, including nulls and duplicates, and an empty corpus
    returns an empty layout.
    """
    require_positive(blocks_per_file=blocks_per_file)
    quotas = plan_transfers(layout, capacities, costs)
    destinations: dict[str, list[int]] = {}
    unchanged_files, files_to_split = [], []
    for file in sorted(layout.files, key=lambda file: (-file.size, file.path)):
        remaining_quotas = quotas[file.shard]
        if (
            file.shard < len(remaining_quotas)
            and file.size <= remaining_quotas[file.shard]
        ):
            remaining_quotas[file.shard] -= file.size
            unchanged_files.append(file)
        elif file.size <= remaining_quotas.max():
            destinations[file.path] = [_allocate_to_shard(remaining_quotas, file.size)]
        else:
            files_to_split.append(file)
    block_sizes = _measure_blocks(
        _scan_files(spark, layout.schema, (file.path for file in files_to_split)),
        blocks_per_file,
    )
    for file in files_to_split:
        target_shards = [file.shard] * blocks_per_file
        for size, block in sorted(block_sizes[file.path], reverse=True):
            target_shards[block] = _allocate_to_shard(quotas[file.shard], size)
        if set(target_shards) == {file.shard}:
            unchanged_files.append(file)
        else:
            destinations[file.path] = target_shards
    return ShardLayout(
        layout.schema,
        tuple(
            sorted(unchanged_files)
            + _rewrite_files(spark, layout.schema, destinations, output_dir)
        ),
    )


def read_shards(spark: SparkSession, layout: ShardLayout) -> DataFrame:
    """Read all documents and add ``size``, ``shard`` and ``slot``. Source columns with those names are ignored.

    ``slot`` is the zero-based row index within a shard. It follows the layout's file order, so no sort is needed.
    """
    next_slot: dict[int, int] = defaultdict(int)
    first_slots = []
    for file in layout.files:
        first_slots.append(next_slot[file.shard])
        next_slot[file.shard] += file.rows
    manifest = (
        _build_manifest(layout)
        .select(["path", "shard"])
        .append_column("first_slot", pa.array(first_slots, pa.int64()))
    )
    return (
        _scan_files(spark, layout.schema, (file.path for file in layout.files))
        .join(
            broadcast_if_small(spark.createDataFrame(manifest), len(manifest)), "path"
        )
        .selectExpr(
            "row.*",
            f"{ROW_SIZE_EXPR} AS size",
            "shard",
            "first_slot + position AS slot",
        )
    )


def save_layout(spark: SparkSession, layout: ShardLayout, path: str) -> None:
    """Write the layout as a Parquet manifest to ``path``, which must not already exist."""
    manifest = _build_manifest(layout).append_column(
        "position", pa.array(range(len(layout.files)), pa.int64())
    )
    spark.createDataFrame(manifest).withMetadata(
        "path", {"columns": layout.schema.json()}
    ).write.parquet(path)


def load_layout(spark: SparkSession, path: str) -> ShardLayout:
    """Load a layout written by ``save_layout``."""
    manifest = spark.read.parquet(path)
    schema = StructType.fromJson(
        json.loads(manifest.schema["path"].metadata["columns"])
    )
    return ShardLayout(
        schema,
        tuple(
            ShardFile(*row)
            for row in manifest.orderBy("position").drop("position").collect()
        ),
    )


def _allocate_to_shard(quotas: np.ndarray, size: int) -> int:
    """Deduct ``size`` from the largest remaining quota in place and return its shard."""
    shard = int(quotas.argmax())
    quotas[shard] -= size
    return shard


def _rewrite_files(
    spark: SparkSession,
    schema: StructType,
    destinations: dict[str, list[int]],
    output_dir: str,
) -> list[ShardFile]:
    if not destinations:
        return []
    transfer_dir = f"{output_dir.rstrip('/')}/transfer-{uuid.uuid4().hex}"
    plan = pa.table(
        {
            "path": list(destinations),
            "shards": pa.array(list(destinations.values()), pa.list_(pa.int32())),
        }
    )
    (
        _scan_files(spark, schema, destinations)
        .join(
            broadcast_if_small(
                spark.createDataFrame(plan), sum(map(len, destinations.values()))
            ),
            "path",
        )
        .selectExpr("row.*", "shards[int(position % size(shards))] AS shard")
        .write.partitionBy("shard")
        .parquet(transfer_dir)
    )
    file_stats = _measure_files(_scan(spark, schema, [escape_globs(transfer_dir)]))
    return [
        ShardFile(int(re.search(r"/shard=(\d+)/[^/]+$", file[0])[1]), *file)
        for file in file_stats
    ]


def _measure_files(df: DataFrame) -> list[tuple[str, int, int]]:
    return sorted(
        map(
            tuple,
            df.groupBy("path").agg(count("*"), expr(f"sum({ROW_SIZE_EXPR})")).collect(),
        )
    )


def _measure_blocks(
    df: DataFrame, blocks_per_file: int
) -> dict[str, list[tuple[int, int]]]:
    """Collect the ``(size, block)`` pairs of each file.

    There are fewer split files than transfers, so the result size is bounded by the shard count.
    """
    block_sizes = defaultdict(list)
    totals = df.groupBy("path", col("position") % blocks_per_file).agg(
        expr(f"sum({ROW_SIZE_EXPR})")
    )
    for path, block, size in totals.collect():
        block_sizes[path].append((size, block))
    return block_sizes


def _scan_files(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> DataFrame:
    return _scan(spark, schema, [escape_globs(unquote(uri)) for uri in uris])


def _scan(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    """Read records with their file ``path`` and ``position``, nesting the data in ``row`` to avoid name collisions."""
    df = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        metadata.file_path.alias("path"),
        metadata.row_index.alias("position"),
    )


def _build_manifest(layout: ShardLayout) -> pa.Table:
    return pa.Table.from_pylist(
        [file._asdict() for file in layout.files], _MANIFEST_SCHEMA
    )
