"""Tests for WARC round trips, third-party archives, predicate pushdown and corruption. All data is synthetic."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from landgauge.errors import DataQualityError
from landgauge.llm import warc
from landgauge.llm.queries import archived_pages
from landgauge.llm.warc_format import RecordReader, compress_record
from landgauge.llm.warc_source import SCHEMA, WarcReader
from tests.llm.support import EDGE_CASE_TEXTS, bag, get_executed_plan, prose, save_table

RANDOM_BYTES = random.Random(0).randbytes(200_000)
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    RANDOM_BYTES,
    b"\n",
    b"a" * 10**6,
]


def plain_record(index, block):
    return (
        b"WARC/1.0\r\nWARC-Type: resource\r\nNOTE: no\r\n\t%d\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n"
        % (
            index,
            len(block),
            block,
        )
    )


ARCHIVES = {
    "plain": b"".join(plain_record(*entry) for entry in enumerate(BLOCKS)),
    "one member": gzip.compress(
        b"".join(plain_record(*entry) for entry in enumerate(BLOCKS))
    ),
    "a member each": b"".join(
        gzip.compress(plain_record(*entry)) for entry in enumerate(BLOCKS)
    ),
    "own": b"".join(
        compress_record([("Note", f"no {index}")], block, 3)
        for index, block in enumerate(BLOCKS)
    ),
}


@pytest.mark.parametrize("kind", ARCHIVES)
def test_reads_any_subset_of_blocks(kind):
    for read_mask in range(2 ** len(BLOCKS)):
        reader = RecordReader(io.BytesIO(ARCHIVES[kind]), kind)
        actual = [
            (headers["note"], read_mask >> n & 1 and reader.block())
            for n, headers in enumerate(reader)
        ]
        assert actual == [
            (f"no {n}", read_mask >> n & 1 and block) for n, block in enumerate(BLOCKS)
        ]


@pytest.mark.parametrize("kind", ARCHIVES)
@pytest.mark.parametrize("length", [30, 100_000, -300])
def test_truncated_archive_raises_data_quality_error(kind, length):
    with pytest.raises(DataQualityError, match="damaged"):
        list(RecordReader(io.BytesIO(ARCHIVES[kind][:length]), kind))


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random.Random(1), 100_000),
        "\r\n\r\nHTTP/1.1 200 OK\r\n\r\n",
        *["<p>copy</p>"] * 40,
    ]
    ids = [*range(len(texts) - 3), 10, len(texts) - 4, None]
    urls = [
        None,
        "http://a.example/\r\nWARC-Type: forged",
        *["http://b.example/é"] * (len(texts) - 2),
    ]
    data_dir = save_table(
        tmp_path,
        "pages",
        page_id=ids,
        url=urls,
        html=texts,
        payload=ids,
        content=ids,
        original=ids,
    )

    result = archived_pages(spark, data_dir, files_dir=str(tmp_path / "warc files"))

    pages = [
        (page_id, (text or "").encode())
        for page_id, text in zip(ids, texts, strict=True)
    ]
    expected = Counter()
    for page_id, payload in pages:
        original_id = max(
            other_id
            for other_id, body in pages
            if body == payload and other_id is not None
        )
        dedup_fields = (
            ("response", None)
            if page_id in (original_id, None)
            else ("revisit", original_id)
        )
        expected[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *dedup_fields,
        ] += 1
    assert bag(result) == expected
    content = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "warc files").iterdir()
    )
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: ") == len(pages)
        and content.count(b"<p>copy</p>") == 3
    )
    assert b"\nWARC-Type: forged" not in content


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_strings = pa.array([], pa.string())
    data_dir = save_table(
        tmp_path,
        "pages",
        page_id=pa.array([], pa.int64()),
        url=empty_strings,
        html=empty_strings,
    )
    assert archived_pages(spark, data_dir).collect() == []


def test_predicate_pushdown_follows_sql_semantics_and_skips_filtered_blocks(
    spark, tmp_path
):
    def make_record(record_type, address, block):
        return compress_record(
            [
                ("WARC-Type", record_type),
                *[("WARC-IP-Address", address)] * bool(address),
            ],
            block,
            3,
        )

    # The end of this record's compressed block is overwritten on purpose, so decoding it fails.
    corrupt = make_record("request", "192.0.2.1", RANDOM_BYTES)[:-5000] + bytes(5000)
    valid = [
        make_record("response", address, b"body")
        for address in ("192.0.2.1", "192.0.2.2", "198.51.100.1", None)
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join([corrupt, *valid, corrupt]))

    def read_archive(schema=f"{SCHEMA}, warc_ip_address string", **options):
        return warc.read_records(spark, str(tmp_path), schema, **options)

    filtered = read_archive(
        where="record_type IN ('response', 'revisit') AND NOT warc_ip_address LIKE '198.%'"
    )
    assert filtered.select("warc_ip_address", "payload").collect() == [
        ("192.0.2.1", b"body"),
        ("192.0.2.2", b"body"),
    ]
    assert "Filter " not in get_executed_plan(filtered)
    assert (
        read_archive(
            where="content_length < 5 AND warc_ip_address IS NULL AND length(payload) = 4"
        ).count()
        == 1
    )
    headers = read_archive("record_type string")
    assert (headers.filter("record_type = 'request'").count(), headers.count()) == (
        2,
        6,
    )
    with pytest.raises(PySparkException, match="damaged"):
        read_archive().collect()


def test_partitions_are_balanced_and_skip_uncommitted_files(spark, tmp_path):
    file_sizes = {
        "a.warc": 90,
        "b.warc.gz": 50,
        "c.warc.gz": 40,
        ".hidden.warc.gz": 999,
        "notes.txt": 999,
    }
    for name, size in file_sizes.items():
        (tmp_path / name).write_bytes(bytes(size))

    partitions = WarcReader(
        str(tmp_path), StructType.fromDDL(SCHEMA), partition_bytes=100
    ).partitions()

    file_names = sorted(
        [path.rpartition("/")[2] for path in partition.value]
        for partition in partitions
    )
    assert file_names == [["a.warc"], ["b.warc.gz", "c.warc.gz"]]


def test_files_roll_over_and_failed_write_commits_nothing(spark, tmp_path):
    records = spark.range(6, numPartitions=2).selectExpr(
        "'resource' AS record_type",
        "string(id) AS record_id",
        "'2026-01-01T00:00:00Z' AS date",
    )
    with pytest.raises(Exception, match="needs record_type"):
        warc.write_records(records.replace("5", None), str(tmp_path))
    assert not list(tmp_path.glob("[!.]*"))

    warc.write_records(records, str(tmp_path), file_bytes=1)
    assert len(list(tmp_path.glob("[!.]*"))) == 6
