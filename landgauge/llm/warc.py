"""Read and write web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    expr,
    format_string,
    length,
    lit,
    lpad,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha1,
    transform,
    translate,
    when,
)

from landgauge.execution import broadcast_if_small, join_back, materialize
from landgauge.llm import warc_source
from landgauge.sources.folders import qualified_uri, releases_scratch

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_records(
    spark: SparkSession,
    path: str,
    schema: str = warc_source.SCHEMA,
    where: str = "true",
) -> DataFrame:
    """Read the WARC records matching ``where`` from a file or directory, pushing down header predicates.

    Omit ``payload`` and ``http_headers`` from the schema to read only headers. The result is safe to reuse because a
    generator expression prevents later filters from being pushed down; see the note in ``warc_source``.
    """
    warc_source.register(spark)
    records = spark.read.format("warc").schema(schema).load(qualified_uri(spark, path))
    return records.filter(where).selectExpr("inline(array(struct(*)))")


def write_records(records: DataFrame, path: str, **options: int) -> None:
    """Append WARC files with one record per row to a directory, which must be accessible to all executors."""
    warc_source.register(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(
        qualified_uri(records.sparkSession, path)
    )


@releases_scratch
def page_records(
    pages: DataFrame, *, min_revisit_bytes: int = 0, captured_at: datetime | None = None
) -> DataFrame:
    """Build one WARC record per row from ``page_id``, ``url`` and ``html``. Other columns are ignored.

    The payload is the UTF-8 encoded HTML, or empty if ``html`` is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID becomes a ``response``, and the others become
    ``revisit`` records that refer to it and have no payload. Only digests are shuffled to find duplicates.

    A null URL is written as ``about:blank``, and a page with a null ID is always a response. Duplicate rows produce
    duplicate records, and empty input produces none.
    """
    hashed_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "url", "binary(coalesce(html, '')) AS payload"
    ).withColumn("content", expr("unhex(sha2(payload, 256))"))
    eligible_pages = hashed_pages.filter(
        f"page_id IS NOT NULL AND length(payload) >= {int(min_revisit_bytes)}"
    )
    digests = materialize(eligible_pages.select("page_id", "content"))
    originals = digests.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    revisits = (
        join_back(digests, originals.filter("copies > 1"), ["content"])
        .filter("page_id < original")
        .select("page_id", "content", "original")
        .distinct()
    )
    is_revisit = col("original").isNotNull()
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return hashed_pages.join(
        broadcast_if_small(revisits), ["page_id", "content"], "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(warc_date).alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        concat(lit("sha1:"), sha1_base32(col("payload"))).alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        when(is_revisit, REVISIT_PROFILE).alias("warc_profile"),
        lit("application/http; msgtype=response").alias("content_type"),
        col("page_id").cast("string").alias("page_id"),
        format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
        .cast("binary")
        .alias("http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_page_index(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per archived page.

    The size and base32 SHA-1 digest are computed from the stored payload. A revisit takes both from the referenced
    response, whose page ID is given in ``refers_to``. All three are null if that response is missing.
    """
    header_schema = (
        "record_type string, record_id string, refers_to string, page_id string"
    )
    responses = materialize(
        read_records(
            spark,
            path,
            f"{header_schema}, payload binary",
            where="record_type = 'response'",
        ).select(
            "record_id",
            col("page_id").cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("payload_bytes"),
            sha1_base32(col("payload")).alias("payload_digest"),
        )
    )
    revisits = read_records(
        spark, path, header_schema, where="record_type = 'revisit'"
    ).selectExpr("bigint(page_id) AS page_id", "refers_to AS record_id")
    resolved = join_back(
        revisits,
        responses.distinct().withColumnRenamed("page_id", "original"),
        ["record_id"],
        "left",
    )
    common_cols = ("page_id", "payload_bytes", "payload_digest")
    return responses.selectExpr(
        *common_cols, "'response' AS record_type", "bigint(NULL) AS refers_to"
    ).union(resolved.selectExpr(*common_cols, "'revisit'", "original"))


def sha1_base32(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase base32, as used in WARC. Every ten hex digits map to eight characters."""
    hex_chunks = regexp_extract_all(sha1(data), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")), ""
    )
    return translate(digits, _BASE32_DIGITS, _BASE32_ALPHABET)


def _record_id(page_id_col: str) -> Column:
    """Derive a deterministic UUID from the page ID and content hash.

    This lets a revisit compute its response's record ID and keeps IDs stable across retries.
    """
    digest = md5(concat_ws(" ", col(page_id_col).cast("string"), F.hex("content")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
