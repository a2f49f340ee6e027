"""Queries that run each operator on the tables in a corpus directory with production settings.

Each query returns one compact row per document, page, vector or conversation, with checksums in place of large
operator outputs, so that runs can be audited and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from landgauge.llm import (
    bpe,
    chat,
    class_model,
    classifier,
    packing,
    quality_rules,
    sharding,
    warc,
)
from landgauge.llm.attention import AttentionModel
from landgauge.llm.embedding_duplicates import find_duplicate_vectors
from landgauge.llm.near_duplicates import find_near_duplicates
from landgauge.llm.tables import read_table, table_path, tokenizer_file
from landgauge.sources.folders import releases_scratch, create_scratch_folder

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 0


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens and return each piece's sequence and offset."""
    pieces = pack_for_training(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


@releases_scratch
def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document, using those labelled high quality as the trusted target."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.apply_rules(documents, fit_rules(documents, data_dir)).drop(
        "text"
    )


def balanced_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    shard_count: int = 16,
    files_dir: str | None = None,
) -> DataFrame:
    """Rebalance the documents table into shards of nearly equal byte size and return each row's shard and slot.

    Rewritten files go to ``files_dir``, which defaults to a scratch folder kept for the application's lifetime.
    """
    initial_layout = sharding.build_initial_layout(
        spark, table_path(data_dir, "documents"), shard_count
    )
    capacities = sharding.compute_equal_capacities(initial_layout, shard_count)
    balanced_layout = sharding.reshard(
        spark, initial_layout, capacities, files_dir or create_scratch_folder(spark)
    )
    return sharding.read_shards(spark, balanced_layout).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning checksums of the token ids and decoded text."""
    ranks = bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return bpe.encode_and_decode(
        read_table(spark, data_dir, "documents"), ranks
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at Jaccard similarity >= 85% on 5-word shingles, marking the first per cluster as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), min_percent=85, width=5
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back the page index.

    Archives go to ``files_dir``, which defaults to a scratch folder kept for the application's lifetime.
    """
    output_dir = files_dir or create_scratch_folder(spark)
    warc.write_records(
        warc.page_records(read_table(spark, data_dir, "pages"), min_revisit_bytes=0),
        output_dir,
    )
    return warc.read_page_index(spark, output_dir)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label at cosine similarity >= 0.98, marking the first per cluster as kept."""
    return find_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


@releases_scratch
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with the quality classifier. Labels for one third are held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return classifier.score_documents(
        documents, fit_quality_model(documents, data_dir)
    ).select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "score",
        (col("score") >= classifier.MIN_SCORE).cast("int").alias("predicted"),
    )


@releases_scratch
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a class-based bigram model. One seventh are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = class_model.fit_class_model(documents.filter(~held_out))
    return class_model.score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as one training example per assistant turn."""
    return chat.build_prefix_target_examples(
        read_table(spark, data_dir, "conversations")
    )


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents at the production sequence length and return the pieces with their token ids."""
    tokenizer_path = tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return packing.pack_documents(
        documents, tokenizer_path, end_id=END_OF_DOCUMENT_ID, max_length=SEQUENCE_LENGTH
    )


def fit_rules(documents: DataFrame, data_dir: str) -> list[float]:
    """Fit the log ratios of documents labelled high quality in ``data_dir`` versus all of ``documents``."""
    trusted = read_table(documents.sparkSession, data_dir, "labels").filter(
        "quality = 1"
    )
    return quality_rules.fit_log_ratios(documents, trusted)


def fit_quality_model(documents: DataFrame, data_dir: str) -> AttentionModel:
    """Train the quality classifier on ``documents`` and the labels in ``data_dir``, excluding the held-out third."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return classifier.fit_classifier(documents, labels.filter(~_is_held_out(3, 1)))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
