"""Corpus preprocessing pipeline: quality classification, rule filtering, near-deduplication and sequence packing.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage; ``sf_dir`` is the
corpus directory, which contains the labels. All stages except the last preserve their input columns, regardless of
name, and all accept an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landgauge.execution import materialize
from landgauge.llm.classifier import filter_by_score
from landgauge.llm.near_duplicates import drop_near_duplicates
from landgauge.llm.quality_rules import filter_by_rules
from landgauge.llm.queries import fit_quality_model, fit_rules, pack_for_training
from landgauge.llm.tables import read_table
from landgauge.sources.folders import releases_scratch


def classify_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by classifier score, keeping all if none is labelled. Null text is treated as empty."""
    return filter_by_score(docs, fit_quality_model(docs, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts fail; duplicate rows get the same result."""
    return filter_by_rules(docs, fit_rules(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group with at least 80% five-word shingle similarity, and all rows with a null id."""
    return drop_near_duplicates(docs, min_percent=80, width=5)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and sequence position. Null text is treated as empty."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("packing", pack_sequences),
]


@releases_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
