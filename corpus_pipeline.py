"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All stages except the last preserve the input columns, regardless of their names. Every stage treats
null text as empty, never truncates text, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slot_planner.llm.exact_dedup import drop_exact_duplicates
from slot_planner.llm.near_dedup import drop_near_duplicates
from slot_planner.llm.quality import drop_low_quality
from slot_planner.llm.queries import (
    encode_with_digests,
    read_corpus_table,
    plan_standard_mix,
    fit_standard_quality_model,
)
from slot_planner.scratch import stage_to_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return drop_low_quality(docs, fit_standard_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Uses five-word shingles and a similarity threshold of 0.8. Texts with no words are always kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times to match the target source mix. Null is treated as its own source."""
    return plan_standard_mix(docs).apply(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``packed_ids``.
    """
    return encode_with_digests(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_texts),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = stage_to_parquet(apply_stage(spark, docs, sf_dir), name)
    return docs
