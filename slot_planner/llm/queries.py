"""Corpus jobs with their standard settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``.
Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
from itertools import cycle
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, regexp_extract, sha2

from slot_planner.files import escape_glob
from slot_planner.llm.bpe import BytePairCodec, encode_and_decode
from slot_planner.llm.columns import in_fold, text_or_empty
from slot_planner.llm.embedding_dedup import find_embedding_duplicates
from slot_planner.llm.exact_dedup import mark_exact_duplicates, text_digest
from slot_planner.llm.language_model import fit_class_model, score_texts
from slot_planner.llm.mixing import MixPlan, plan_mix
from slot_planner.llm.near_dedup import SimilarityConfig, near_duplicates
from slot_planner.llm.quality import QualityModel, fit_quality_model, score_quality
from slot_planner.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    RANDOM_KIND,
    scan_secrets,
)
from slot_planner.llm.token_counts import count_tokens, load_sentencepiece_automaton
from slot_planner.llm.url_filter import ALLOW, BLOCK, classify_urls
from slot_planner.operators.joins import lookup_join

BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECE_FILE = "piece_bpe_32k.model"
LANGUAGE_MODEL_HOLDOUT = {"fold": 2, "folds": 7}
QUALITY_HOLDOUT = {"fold": 1, "folds": 3}
SOURCE_WEIGHTS = (3, 1, 2)
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

EXACT_DEDUP_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's text digest and the id retained for its group."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", text_digest().alias("text_sha256")
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a class-based language model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(**LANGUAGE_MODEL_HOLDOUT)
    model = fit_class_model(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates with a word bigram similarity of at least 0.8, and keep the first of each group."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of its token ids and decoded bytes."""
    return encode_with_digests(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("packed_ids")


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with cosine similarity >= 0.98 within each label, and keep the first of each group."""
    return find_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), cosine=0.98, within="label"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples per document, with its source's size and target."""
    mix = plan_standard_mix(read_corpus_table(spark, data_dir, "documents"))
    decisions = mix.decisions().join(
        broadcast(mix.targets), expr("sources[0] <=> source")
    )
    return decisions.selectExpr(
        "doc_id", "size", "source_size", "target", "taken", "size(taken_for) AS copies"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count words and tokens per document, using greedy matching against a 32,000-piece vocabulary."""
    automaton = load_sentencepiece_automaton(
        _vocabulary_file(tokenizer_dir, WORD_PIECE_FILE)
    )
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), automaton)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality with a model trained on two thirds of the labels."""
    scored = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        fit_standard_quality_model(spark, data_dir),
    )
    return scored.select(
        "doc_id", in_fold(**QUALITY_HOLDOUT).alias("held_out"), "score", "predicted"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def format_spans(spans: str) -> Column:
        return expr(
            f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return expr(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(pattern.kind) for pattern in KNOWN_SECRET_PATTERNS),
        sha2(
            format_spans(f"filter(spans, span -> span.kind != '{RANDOM_KIND}')"), 256
        ).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the standard rules, falling back to host reputation.

    Pages are joined to document labels through their ``/<language>/<doc_id>`` path. A page counts as
    bad if its document is labelled as toxic or low quality.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labels = labels.agg(expr("max(greatest(1 - quality, toxic)) AS bad"))
    url_doc_id = regexp_extract(
        text_or_empty("url"), r"://[^/?#]*/[^/?#]*/([0-9]+)", 1
    ).try_cast("long")
    url_labels = lookup_join(
        pages.select("url", url_doc_id.alias("doc_id")), labels, "doc_id"
    )
    return classify_urls(pages, url_labels, URL_RULES)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def fit_standard_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, holding out one third."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~in_fold(**QUALITY_HOLDOUT)
    )
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, cycling source weights 3, 1, 2, with at most two epochs per document."""
    return plan_mix(
        docs,
        lambda sources: dict(zip(sources, cycle(SOURCE_WEIGHTS))),
        share=1.5,
        max_epochs=2,
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each row with the multilingual vocabulary, adding SHA-256 digests of the ids and decoded bytes."""
    codec = BytePairCodec.from_rank_file(_vocabulary_file(tokenizer_dir, BYTE_BPE_FILE))
    digests = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return encode_and_decode(docs, codec).selectExpr(
        "doc_id", "n_tokens", *digests, "packed_ids"
    )


def _vocabulary_file(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "name the folder of the vocabularies, as tokenizer_dir or in TOKENIZER_DIR"
        )
    return Path(directory, filename)
