"""Score texts with a class-based bigram model: P(word | previous) = P(class | previous class) P(word | class).

Every training word is counted and has its own emission probability. The vocabulary grows with the
corpus, so it stays in a DataFrame: tasks hold only the most frequent words in memory and look up the
rest with a join. This also keeps common training words from becoming hot keys in that join.

Classes are assigned to *units*. Every word that meets a minimum count is its own unit, with no limit
on their number. Rarer words share a unit by suffix, so even out-of-vocabulary words have a class.
Classes are initialized by clustering a small set of the most frequent words and the suffixes. Exchange
clustering then refines all units using their bigram counts, which stay in a DataFrame (see ``contexts``).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    log10,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from slot_planner.arguments import require_columns, require_integer
from slot_planner.llm.batches import (
    TokenizedTexts,
    chunks,
    map_column,
    lookup_indices,
    reduce_segments,
    configure_arrow_batch_size,
)
from slot_planner.llm.columns import text_or_empty
from slot_planner.llm.contexts import (
    PACKED_SCHEMA,
    BlockLayout,
    merge_partial_counts,
    count_class_pairs,
    refine_classes,
)
from slot_planner.llm.exchange import BOUNDARY, fit_exchange_classes
from slot_planner.llm.spots import (
    get_bigram_corrections,
    collect_occurrences,
    find_word_occurrences,
)
from slot_planner.operators.numbering import with_row_index
from slot_planner.scratch import stage_to_parquet, workspace

SUFFIX_BYTES = 3
MAX_UNHASHED_WORD_BYTES = 64
CHUNKS_PER_COUNT = 8
SEED_WORDS = 1280
# Subtracted from each word's count. Each class redistributes it evenly over its words and as many unknown words.
DISCOUNT = 0.75

PARTIAL_SUMS_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
TERMS_SCHEMA = (
    f"word binary, times long, spots binary, own struct<{PARTIAL_SUMS_SCHEMA}>"
)


@dataclass(frozen=True)
class UnitIndex:
    """Assigns unit ids in order: the boundary, one shared by all rare suffixes, ``endings``, then ``words``."""

    words: pa.Array
    endings: pa.Array

    def __len__(self) -> int:
        return 2 + len(self.endings) + len(self.words)

    def of(self, words: pa.Array, word_indices: np.ndarray | None = None) -> np.ndarray:
        """Return each word's unit id. Optional ``word_indices`` index a list that starts with ``self.words``."""
        word_indices = (
            lookup_indices(words, self.words) if word_indices is None else word_indices
        )
        suffixes = pc.binary_replace_slice(words, 0, -SUFFIX_BYTES, b"")
        has_own_unit = (word_indices >= 0) & (word_indices < len(self.words))
        return 2 + np.where(
            has_own_unit,
            len(self.endings) + word_indices,
            lookup_indices(suffixes, self.endings),
        )

    def bigrams(
        self, tokens: TokenizedTexts, word_indices: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the previous and current unit ids for each token (a word or an end-of-text marker)."""
        units = np.insert(
            self.of(tokens.distinct, word_indices)[tokens.codes],
            tokens.offsets[1:],
            BOUNDARY,
        )
        return np.roll(units, 1), units


@dataclass(frozen=True)
class ClassModel:
    """A fitted class-based bigram model.

    ``vocabulary`` has every training ``word`` and its ``count``; ``frequent`` holds its top rows in memory.
    Words longer than ``MAX_UNHASHED_WORD_BYTES`` bytes are stored by digest. *Tail words* are outside
    ``frequent`` but have their own unit. If there are any, ``further_units`` maps each such ``word`` to its
    ``unit``, with ids continuing after ``units``. The vocabulary then has that column as well, so a single
    lookup returns both count and unit.
    """

    vocabulary: DataFrame
    frequent: pa.Table
    units: UnitIndex
    classes: np.ndarray
    class_bigrams: np.ndarray
    n_words: int
    further_units: DataFrame | None = None

    @property
    def n_tokens(self) -> int:
        return int(self.class_bigrams.sum())

    @property
    def n_texts(self) -> int:
        return int(self.class_bigrams[BOUNDARY].sum())

    def transitions(self) -> np.ndarray:
        """Return P(class j | class i), smoothed towards the overall class frequencies."""
        class_counts = self.class_bigrams.sum(axis=1)
        prior = len(class_counts) * (class_counts + 1) / (class_counts + 1).sum()
        return (self.class_bigrams + prior) / (
            class_counts[:, None] + len(class_counts)
        )


def fit_class_model(
    docs: DataFrame,
    n_classes: int = 64,
    word_units: int | None = None,
    ending_units: int = 766,
    max_sweeps: int = 10,
    carried_words: int = 400_000,
    least_count: int = 10,
) -> ClassModel:
    """Fit the model on the full ``text`` of every row, including duplicates. Null is treated as empty.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    Every word seen at least ``least_count`` times is clustered by its own contexts, unless ``word_units``
    caps their number. Tasks hold each unit's class and at most ``carried_words`` words in memory; this
    does not limit the number of units. Empty input gives an empty vocabulary and uniform class probabilities.
    """
    require_columns(docs, ["text"])
    require_integer(n_classes, "n_classes", minimum=2)
    require_integer(carried_words, "carried_words", minimum=word_units or 0)
    require_integer(least_count, "least_count", minimum=1)
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    vocabulary = stage_to_parquet(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )

    frequent = _get_most_frequent_words(vocabulary, carried_words)
    suffixes = vocabulary.groupBy(
        substring("word", -SUFFIX_BYTES, SUFFIX_BYTES).alias("ending")
    ).count()
    suffixes = suffixes.orderBy(desc("count"), "ending").limit(ending_units).toArrow()
    common_words = frequent.filter(pc.field("count") >= least_count)["word"]
    units = UnitIndex(
        _as_binary(common_words[:word_units]), _as_binary(suffixes["ending"])
    )
    is_common = col("count") >= least_count
    n_words, n_common, n_tokens = vocabulary.agg(
        F.count("*"), count_if(is_common), F.sum("count")
    ).first()
    tail_units = None
    if word_units is None and n_common > len(common_words):
        is_in_memory = (
            col("count") >= frequent["count"][-1].as_py()
            if len(frequent)
            else lit(False)
        )
        is_tail = is_common & ~is_in_memory
        tail_units = with_row_index(
            vocabulary.filter(is_tail), name="unit", total=n_common - len(common_words)
        )
        tail_units = stage_to_parquet(
            tail_units.withColumn("unit", col("unit") + len(units) - 1), "units"
        )
        vocabulary = vocabulary.filter(~is_tail).unionByName(
            tail_units, allowMissingColumns=True
        )
        tail_units = tail_units.drop("count")

    seeds = replace(units, words=units.words[:SEED_WORDS])
    seed_units = _assign_seed_units(seeds, units, tail_units)
    layout = BlockLayout.of(len(seed_units), n_tokens or 0)
    with workspace(docs.sparkSession, "contexts") as materialize:
        contexts = materialize(_count_bigrams(texts, units, tail_units, layout))
        classes = fit_exchange_classes(
            count_class_pairs(contexts, layout, seed_units, len(seeds)),
            n_classes,
            max_sweeps,
        )
        classes = classes.astype(np.min_scalar_type(n_classes))[seed_units]
        classes, class_bigrams = refine_classes(
            contexts, layout, classes, len(seeds), n_classes, max_sweeps
        )
    return ClassModel(
        vocabulary, frequent, units, classes, class_bigrams, n_words, tail_units
    )


def score_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

    ``score`` is the log10 probability of the full text, and ``base_score`` is the same under an add-one
    smoothed unigram baseline. Known tokens are those seen in training. A null or empty text has only its
    end-of-text token. Duplicate rows and rows with null ids each get their own output row. Other columns
    are ignored. Empty input gives empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    terms = _compute_score_terms(
        docs.select(
            "doc_id", xxhash64("text").alias("text_hash"), text_or_empty().alias("text")
        ),
        model,
    )
    count = coalesce("count", lit(0))
    term_freq = col("times")
    lookup_terms = {
        "n_known": when(count > 0, term_freq),
        "base_score": term_freq * log10(count + 1),
        "score": term_freq * log10(greatest(count - DISCOUNT, lit(0)) + DISCOUNT / 2),
    }
    aggregations = [
        F.count("own").alias("repeats"),
        F.max("own.n_tokens").alias("n_tokens"),
        *(
            F.sum(coalesce(f"own.{name}", term)).alias(name)
            for name, term in lookup_terms.items()
        ),
    ]
    by_text = terms.join(model.vocabulary, "word", "left").groupBy(
        "doc_id", "text_hash"
    )
    if model.further_units is None:
        sums = by_text.agg(*aggregations)
    else:
        sums = _rescore_tail_words(
            by_text.agg(*aggregations, collect_occurrences()), model
        )
    n_distinct_tokens = model.n_words + (model.n_texts > 0)
    base_normalizer = col("n_tokens") * float(
        np.log10(model.n_tokens + n_distinct_tokens + 1)
    )
    return sums.withColumn("repeat", expr("explode(sequence(1L, repeats))")).select(
        "doc_id",
        "n_tokens",
        expr("n_known div repeats AS n_known"),
        (expr("base_score / repeats") - base_normalizer).alias("base_score"),
        expr("score / repeats AS score"),
        expr("pow(10, -score / repeats / n_tokens) AS perplexity"),
    )


def _assign_seed_units(
    seeds: UnitIndex, units: UnitIndex, tail_units: DataFrame | None
) -> np.ndarray:
    """Map each unit to the unit in ``seeds`` that provides its initial class."""
    parts = [np.arange(len(units) - len(units.words)), seeds.of(units.words)]
    if tail_units is not None:
        tail_seeds = map_column(
            tail_units,
            "word",
            lambda words: [seeds.of(words).astype(np.int32)],
            "seed int",
        )
        parts.append(tail_seeds.toArrow().sort_by("unit")["seed"].to_numpy())
    return np.concatenate(parts).astype(np.min_scalar_type(len(seeds)))


def _count_bigrams(
    texts: DataFrame,
    units: UnitIndex,
    tail_units: DataFrame | None,
    layout: BlockLayout,
) -> DataFrame:
    """Count unit bigrams. Tail words are first counted under their suffix, then corrected through a join."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield layout.pieces(
                *units.bigrams(_tokenize_and_hash_long_words(chunk["text"]))
            )

    def emit_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, assumed, actual = get_bigram_corrections(batch["found"])
            copies = batch["copies"].to_numpy()[row_indices]
            yield layout.pieces(
                *np.hstack([assumed, actual]), times=np.concatenate([-copies, copies])
            )

    partial_counts = texts.mapInArrow(count_batches, PACKED_SCHEMA)
    if tail_units is not None:
        partial_counts = partial_counts.union(
            _find_tail_words(texts, units, tail_units).mapInArrow(
                emit_corrections, PACKED_SCHEMA
            )
        )
    return merge_partial_counts(partial_counts)


def _find_tail_words(
    texts: DataFrame, units: UnitIndex, tail_units: DataFrame
) -> DataFrame:
    """For each distinct text with tail words, return their occurrences (``found``) and its row count (``copies``)."""

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            tokens = _tokenize_and_hash_long_words(chunk["text"])
            word_indices = lookup_indices(tokens.distinct, units.words)
            row_indices, missing_words, _, occurrences = find_word_occurrences(
                tokens, word_indices < 0, units.bigrams(tokens, word_indices)[1]
            )
            yield pa.record_batch(
                [
                    *chunk.drop_columns("text").take(row_indices).columns,
                    missing_words,
                    occurrences,
                ],
                schema.names,
            )

    hashed_texts = texts.selectExpr(
        "xxhash64(text) AS text_hash", "hash(text) AS second_hash", "text"
    )
    schema = StructType(
        [
            *hashed_texts.drop("text").schema,
            *StructType.fromDDL("word binary, spots binary"),
        ]
    )
    # Spark cannot estimate the size of the mapInArrow output, and must not broadcast it.
    matches = hashed_texts.mapInArrow(emit_lookups, schema).join(
        tail_units.hint("shuffle_hash"), "word"
    )
    matches = matches.groupBy("text_hash", "second_hash").agg(
        collect_occurrences(), F.count("*").alias("lookups")
    )
    return matches.selectExpr("found", "lookups div size(found) AS copies")


def _transition_log_probs(model: ClassModel) -> np.ndarray:
    """Return a token's log10 probability for each class pair, excluding its word's discounted count term."""
    # The emission probability is the discounted count over the class size. The boundary class emits only end-of-text.
    class_sizes = np.maximum(model.class_bigrams.sum(axis=0), 1)
    class_sizes[BOUNDARY] = 1
    return np.log10(model.transitions() / class_sizes)


def _compute_score_terms(texts: DataFrame, model: ClassModel) -> DataFrame:
    """For each text, emit one row of task-local partial sums and one lookup row per word not held in memory.

    Such words are scored with their suffix's class. If they may have a class of their own, their
    occurrences are included as ``spots`` for rescoring.
    """
    frequent_words = _as_binary(model.frequent["word"])
    frequent_counts = np.append(model.frequent["count"].to_numpy(), 0)
    units = model.units
    classes = model.classes
    n_texts = model.n_texts
    log_probs = _transition_log_probs(model)
    needs_occurrences = model.further_units is not None

    def emit_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            tokens, keys = _tokenize_and_hash_long_words(
                chunk["text"]
            ), chunk.drop_columns("text")
            word_indices = lookup_indices(tokens.distinct, frequent_words)
            counts = frequent_counts[word_indices]
            is_in_memory = word_indices >= 0

            prev_classes, token_classes = (
                classes[unit_ids] for unit_ids in units.bigrams(tokens, word_indices)
            )
            token_offsets = tokens.offsets + np.arange(len(tokens.offsets))
            score = reduce_segments(
                np.add,
                log_probs[prev_classes, token_classes],
                token_offsets,
                np.float64,
            )
            score += tokens.total(
                np.log10(np.where(is_in_memory, counts - DISCOUNT / 2, 1)), np.float64
            )
            base_score = tokens.total(np.log10(counts + 1), np.float64) + np.log10(
                n_texts + 1
            )
            # Salt the join key to avoid skew. Words never contain a space, so these rows match nothing.
            salted_key = pc.binary_join_element_wise(
                *(key.cast(pa.string()).fill_null("") for key in keys.columns), " "
            )
            sum_arrays = [
                tokens.counts + 1,
                tokens.total(is_in_memory) + (n_texts > 0),
                base_score,
                score,
            ]
            partial_sums = pa.StructArray.from_arrays(
                sum_arrays, schema["own"].dataType.names
            )
            placeholder_columns = [
                salted_key.cast(pa.binary()),
                pa.nulls(len(chunk), pa.int64()),
                pa.nulls(len(chunk), pa.binary()),
            ]
            yield pa.record_batch(
                [*keys.columns, *placeholder_columns, partial_sums], schema.names
            )

            row_indices, missing_words, term_freqs, occurrences = find_word_occurrences(
                tokens, ~is_in_memory, token_classes
            )
            lookup_columns = [
                missing_words,
                term_freqs,
                (
                    occurrences
                    if needs_occurrences
                    else pa.nulls(len(row_indices), pa.binary())
                ),
            ]
            yield pa.record_batch(
                [
                    *keys.take(row_indices).columns,
                    *lookup_columns,
                    pa.nulls(len(row_indices), partial_sums.type),
                ],
                schema.names,
            )

    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(TERMS_SCHEMA)])
    return texts.mapInArrow(emit_terms, schema)


def _rescore_tail_words(sums: DataFrame, model: ClassModel) -> DataFrame:
    """Correct each ``score`` for the tail words in ``found``, replacing their suffix's class with their own."""
    classes = model.classes
    log_probs = _transition_log_probs(model)

    def apply_corrections(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, assumed, actual = get_bigram_corrections(
                batch["found"], classes
            )
            score_delta = np.bincount(
                row_indices, log_probs[*actual] - log_probs[*assumed], len(batch)
            )
            score = pa.array(
                batch["score"].to_numpy() + batch["repeats"].to_numpy() * score_delta
            )
            yield batch.drop_columns(["found", "score"]).append_column("score", score)

    return sums.mapInArrow(
        apply_corrections,
        StructType([*sums.drop("found", "score").schema, sums.schema["score"]]),
    )


def _tokenize_and_hash_long_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts, replacing each long word with a tab (which no word contains), its 128-bit digest and its suffix."""
    tokens = TokenizedTexts.of(texts)
    is_long = pc.greater(pc.binary_length(tokens.distinct), MAX_UNHASHED_WORD_BYTES)
    long_words = tokens.distinct.filter(is_long).to_pylist()
    if not long_words:
        return tokens
    digests = pa.array(
        b"\t" + xxhash.xxh3_128_digest(word) + word[-SUFFIX_BYTES:]
        for word in long_words
    )
    return replace(
        tokens, distinct=pc.replace_with_mask(tokens.distinct, is_long, digests)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _tokenize_and_hash_long_words(chunk["text"])
        return pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
        )

    chunk_counts = map(count_chunk, chunks(batches))
    while group := list(islice(chunk_counts, CHUNKS_PER_COUNT)):
        totals = (
            pa.Table.from_batches(group)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.select(["word", "count_sum"]).rename_columns(
            ["word", "count"]
        ).to_batches()


def _get_most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return the words above the lowest count cutoff that keeps at most ``limit`` of them, most frequent first.

    The cutoff comes from the histogram of counts, which has fewer than sqrt(2N) rows for N tokens.
    """
    histogram = (
        vocabulary.groupBy("count")
        .agg(F.count("*"))
        .orderBy(desc("count"))
        .take(limit + 1)
    )
    cumulative_words = accumulate(n_words for _, n_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), n_words in zip(histogram, cumulative_words)
            if n_words > limit
        ),
        0,
    )
    frequent = vocabulary.filter(col("count") > cutoff).toArrow()
    return frequent.sort_by([("count", "descending"), ("word", "ascending")])


def _as_binary(words: pa.ChunkedArray) -> pa.Array:
    return words.cast(pa.binary()).combine_chunks()
