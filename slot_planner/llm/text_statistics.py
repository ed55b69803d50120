"""Statistics that distinguish prose from low-quality text in any language with space-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from slot_planner.llm.batches import (
    TokenizedTexts,
    get_text_bytes,
    lengths_to_offsets,
    get_offsets,
    reduce_segments,
)

SENTENCE_MARKS = ".,;:?'\"()-"
BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "sentence_marks": SENTENCE_MARKS.encode(),
    "symbols": bytes(
        sorted(set(string.punctuation.encode()) - set(SENTENCE_MARKS.encode()))
    ),
    "line_ends": b"\n",
}
SHORT_WORD_BYTES, LONG_WORD_BYTES = 3, 20

STATISTICS = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    *BYTE_CLASSES,
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "repeated_pairs",
    "commonest_pair",
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text, computed over the full text. Empty texts yield all zeros.

    Ratios are square-root transformed to stabilise the variance across rare and common events.
    """
    text_bytes = np.split(get_text_bytes(texts), get_offsets(texts)[1:-1])
    byte_counts = np.array([np.bincount(text, minlength=256) for text in text_bytes])
    byte_freqs = byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1)
    entropy = -(byte_freqs * np.log2(np.where(byte_counts > 0, byte_freqs, 1))).sum(
        axis=1
    )

    words = TokenizedTexts.of(texts)
    word_lengths = np.diff(get_offsets(words.distinct))
    inverse_word_counts = 1 / np.maximum(words.counts, 1)
    text_ids = words.owners
    codes = words.codes.astype(np.int64)
    bigrams = (codes[:-1] * len(words.distinct) + codes[1:])[
        text_ids[:-1] == text_ids[1:]
    ]
    word_feature_counts = [
        words.total(word_lengths <= SHORT_WORD_BYTES),
        words.total(word_lengths >= LONG_WORD_BYTES),
        *_count_repetitions(codes, words.offsets),
        *_count_repetitions(
            bigrams, lengths_to_offsets(np.maximum(words.counts - 1, 0))
        ),
    ]
    ratios = [
        byte_freqs[:, list(class_bytes)].sum(axis=1)
        for class_bytes in BYTE_CLASSES.values()
    ]
    ratios += [counts * inverse_word_counts for counts in word_feature_counts]
    log_lengths = [
        np.log1p(words.counts),
        np.log1p(words.total(word_lengths) * inverse_word_counts),
    ]
    return np.column_stack([*log_lengths, entropy, *np.sqrt(ratios)])


def _count_repetitions(
    items: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats per segment, in total and for the most frequent item. First occurrences are not counted."""
    sorted_items = np.concatenate(
        [np.sort(segment) for segment in np.split(items, offsets[1:-1])]
    )
    is_first = np.diff(sorted_items, prepend=-1) != 0
    is_first[offsets[offsets < len(items)]] = True
    positions = np.arange(len(items))
    cumulative_repeats = positions - np.maximum.accumulate(positions * is_first)
    return reduce_segments(np.add, ~is_first, offsets), reduce_segments(
        np.maximum, cumulative_repeats, offsets
    )
