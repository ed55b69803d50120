"""Correct the bigrams of words that a task cannot resolve locally.

The task falls back to the word's suffix and requests one lookup per text. The request carries the word's
occurrences (``spots``): the position of each, and the provisional previous, current and next tokens.
Words that resolve to vocabulary units are regrouped by text, so adjacent words can be corrected together.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr

from slot_planner.llm.batches import (
    TokenizedTexts,
    get_text_bytes,
    lengths_to_offsets,
    get_offsets,
)

OCCURRENCE_FIELDS = 4
OCCURRENCE_BYTES = 4 * OCCURRENCE_FIELDS


def find_word_occurrences(
    words: TokenizedTexts, word_mask: np.ndarray, tokens: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, pa.Array]:
    """Return the text index, word, count and packed occurrences per text and distinct word in ``word_mask``.

    ``tokens`` holds either the unit or the class of every word and end-of-text marker.
    """
    indices = np.flatnonzero(word_mask[words.codes])
    text_ids = words.owners[indices]
    keys = text_ids << 32 | words.codes[indices]
    token_idx = indices + text_ids
    occurrences = np.column_stack(
        [
            indices - words.offsets[text_ids],
            tokens[token_idx - 1],
            tokens[token_idx],
            tokens[token_idx + 1],
        ]
    )
    occurrences = occurrences[np.argsort(keys, kind="stable")].astype(np.int32)
    keys, counts = np.unique(keys, return_counts=True)
    offsets = lengths_to_offsets(counts * OCCURRENCE_BYTES).astype(np.int32)
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(keys),
        [None, pa.py_buffer(offsets), pa.py_buffer(occurrences.tobytes())],
    )
    return keys >> 32, words.distinct.take(keys & 0xFFFFFFFF), counts, packed


def collect_occurrences() -> Column:
    """Collect ``unit`` and ``spots`` for a text's resolved words, deduplicating across copies of the text."""
    return expr("collect_set(if(unit IS NULL, NULL, struct(unit, spots))) AS found")


def get_bigram_corrections(
    resolved: pa.Array, classes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, provisional pair and corrected pair for each bigram containing a ``resolved`` word.

    Pairs are matrix columns. If occurrences hold classes instead of units, pass the unit-to-class map as ``classes``.
    """
    words = resolved.flatten()
    counts = np.diff(get_offsets(words.field("spots"))) // OCCURRENCE_BYTES
    text_ids = (
        np.arange(len(resolved)).repeat(np.diff(get_offsets(resolved))).repeat(counts)
    )
    units = words.field("unit").to_numpy().repeat(counts)
    occurrences = (
        get_text_bytes(words.field("spots"))
        .view(np.int32)
        .reshape(-1, OCCURRENCE_FIELDS)
    )
    occurrences = np.column_stack(
        [text_ids, occurrences, units if classes is None else classes[units]]
    )
    text_ids, positions, prev_tokens, provisional, next_tokens, corrected = occurrences[
        np.argsort(text_ids << 32 | occurrences[:, 1])
    ].T

    # Emit each word's left bigram. Skip its right bigram if the next word is also resolved, to avoid double counting.
    follows_resolved = (np.roll(text_ids, 1) == text_ids) & (
        np.roll(positions, 1) + 1 == positions
    )
    is_run_end = ~np.roll(follows_resolved, -1)
    corrected_prev = np.where(follows_resolved, np.roll(corrected, 1), prev_tokens)
    return (
        np.concatenate([text_ids, text_ids[is_run_end]]),
        np.hstack(
            [
                [prev_tokens, provisional],
                [provisional[is_run_end], next_tokens[is_run_end]],
            ]
        ),
        np.hstack(
            [
                [corrected_prev, corrected],
                [corrected[is_run_end], next_tokens[is_run_end]],
            ]
        ),
    )
