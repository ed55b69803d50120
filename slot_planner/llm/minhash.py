"""Shingle sets, b-bit MinHash signatures, and the bucket keys used to find similar signatures."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from slot_planner.llm.batches import (
    TokenizedTexts,
    chunks,
    lengths_to_offsets,
    get_segment_indices,
)

# The increment and the two multipliers of the SplitMix64 generator.
SPLITMIX = (
    np.uint64(0x9E3779B97F4A7C15),
    np.uint64(0xBF58476D1CE4E5B9),
    np.uint64(0x94D049BB133111EB),
)
COMPARISONS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class ShingleSets:
    """The distinct word shingles of each text, as 64-bit hashes: set i is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build each text's shingle set. A text with too few words has one shingle; one with no words has none."""
        tokens = TokenizedTexts.of(texts)
        distinct_words = tokens.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64
        )[tokens.codes]
        # Zero-pad the end of each text so that short texts still fill one shingle.
        padding = shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(tokens.offsets[1:], padding), 0)
        window_hashes = np.zeros(len(padded) - padding, np.uint64)
        for i in range(shingle_words):
            window_hashes = splitmix64(
                window_hashes + padded[i : i + len(window_hashes)]
            )

        counts = np.where(tokens.counts > 0, np.maximum(tokens.counts - padding, 1), 0)
        starts = tokens.offsets[:-1] + padding * np.arange(len(counts))
        offsets = lengths_to_offsets(counts)
        hashes = np.concatenate(
            [
                np.sort(window_hashes[start : start + count])
                for start, count in zip(starts, counts)
            ]
        )
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(hashes[is_first], lengths_to_offsets(is_first)[offsets])

    @classmethod
    def ranked(
        cls, batches: Iterable[pa.RecordBatch], shingle_words: int
    ) -> ShingleSets:
        """Build the set of each ``text``, replacing hashes with their overall rank as ``overlaps`` requires."""
        parts = [cls.of(chunk["text"], shingle_words) for chunk in chunks(batches)]
        hashes = np.concatenate([part.hashes for part in parts])
        return cls(
            np.sort(hashes).searchsorted(hashes),
            lengths_to_offsets(np.concatenate([part.sizes for part in parts])),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def overlaps(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of the query set with each candidate set. Candidate sets must be non-empty."""
        is_member = np.zeros(len(self.hashes), bool)
        is_member[
            self.hashes[self.offsets[query_index] : self.offsets[query_index + 1]]
        ] = True
        sizes = self.sizes[candidate_indices]
        is_shared = is_member[
            self.hashes[get_segment_indices(self.offsets[candidate_indices], sizes)]
        ]
        return np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )


@dataclass(frozen=True)
class MultiIndex:
    """An index over signatures of ``chunks`` times ``chunk_size`` MinHash values, each truncated to ``bits`` bits.

    Two signatures that differ in at most ``radius`` values have, by the pigeonhole principle, a
    chunk that differs in at most ``chunk_errors``. Each chunk produces one key for each way of omitting
    that many of its values, so the two are guaranteed to share a key (multi-index hashing;
    Norouzi, Punjani and Fleet, 2012). With the defaults, the radius is 47 of 144 values, giving
    99.99% recall for pairs whose similarity is exactly 0.8.
    """

    chunks: int = 24
    chunk_size: int = 6
    chunk_errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.chunks < 1
            or not 0 <= self.chunk_errors < self.chunk_size
            or not 1 <= self.bits <= 8
        ):
            raise ValueError(
                "an index needs a chunk, fewer errors than a chunk has values, and 1 to 8 bits"
            )

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity have signatures within ``radius``."""
        mismatch_prob = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            comb(self.length, errors)
            * mismatch_prob**errors
            * (1 - mismatch_prob) ** (self.length - errors)
            for errors in range(self.radius + 1)
        )

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute a signature of ``length`` bytes for each set. Empty sets get all zeros."""
        multipliers, increments = np.random.default_rng(self.seed).integers(
            1 << 32, size=(2, self.length), dtype=np.uint32
        )
        is_nonempty = shingle_sets.sizes > 0
        starts = shingle_sets.offsets[:-1][is_nonempty]
        shingles = shingle_sets.hashes.astype(np.uint32)
        permuted = np.empty_like(shingles)
        min_hashes = np.empty((self.length, len(starts)), np.uint64)
        for i in range(self.length):
            np.multiply(shingles, multipliers[i] | 1, out=permuted)
            permuted += increments[i]
            min_hashes[i] = np.minimum.reduceat(permuted, starts)
        signatures = np.zeros((len(is_nonempty), self.length), np.uint8)
        signatures[is_nonempty] = splitmix64(min_hashes.T) >> np.uint64(64 - self.bits)
        return signatures

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit bucket keys for each signature."""
        positional_hashes = splitmix64(
            np.arange(self.length, dtype=np.uint64) * np.uint64(256) + signatures
        )
        positional_hashes = positional_hashes.reshape(
            len(signatures), self.chunks, self.chunk_size
        )
        key_positions = np.array(
            list(
                combinations(
                    range(self.chunk_size), self.chunk_size - self.chunk_errors
                )
            )
        )
        return (
            positional_hashes[:, :, key_positions]
            .sum(axis=3)
            .reshape(len(signatures), -1)
            .view(np.int64)
        )

    def are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a boolean matrix marking the left/right pairs whose Hamming distance is within ``radius``."""
        is_close = np.empty((len(left), len(right)), bool)
        batch_size = max(1, COMPARISONS_PER_BATCH // max(1, right.size))
        for start in range(0, len(left), batch_size):
            mismatches = (left[start : start + batch_size, None] != right).view(
                np.uint8
            )
            is_close[start : start + batch_size] = (
                mismatches.sum(axis=2, dtype=np.min_scalar_type(self.length))
                <= self.radius
            )
        return is_close


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, a bijective 64-bit hash in which every output bit depends on every input bit."""
    values = values + SPLITMIX[0]
    values = (values ^ values >> np.uint64(30)) * SPLITMIX[1]
    values = (values ^ values >> np.uint64(27)) * SPLITMIX[2]
    return values ^ values >> np.uint64(31)
